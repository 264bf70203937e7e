-- One summary row of the averaged saved votes.
WITH p AS (
  SELECT regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS parts FROM vote_lines
), s AS (
  SELECT AVG(CAST(trim(split_part(parts[2], ',', 1)) AS DOUBLE)) AS mean_prediction,
         MIN(CAST(trim(split_part(parts[2], ',', 2)) AS DOUBLE)) AS label, COUNT(*) AS n_votes
  FROM p GROUP BY CAST(parts[1] AS BIGINT)
)
SELECT COUNT(*) AS n_rows, AVG(abs(mean_prediction - label)) AS mean_abs_error,
       AVG(CASE WHEN mean_prediction = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS exact_rate,
       AVG(CASE WHEN n_votes = (SELECT MAX(n_votes) FROM s) THEN 1.0 ELSE 0.0 END)::DOUBLE AS full_rate
FROM s
