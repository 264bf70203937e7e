-- Saved votes averaged per row id: mean prediction, smallest label, number of votes.
WITH p AS (
  SELECT regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS parts FROM vote_lines
)
SELECT CAST(parts[1] AS BIGINT) AS row_id,
       AVG(CAST(trim(split_part(parts[2], ',', 1)) AS DOUBLE)) AS mean_prediction,
       MIN(CAST(trim(split_part(parts[2], ',', 2)) AS DOUBLE)) AS label,
       COUNT(*) AS n_votes
FROM p GROUP BY 1
