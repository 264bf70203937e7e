-- Saved vote lines split into tree, row id, prediction and label.
WITH p AS (
  SELECT file_name, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS parts
  FROM vote_lines
)
SELECT file_name, CAST(regexp_extract(file_name, '-([0-9]+)[^-]*$', 1) AS INTEGER) AS tree_id,
       CAST(parts[1] AS BIGINT) AS row_id,
       CAST(trim(split_part(parts[2], ',', 1)) AS DOUBLE) AS prediction,
       CAST(trim(split_part(parts[2], ',', 2)) AS DOUBLE) AS label
FROM p
