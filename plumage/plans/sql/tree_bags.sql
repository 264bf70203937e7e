-- Training rows (draw >= 0.2) in the bag of each tree t of 0..9 whose draw u(1000, bag, t, id) is below 0.5.
WITH rows AS (
  SELECT CAST(trim(split_part(line, ',', 1)) AS BIGINT) AS RECORD_ID
  FROM arff_data_lines WHERE NOT regexp_full_match(line, '\s*') AND NOT starts_with(line, '%')
), train AS (
  SELECT RECORD_ID FROM rows
  WHERE ('0x' || substr(md5('1000:split:' || CAST(RECORD_ID AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 >= 0.2
)
SELECT CAST(t AS INTEGER) AS tree_id, RECORD_ID
FROM train, range(10) r(t)
WHERE ('0x' || substr(md5('1000:bag:' || CAST(t AS VARCHAR) || ':' || CAST(RECORD_ID AS VARCHAR)), 1, 8))::BIGINT
      / 4294967296.0 < 0.5
