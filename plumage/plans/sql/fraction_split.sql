-- Each ARFF data row with its keyed test draw for fraction 0.2 and seed 1234.
WITH rows AS (
  SELECT CAST(trim(split_part(line, ',', 1)) AS BIGINT) AS RECORD_ID
  FROM arff_data_lines WHERE NOT regexp_full_match(line, '\s*') AND NOT starts_with(line, '%')
)
SELECT RECORD_ID,
       ('0x' || substr(md5('1234:split:' || CAST(RECORD_ID AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.2 AS is_test
FROM rows
