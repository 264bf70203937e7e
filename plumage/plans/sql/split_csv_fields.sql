-- Every line split at each comma with trailing empty fields dropped; an all-comma line has no fields.
WITH f AS (
  SELECT file_name, line_no,
         CASE WHEN line <> '' AND regexp_full_match(line, ',+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
  FROM checklist_text
)
SELECT file_name, line_no, CAST(i AS INTEGER) AS field_no, fields[i] AS field
FROM f, LATERAL generate_series(1, len(f.fields)) AS t(i)
