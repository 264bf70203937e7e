-- Raw lines with the wrong field count, with the count and a reason: empty, short or long.
WITH width AS (
  SELECT len(string_split(line, ',')) AS w FROM side_files WHERE file_name = 'header/checklists.header'
), f AS (
  SELECT file_name, line_no, line,
         CASE WHEN line <> '' AND regexp_full_match(line, ',+') THEN 0
              ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS n_fields
  FROM checklist_text WHERE starts_with(file_name, 'raw/')
)
SELECT file_name, line_no, CAST(n_fields AS INTEGER) AS n_fields,
       CASE WHEN n_fields = 0 OR line = '' THEN 'empty' WHEN n_fields < w THEN 'short' ELSE 'long' END AS reason,
       line
FROM f, width WHERE n_fields <> w
