-- Raw lines whose field count equals the header width.
WITH width AS (
  SELECT len(string_split(line, ',')) AS w FROM side_files WHERE file_name = 'header/checklists.header'
), f AS (
  SELECT file_name, line_no, line,
         CASE WHEN line <> '' AND regexp_full_match(line, ',+') THEN 0
              ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS n_fields
  FROM checklist_text WHERE starts_with(file_name, 'raw/')
)
SELECT file_name, line_no, line FROM f, width WHERE n_fields = w
