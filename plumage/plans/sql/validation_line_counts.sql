-- Accepted and rejected raw lines per file, plus a total row with a null file name.
WITH width AS (
  SELECT len(string_split(line, ',')) AS w FROM side_files WHERE file_name = 'header/checklists.header'
), f AS (
  SELECT file_name,
         CASE WHEN line <> '' AND regexp_full_match(line, ',+') THEN 0
              ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END AS n_fields
  FROM checklist_text WHERE starts_with(file_name, 'raw/')
)
SELECT file_name, COUNT(*) FILTER (WHERE n_fields = w) AS n_ok, COUNT(*) FILTER (WHERE n_fields <> w) AS n_bad
FROM f, width GROUP BY file_name
UNION ALL
SELECT NULL, COUNT(*) FILTER (WHERE n_fields = w), COUNT(*) FILTER (WHERE n_fields <> w) FROM f, width
