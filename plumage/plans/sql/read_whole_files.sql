-- One row per file: number of lines, UTF-8 size with one newline per line, and line 1.
SELECT file_name, COUNT(*) AS n_lines, CAST(SUM(strlen(line) + 1) AS BIGINT) AS n_bytes,
       MAX(CASE WHEN line_no = 1 THEN line END) AS first_line
FROM checklist_text GROUP BY file_name
