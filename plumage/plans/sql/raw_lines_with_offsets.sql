-- Every line with its byte offset: UTF-8 bytes plus one newline of the earlier lines of its file.
SELECT file_name,
       CAST(COALESCE(SUM(strlen(line) + 1) OVER (PARTITION BY file_name ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS "offset",
       line
FROM checklist_text
