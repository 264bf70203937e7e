-- Distinct line start offsets over all files together.
SELECT DISTINCT CAST(COALESCE(SUM(strlen(line) + 1) OVER (PARTITION BY file_name ORDER BY line_no
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS "offset"
FROM checklist_text
