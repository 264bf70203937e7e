-- Number of lines of all files.
SELECT COUNT(*) AS n_lines FROM checklist_text
