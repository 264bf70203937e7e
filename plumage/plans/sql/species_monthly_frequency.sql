-- Percentage of checklists that found each reported species, per state and month.
WITH species AS (
  SELECT DISTINCT regexp_replace(s, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS measure
  FROM side_files, unnest(string_split(line, ',')) AS t(s) WHERE file_name = 'species/report.species'
), src AS (
  SELECT MONTH AS m, STATE_PROVINCE AS g, COALESCE(COLUMNS(* EXCLUDE (loaded_at, MONTH, STATE_PROVINCE)), '')
  FROM checklist_rows
), cells AS (
  UNPIVOT src ON COLUMNS(* EXCLUDE (m, g)) INTO NAME measure VALUE raw
), counted AS (
  SELECT measure, m, g, raw,
         COALESCE(CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+') THEN TRY_CAST(raw AS INTEGER) END, 0) AS n
  FROM cells JOIN species USING (measure) WHERE NOT regexp_full_match(raw, '[\x00-\x20]*\??[\x00-\x20]*')
)
SELECT measure, NULLIF(regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS grp,
       NULLIF(regexp_replace(m, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS month,
       COUNT(*) AS n_checklists, COUNT(*) FILTER (raw = 'X' OR n > 0) AS n_found,
       100.0 * COUNT(*) FILTER (raw = 'X' OR n > 0) / COUNT(*) AS pct
FROM counted WHERE n >= 0 GROUP BY 1, 2, 3
