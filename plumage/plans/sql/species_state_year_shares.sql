-- Each state's percentage of every reported species' total within each year.
WITH species AS (
  SELECT DISTINCT regexp_replace(s, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS measure
  FROM side_files, unnest(string_split(line, ',')) AS t(s) WHERE file_name = 'species/report.species'
), src AS (
  SELECT YEAR AS y, STATE_PROVINCE AS g, COALESCE(COLUMNS(* EXCLUDE (loaded_at, YEAR, STATE_PROVINCE)), '')
  FROM checklist_rows
), cells AS (
  UNPIVOT src ON COLUMNS(* EXCLUDE (y, g)) INTO NAME measure VALUE raw
), sums AS (
  SELECT measure, NULLIF(regexp_replace(y, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS year,
         NULLIF(regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS grp,
         CAST(SUM(COALESCE(CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+') THEN TRY_CAST(raw AS INTEGER) END, 0)) AS BIGINT) AS n
  FROM cells JOIN species USING (measure)
  WHERE COALESCE(CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+') THEN TRY_CAST(raw AS INTEGER) END, 0) >= 0
  GROUP BY ALL
), totals AS (
  SELECT *, CAST(SUM(n) OVER (PARTITION BY measure, year) AS BIGINT) AS total FROM sums
)
SELECT measure, year, grp, n, total, CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * n / total END AS pct FROM totals
