-- Each trimmed county's percentage of every reported species' total.
WITH species AS (
  SELECT DISTINCT regexp_replace(s, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS measure
  FROM side_files, unnest(string_split(line, ',')) AS t(s)
  WHERE file_name = 'species/report.species'
), src AS (
  -- null cells become '': an empty cell counts 0 and is missing, exactly like null
  SELECT STATE_PROVINCE, COUNTY, SAMPLING_EVENT_ID, COALESCE(COLUMNS(* EXCLUDE (loaded_at, STATE_PROVINCE, COUNTY, SAMPLING_EVENT_ID)), '') FROM checklist_rows
), cells AS (
  UNPIVOT src
  ON COLUMNS(* EXCLUDE (STATE_PROVINCE, COUNTY, SAMPLING_EVENT_ID)) INTO NAME measure VALUE raw
), counted AS (
  SELECT c.measure,
         NULLIF(regexp_replace(COUNTY, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS grp,
         COALESCE(CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+') THEN TRY_CAST(raw AS INTEGER) END, 0) AS n
  FROM cells c JOIN species s ON c.measure = s.measure
)
, g AS (
  SELECT measure, grp, CAST(SUM(n) AS BIGINT) AS n FROM counted WHERE n >= 0 GROUP BY measure, grp
)
SELECT measure, grp, n, CAST(SUM(n) OVER (PARTITION BY measure) AS BIGINT) AS total,
       CASE WHEN SUM(n) OVER (PARTITION BY measure) = 0 THEN 0.0
            ELSE 100.0 * n / SUM(n) OVER (PARTITION BY measure) END AS pct
FROM g
