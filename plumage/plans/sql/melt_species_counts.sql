-- One row per checklist and reported species with its lenient count; negative counts dropped.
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
  SELECT SAMPLING_EVENT_ID, c.measure,
         NULLIF(regexp_replace(STATE_PROVINCE, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS grp,
         COALESCE(CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+') THEN TRY_CAST(raw AS INTEGER) END, 0) AS n
  FROM cells c JOIN species s ON c.measure = s.measure
)
SELECT SAMPLING_EVENT_ID, measure, grp, CAST(n AS INTEGER) AS n FROM counted WHERE n >= 0
