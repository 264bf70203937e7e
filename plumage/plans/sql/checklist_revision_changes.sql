-- Cells that differ between a checklist's consecutive revisions; '' and null are told apart by a prefix.
WITH revisions AS (
  SELECT SAMPLING_EVENT_ID, loaded_at, MAX(COLUMNS(* EXCLUDE (SAMPLING_EVENT_ID, loaded_at))) FROM checklist_rows
  GROUP BY SAMPLING_EVENT_ID, loaded_at
), marked AS (
  SELECT SAMPLING_EVENT_ID, loaded_at, COALESCE('=' || COLUMNS(* EXCLUDE (SAMPLING_EVENT_ID, loaded_at)), '') FROM revisions
), cells AS (
  UNPIVOT marked ON COLUMNS(* EXCLUDE (SAMPLING_EVENT_ID, loaded_at)) INTO NAME name VALUE v
), compared AS (
  SELECT SAMPLING_EVENT_ID, lag(loaded_at) OVER w AS previous_loaded_at, loaded_at, name, lag(v) OVER w AS o, v
  FROM cells WINDOW w AS (PARTITION BY SAMPLING_EVENT_ID, name ORDER BY loaded_at)
)
SELECT SAMPLING_EVENT_ID, previous_loaded_at AT TIME ZONE 'UTC' AS previous_loaded_at,
       loaded_at AT TIME ZONE 'UTC' AS loaded_at, name,
       CASE WHEN o <> '' THEN substr(o, 2) END AS old_value, CASE WHEN v <> '' THEN substr(v, 2) END AS new_value
FROM compared WHERE previous_loaded_at IS NOT NULL AND o <> v
