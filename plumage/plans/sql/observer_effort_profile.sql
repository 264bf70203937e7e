-- Checklists, hours and distance per observer, each checklist once in its latest revision.
WITH newest AS (
  SELECT SAMPLING_EVENT_ID, MAX(loaded_at) AS loaded_at FROM checklist_rows GROUP BY 1
), latest AS (
  SELECT SAMPLING_EVENT_ID, MAX(OBSERVER_ID) AS o, MAX(EFFORT_HRS) AS h, MAX(EFFORT_DISTANCE_KM) AS d
  FROM checklist_rows JOIN newest USING (SAMPLING_EVENT_ID, loaded_at) GROUP BY 1
), trimmed AS (
  SELECT NULLIF(regexp_replace(o, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS observer_id,
         regexp_replace(h, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS h,
         regexp_replace(d, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d
  FROM latest
), sums AS (
  SELECT observer_id, COUNT(*) AS n_checklists,
         COALESCE(SUM(CASE WHEN regexp_full_match(h, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(h AS DOUBLE) END), 0.0) AS hours,
         COALESCE(SUM(CASE WHEN regexp_full_match(d, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(d AS DOUBLE) END), 0.0) AS distance_km
  FROM trimmed GROUP BY 1
)
SELECT *, CASE WHEN SUM(hours) OVER () = 0 THEN 0.0 ELSE 100.0 * hours / SUM(hours) OVER () END AS pct_hours,
       CASE WHEN SUM(distance_km) OVER () = 0 THEN 0.0 ELSE 100.0 * distance_km / SUM(distance_km) OVER () END AS pct_distance
FROM sums
