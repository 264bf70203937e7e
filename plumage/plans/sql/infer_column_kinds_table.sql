-- Kind of every column of the wide table: nominal when the name has a lower-case letter or a present trimmed cell is not a number.
WITH cols AS (
  SELECT column_name AS name, CAST(ordinal_position AS INTEGER) AS pos
  FROM information_schema.columns WHERE table_name = 'checklist_rows' AND column_name <> 'loaded_at'
), src AS (
  -- null cells become '': both are missing
  SELECT COALESCE(COLUMNS(* EXCLUDE (loaded_at)), '') FROM checklist_rows
), cells AS (
  UNPIVOT src ON COLUMNS(*) INTO NAME name VALUE raw
), flags AS (
  SELECT name, bool_or(NOT regexp_full_match(raw, '[\x00-\x20]*\??[\x00-\x20]*')
                       AND NOT regexp_full_match(raw, '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')) AS bad
  FROM cells GROUP BY name
)
SELECT c.pos, c.name,
       CASE WHEN regexp_matches(c.name, '[a-z]') OR COALESCE(f.bad, false) THEN 'nominal' ELSE 'numeric' END AS kind
FROM cols c LEFT JOIN flags f ON f.name = c.name
