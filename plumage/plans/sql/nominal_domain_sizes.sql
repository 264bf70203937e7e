-- Number of distinct present trimmed values of each nominal column of the wide table.
WITH cols AS (
  SELECT column_name AS name, CAST(ordinal_position AS INTEGER) AS pos
  FROM information_schema.columns WHERE table_name = 'checklist_rows' AND column_name <> 'loaded_at'
), src AS (
  SELECT COALESCE(COLUMNS(* EXCLUDE (loaded_at)), '') FROM checklist_rows
), cells AS (
  UNPIVOT src ON COLUMNS(*) INTO NAME name VALUE raw
), flags AS (
  SELECT name, bool_or(NOT regexp_full_match(raw, '[\x00-\x20]*\??[\x00-\x20]*')
                       AND NOT regexp_full_match(raw, '[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*')) AS bad,
         COUNT(DISTINCT CASE WHEN NOT regexp_full_match(raw, '[\x00-\x20]*\??[\x00-\x20]*')
                             THEN regexp_replace(raw, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END) AS n_values
  FROM cells GROUP BY name
)
SELECT c.pos, c.name, COALESCE(f.n_values, 0) AS n_values
FROM cols c LEFT JOIN flags f ON f.name = c.name
WHERE regexp_matches(c.name, '[a-z]') OR f.bad
