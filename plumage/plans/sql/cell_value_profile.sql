-- Per species column: counts of missing, X, negative, zero, counted and other cells.
WITH src AS (
  -- null cells become '': an empty cell counts 0 and is missing, exactly like null
  SELECT COALESCE(COLUMNS(lambda c: regexp_matches(c, '[a-z]') AND c <> 'loaded_at'), '') FROM checklist_rows
), cells AS (
  UNPIVOT src
  ON COLUMNS(*) INTO NAME name VALUE raw
), classed AS (
  SELECT name,
         CASE WHEN raw IS NULL OR regexp_full_match(raw, '[\x00-\x20]*\??[\x00-\x20]*') THEN 'missing'
              WHEN raw = 'X' THEN 'x'
              WHEN v < 0 THEN 'negative' WHEN v = 0 THEN 'zero' WHEN v > 0 THEN 'counted'
              ELSE 'other' END AS cls
  FROM (SELECT name, raw,
               CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+') THEN TRY_CAST(raw AS INTEGER) END AS v
        FROM cells)
)
SELECT name,
       COUNT(*) FILTER (WHERE cls = 'missing') AS n_missing,
       COUNT(*) FILTER (WHERE cls = 'x') AS n_x,
       COUNT(*) FILTER (WHERE cls = 'negative') AS n_negative,
       COUNT(*) FILTER (WHERE cls = 'zero') AS n_zero,
       COUNT(*) FILTER (WHERE cls = 'counted') AS n_counted,
       COUNT(*) FILTER (WHERE cls = 'other') AS n_other
FROM classed GROUP BY name
