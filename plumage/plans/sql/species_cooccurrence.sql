-- How often checklists find both species of a pair, against what chance would give.
WITH species AS (
  SELECT DISTINCT regexp_replace(s, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS measure
  FROM side_files, unnest(string_split(line, ',')) AS t(s) WHERE file_name = 'species/report.species'
), src AS (
  SELECT row_number() OVER () AS id, COALESCE(COLUMNS(* EXCLUDE (loaded_at)), '') FROM checklist_rows
), cells AS (
  UNPIVOT src ON COLUMNS(* EXCLUDE (id)) INTO NAME measure VALUE raw
), counted AS (
  SELECT id, measure, raw,
         COALESCE(CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+') THEN TRY_CAST(raw AS INTEGER) END, 0) AS n
  FROM cells JOIN species USING (measure) WHERE NOT regexp_full_match(raw, '[\x00-\x20]*\??[\x00-\x20]*')
), seen AS (
  SELECT id, measure, CAST(raw = 'X' OR n > 0 AS INTEGER) AS found FROM counted WHERE n >= 0
), pairs AS (
  SELECT a.measure AS species_a, b.measure AS species_b, COUNT(*) AS n_checklists, SUM(a.found) AS n_a,
         SUM(b.found) AS n_b, SUM(a.found * b.found) AS n_both
  FROM seen a JOIN seen b ON a.id = b.id AND a.measure < b.measure GROUP BY 1, 2
)
SELECT a.measure AS species_a, b.measure AS species_b, COALESCE(n_checklists, 0) AS n_checklists,
       CAST(COALESCE(n_a, 0) AS BIGINT) AS n_a, CAST(COALESCE(n_b, 0) AS BIGINT) AS n_b,
       CAST(COALESCE(n_both, 0) AS BIGINT) AS n_both,
       CASE WHEN n_a > 0 AND n_b > 0 THEN CAST(n_both AS DOUBLE) * n_checklists / (CAST(n_a AS DOUBLE) * n_b) END AS lift
FROM species a JOIN species b ON a.measure < b.measure
LEFT JOIN pairs p ON p.species_a = a.measure AND p.species_b = b.measure
