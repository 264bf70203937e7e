-- State shares of the reported species over raw lines with the header's field count, fields bound by position.
WITH hdr AS (
  SELECT regexp_replace(unnest(string_split(line, ',')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
         generate_subscripts(string_split(line, ','), 1) AS pos
  FROM side_files WHERE file_name = 'header/checklists.header'
), species AS (
  SELECT DISTINCT regexp_replace(s, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS measure
  FROM side_files, unnest(string_split(line, ',')) AS t(s)
  WHERE file_name = 'species/report.species'
), mpos AS (
  SELECT s.measure, h.pos FROM species s JOIN hdr h ON h.name = s.measure
), lines AS (
  SELECT CASE WHEN line <> '' AND regexp_full_match(line, ',+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
  FROM checklist_text WHERE starts_with(file_name, 'raw/')
), valid AS (
  SELECT fields FROM lines WHERE len(fields) = (SELECT COUNT(*) FROM hdr)
), counted AS (
  SELECT m.measure,
         NULLIF(regexp_replace(v.fields[(SELECT pos FROM hdr WHERE name = 'STATE_PROVINCE')],
                '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS grp,
         COALESCE(CASE WHEN regexp_full_match(v.fields[m.pos], '[+-]?[0-9]+')
                       THEN TRY_CAST(v.fields[m.pos] AS INTEGER) END, 0) AS n
  FROM valid v CROSS JOIN mpos m
), g AS (
  SELECT measure, grp, CAST(SUM(n) AS BIGINT) AS n FROM counted WHERE n >= 0 GROUP BY measure, grp
)
SELECT measure, grp, n, CAST(SUM(n) OVER (PARTITION BY measure) AS BIGINT) AS total,
       CASE WHEN SUM(n) OVER (PARTITION BY measure) = 0 THEN 0.0
            ELSE 100.0 * n / SUM(n) OVER (PARTITION BY measure) END AS pct
FROM g
