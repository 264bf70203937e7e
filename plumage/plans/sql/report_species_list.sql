-- Distinct reported species in order of first listing, with header position and listing count.
WITH hdr AS (
  SELECT regexp_replace(unnest(string_split(line, ',')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
         generate_subscripts(string_split(line, ','), 1) AS pos
  FROM side_files WHERE file_name = 'header/checklists.header'
), listed AS (
  SELECT regexp_replace(unnest(string_split(line, ',')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS species,
         generate_subscripts(string_split(line, ','), 1) AS i
  FROM side_files WHERE file_name = 'species/report.species'
), agg AS (
  SELECT species, MIN(i) AS first_i, CAST(COUNT(*) AS INTEGER) AS times_listed
  FROM listed WHERE species <> '' GROUP BY species
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY first_i) AS INTEGER) AS list_no, species,
       CAST(h.pos AS INTEGER) AS pos, times_listed
FROM agg JOIN hdr h ON h.name = agg.species
