-- Status of every arrival of a CSV increment file.
WITH l AS (
  SELECT file_name, arrived_at, line_no,
         string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM visit_incr_lines
), d AS (
  SELECT file_name, arrived_at, line_no,
         len(f) <> 5
         OR (f[1] <> '' AND NOT regexp_full_match(f[1], '\s*[+-]?[0-9]+\s*'))
         OR (f[2] <> '' AND (NOT regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             OR TRY_STRPTIME(f[2], '%Y-%m-%d') IS NULL))
         OR (f[3] <> '' AND NOT regexp_full_match(f[3], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))
         OR (f[4] <> '' AND NOT regexp_full_match(f[4], '\s*[+-]?[0-9]+\s*'))
         OR (f[5] <> '' AND NOT regexp_full_match(f[5], '\s*[+-]?[0-9]+\s*')) AS bad
  FROM l WHERE line_no > 1
), files AS (
  SELECT file_name, arrived_at, COUNT(*) FILTER (WHERE line_no > 1) AS data_lines
  FROM visit_incr_lines GROUP BY ALL
), bad AS (
  SELECT file_name, arrived_at, MIN(line_no) AS bad_line FROM d WHERE bad GROUP BY ALL
), firsts AS (
  SELECT file_name, MIN(arrived_at) AS first_at FROM visit_incr_lines GROUP BY ALL
)
SELECT f.file_name, f.arrived_at,
       CASE WHEN f.arrived_at > x.first_at THEN 'repeat'
            WHEN b.bad_line IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS status,
       f.data_lines::BIGINT AS data_lines,
       CASE WHEN f.arrived_at > x.first_at THEN NULL ELSE b.bad_line END::INTEGER AS bad_line
FROM files f JOIN firsts x USING (file_name)
LEFT JOIN bad b USING (file_name, arrived_at)
