-- Valid seed lines split into their ten fields.
-- Independent DuckDB statement of the query over the input tables, used by the tests.
WITH seed_text AS (
  SELECT line_no, regexp_replace(line, '[\s\r]+$', '') AS t FROM seed_lines
), seeds AS (
  SELECT line_no, p[1] AS source, p[2] AS country_code, p[3] AS region_code, p[4] AS province_code,
         p[5] AS city_code, p[6] AS zone_code, p[7] AS zone_desc, p[8] AS microzone_code, p[9] AS url,
         p[10] AS key, p[6] || p[8] AS microzone
  FROM (SELECT line_no, t, string_split(t, '|') AS p FROM seed_text)
  WHERE t <> '' AND len(p) = 10
)
SELECT * FROM seeds;
