-- Links of each seed's kept result pages.
-- Independent DuckDB statement of the query over the input tables, used by the tests.
WITH seed_text AS (
  SELECT line_no, regexp_replace(line, '[\s\r]+$', '') AS t FROM seed_lines
), seeds AS (
  SELECT line_no, p[1] AS source, p[2] AS country_code, p[3] AS region_code, p[4] AS province_code,
         p[5] AS city_code, p[6] AS zone_code, p[7] AS zone_desc, p[8] AS microzone_code, p[9] AS url,
         p[10] AS key, p[6] || p[8] AS microzone
  FROM (SELECT line_no, t, string_split(t, '|') AS p FROM seed_text)
  WHERE t <> '' AND len(p) = 10
),
ok AS (
  SELECT page_id, url, fetched_at, html,
    CASE WHEN regexp_matches(html, '(?is)<ul[^>]*class="annunci-list[^"]*"')
    THEN list_filter(list_transform(
      regexp_extract_all(regexp_extract(html, '(?is)<ul[^>]*class="annunci-list[^"]*"[^>]*>(.*?)</ul>', 1),
                         '(?is)<li[^>]*>(.*?)</li>', 1),
      lambda li: CASE WHEN regexp_matches(regexp_extract(li, '(?is)<a\b([^>]*)>', 1), 'href=')
                 THEN regexp_extract(regexp_extract(li, '(?is)<a\b([^>]*)>', 1), 'href="([^"]*)"', 1) END),
      lambda h: h IS NOT NULL) END AS hrefs
  FROM page_archive WHERE http_status = 200 AND html IS NOT NULL
),
seed_urls AS (
  SELECT DISTINCT url AS seed_url FROM seeds
), cand AS (
  SELECT s.seed_url, 1 AS page_no, o.url, o.fetched_at, o.page_id, coalesce(o.hrefs, []) AS hrefs
  FROM ok o JOIN seed_urls s ON o.url = s.seed_url
  UNION ALL
  SELECT s.seed_url, CAST(regexp_extract(o.url, '&pag=([0-9]+)$', 1) AS INTEGER), o.url, o.fetched_at, o.page_id,
         coalesce(o.hrefs, [])
  FROM ok o JOIN seed_urls s ON o.url = s.seed_url || '&pag=' || regexp_extract(o.url, '&pag=([0-9]+)$', 1)
  WHERE regexp_matches(o.url, '&pag=[0-9]+$') AND TRY_CAST(regexp_extract(o.url, '&pag=([0-9]+)$', 1) AS INTEGER) > 1
), latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seed_url, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn FROM cand
  ) WHERE rn = 1
), flagged AS (
  SELECT *, row_number() OVER (PARTITION BY seed_url ORDER BY page_no) AS rk,
         coalesce(min(CASE WHEN len(hrefs) >= 25 THEN 1 ELSE 0 END) OVER (
           PARTITION BY seed_url ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS full_before
  FROM latest
), kept AS (
  SELECT seed_url, page_no, hrefs, len(hrefs) AS n_links FROM flagged WHERE page_no = rk AND full_before = 1
), links AS (
  SELECT seed_url, page_no, unnest(range(1, len(hrefs) + 1)) AS position, unnest(hrefs) AS href FROM kept
)
SELECT seed_url, CAST(page_no AS INTEGER) AS page_no, CAST(position AS INTEGER) AS position, href FROM links;
