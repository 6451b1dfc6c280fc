-- Advert links of each result page in document order.
-- Independent DuckDB statement of the query over the input tables, used by the tests.
WITH ok AS (
  SELECT page_id, url, fetched_at, html,
    CASE WHEN regexp_matches(html, '(?is)<ul[^>]*class="annunci-list[^"]*"')
    THEN list_filter(list_transform(
      regexp_extract_all(regexp_extract(html, '(?is)<ul[^>]*class="annunci-list[^"]*"[^>]*>(.*?)</ul>', 1),
                         '(?is)<li[^>]*>(.*?)</li>', 1),
      lambda li: CASE WHEN regexp_matches(regexp_extract(li, '(?is)<a\b([^>]*)>', 1), 'href=')
                 THEN regexp_extract(regexp_extract(li, '(?is)<a\b([^>]*)>', 1), 'href="([^"]*)"', 1) END),
      lambda h: h IS NOT NULL) END AS hrefs
  FROM page_archive WHERE http_status = 200 AND html IS NOT NULL
)
SELECT page_id, url, CAST(unnest(range(1, len(hrefs) + 1)) AS INTEGER) AS position, unnest(hrefs) AS href
FROM ok WHERE hrefs IS NOT NULL;
