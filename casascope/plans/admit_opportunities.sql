-- Scored listings not yet tracked, admitted as new opportunities.
-- Independent DuckDB statement of the query over the input tables, used by the tests.
WITH snap AS (
  SELECT max(snapshot_date) AS d FROM listing_rows
), last_load AS (
  SELECT max(r.loaded_at) AS t FROM listing_rows r, snap WHERE r.snapshot_date = snap.d
), load_rows AS (
  SELECT r.* FROM listing_rows r, snap, last_load
  WHERE r.snapshot_date = snap.d AND r.loaded_at = last_load.t
),
filtered AS (
  SELECT listing_id, microzone, url, agency, address, sqm, floor, bathrooms, snapshot_date, price
  FROM load_rows
  WHERE NOT excluded AND price <> 0 AND sqm BETWEEN 10 AND 1000
),
by_id AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY microzone, price, url) AS rn
    FROM filtered
  ) WHERE rn = 1
),
by_fp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY address, microzone, sqm, price, floor, bathrooms, agency
      ORDER BY snapshot_date DESC, listing_id DESC) AS rn
    FROM by_id
  ) WHERE rn = 1
),
clean AS (
  SELECT *,
    CASE WHEN sqm <= 50 THEN '0_50' WHEN sqm <= 70 THEN '51_70' WHEN sqm <= 90 THEN '71_90'
         WHEN sqm <= 110 THEN '91_110' ELSE '111_500' END AS band,
    CAST(CASE WHEN sqm <= 70 THEN 0.8 ELSE 0.7 END AS DOUBLE) AS factor,
    microzone || CASE WHEN sqm <= 50 THEN '0_50' WHEN sqm <= 70 THEN '51_70' WHEN sqm <= 90 THEN '71_90'
         WHEN sqm <= 110 THEN '91_110' ELSE '111_500' END AS segment
  FROM by_fp
),
pass_1 AS (
  SELECT microzone || band AS segment, microzone, band, factor, avg_price, avg_price_sqm,
         CAST(trunc(avg_price * factor) AS BIGINT) AS target_price,
         CAST(trunc(avg_price_sqm * factor) AS BIGINT) AS target_price_sqm,
         n_listings
  FROM (
    SELECT microzone, band, any_value(factor) AS factor,
           CAST(sum(price) // count(*) AS BIGINT) AS avg_price,
           CAST(sum(price // sqm) // count(*) AS BIGINT) AS avg_price_sqm,
           count(*) AS n_listings
    FROM clean GROUP BY microzone, band
  )
),
kept_1 AS (
  SELECT s.* FROM clean s JOIN pass_1 a USING (microzone, band)
  WHERE NOT coalesce(CASE WHEN s.band IN ('0_50', '51_70')
              THEN (s.price - a.target_price) / NULLIF(a.target_price, 0)
              ELSE (s.price / s.sqm - a.target_price_sqm) / NULLIF(a.target_price_sqm, 0) END > 1, false) AND s.price <= 10000000
),
pass_2 AS (
  SELECT microzone || band AS segment, microzone, band, factor, avg_price, avg_price_sqm,
         CAST(trunc(avg_price * factor) AS BIGINT) AS target_price,
         CAST(trunc(avg_price_sqm * factor) AS BIGINT) AS target_price_sqm,
         n_listings
  FROM (
    SELECT microzone, band, any_value(factor) AS factor,
           CAST(sum(price) // count(*) AS BIGINT) AS avg_price,
           CAST(sum(price // sqm) // count(*) AS BIGINT) AS avg_price_sqm,
           count(*) AS n_listings
    FROM kept_1 GROUP BY microzone, band
  )
),
kept_2 AS (
  SELECT s.* FROM kept_1 s JOIN pass_2 a USING (microzone, band)
  WHERE NOT coalesce(CASE WHEN s.band IN ('0_50', '51_70')
              THEN (s.price - a.target_price) / NULLIF(a.target_price, 0)
              ELSE (s.price / s.sqm - a.target_price_sqm) / NULLIF(a.target_price_sqm, 0) END > 1, false)
),
pass_3 AS (
  SELECT microzone || band AS segment, microzone, band, factor, avg_price, avg_price_sqm,
         CAST(trunc(avg_price * factor) AS BIGINT) AS target_price,
         CAST(trunc(avg_price_sqm * factor) AS BIGINT) AS target_price_sqm,
         n_listings
  FROM (
    SELECT microzone, band, any_value(factor) AS factor,
           CAST(sum(price) // count(*) AS BIGINT) AS avg_price,
           CAST(sum(price // sqm) // count(*) AS BIGINT) AS avg_price_sqm,
           count(*) AS n_listings
    FROM kept_2 GROUP BY microzone, band
  )
),
scored AS (
  SELECT s.listing_id, s.microzone, s.band, s.segment, s.sqm, s.price, s.snapshot_date,
         CAST(s.price // s.sqm AS BIGINT) AS price_sqm, a.target_price, a.target_price_sqm,
         CASE WHEN s.band IN ('0_50', '51_70')
              THEN (s.price - a.target_price) / NULLIF(a.target_price, 0)
              ELSE (s.price / s.sqm - a.target_price_sqm) / NULLIF(a.target_price_sqm, 0) END AS deviation
  FROM kept_2 s JOIN pass_3 a USING (microzone, band)
),
admitted AS (
  SELECT listing_id, CAST(NULL AS VARCHAR) AS owner, snapshot_date AS first_seen, 'Nuova' AS status,
         microzone, band, segment, snapshot_date, price, price_sqm, deviation, '0' AS change, false AS is_deleted
  FROM scored
  WHERE listing_id NOT IN (SELECT listing_id FROM tracked_opportunities) AND deviation <= 10
)
SELECT * FROM admitted;
