-- Benchmarks on the compat chain with the integer small-band outlier test.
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
by_id_c AS (
  SELECT f.* FROM filtered f JOIN (
    SELECT listing_id, count(*) AS n, min(microzone) AS zmin, max(microzone) AS zmax
    FROM filtered GROUP BY listing_id
  ) g USING (listing_id)
  WHERE g.zmin = g.zmax OR (g.n = 2 AND f.microzone = g.zmin)
),
by_fp_c AS (
  SELECT * FROM by_id_c WHERE listing_id NOT IN (
    SELECT a.listing_id FROM by_id_c a JOIN by_id_c b
      ON a.address IS NOT DISTINCT FROM b.address AND a.microzone IS NOT DISTINCT FROM b.microzone
     AND a.sqm IS NOT DISTINCT FROM b.sqm AND a.price IS NOT DISTINCT FROM b.price
     AND a.floor IS NOT DISTINCT FROM b.floor AND a.bathrooms IS NOT DISTINCT FROM b.bathrooms
     AND a.agency IS NOT DISTINCT FROM b.agency AND a.listing_id <> b.listing_id
    GROUP BY a.listing_id HAVING count(*) > 1)
),
clean AS (
  SELECT *,
    CASE WHEN sqm <= 50 THEN '0_50' WHEN sqm <= 70 THEN '51_70' WHEN sqm <= 90 THEN '71_90'
         WHEN sqm <= 110 THEN '91_110' ELSE '111_500' END AS band,
    CAST(CASE WHEN sqm <= 70 THEN 0.8 ELSE 0.7 END AS DOUBLE) AS factor,
    microzone || CASE WHEN sqm <= 50 THEN '0_50' WHEN sqm <= 70 THEN '51_70' WHEN sqm <= 90 THEN '71_90'
         WHEN sqm <= 110 THEN '91_110' ELSE '111_500' END AS segment
  FROM by_fp_c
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
              THEN CAST((s.price - a.target_price) // NULLIF(a.target_price, 0) AS DOUBLE)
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
              THEN CAST((s.price - a.target_price) // NULLIF(a.target_price, 0) AS DOUBLE)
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
benchmarks AS (
  SELECT * EXCLUDE (pass_no) FROM (
    SELECT *, row_number() OVER (PARTITION BY microzone, band ORDER BY pass_no DESC) AS rn2
    FROM (SELECT *, 1 AS pass_no FROM pass_1 UNION ALL SELECT *, 2 FROM pass_2 UNION ALL SELECT *, 3 FROM pass_3)
  ) WHERE rn2 = 1
)
SELECT segment, microzone, band, factor, avg_price, avg_price_sqm, target_price, target_price_sqm, n_listings FROM benchmarks;
