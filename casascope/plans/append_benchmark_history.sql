-- Trimmed benchmarks of each snapshot date's first load.
-- Independent DuckDB statement of the query over the input tables, used by the tests.
WITH loads AS (
  SELECT snapshot_date, min(loaded_at) AS t FROM listing_rows GROUP BY snapshot_date
), day_rows AS (
  SELECT r.* FROM listing_rows r JOIN loads l ON r.snapshot_date = l.snapshot_date AND r.loaded_at = l.t
), day_filtered AS (
  SELECT listing_id, microzone, url, agency, address, sqm, floor, bathrooms, snapshot_date, price
  FROM day_rows WHERE NOT excluded AND price <> 0 AND sqm BETWEEN 10 AND 1000
), day_by_id AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, listing_id ORDER BY microzone, price, url) AS rn
    FROM day_filtered) WHERE rn = 1
), day_by_fp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY snapshot_date, address, microzone, sqm, price, floor, bathrooms, agency
      ORDER BY listing_id DESC) AS rn
    FROM day_by_id) WHERE rn = 1
),
day_clean AS (
  SELECT *,
    CASE WHEN sqm <= 50 THEN '0_50' WHEN sqm <= 70 THEN '51_70' WHEN sqm <= 90 THEN '71_90'
         WHEN sqm <= 110 THEN '91_110' ELSE '111_500' END AS band,
    CAST(CASE WHEN sqm <= 70 THEN 0.8 ELSE 0.7 END AS DOUBLE) AS factor,
    microzone || CASE WHEN sqm <= 50 THEN '0_50' WHEN sqm <= 70 THEN '51_70' WHEN sqm <= 90 THEN '71_90'
         WHEN sqm <= 110 THEN '91_110' ELSE '111_500' END AS segment
  FROM day_by_fp
),
dpass_1 AS (
  SELECT snapshot_date, microzone || band AS segment, microzone, band, factor, avg_price, avg_price_sqm,
         CAST(trunc(avg_price * factor) AS BIGINT) AS target_price,
         CAST(trunc(avg_price_sqm * factor) AS BIGINT) AS target_price_sqm, n_listings
  FROM (
    SELECT snapshot_date, microzone, band, any_value(factor) AS factor,
           CAST(sum(price) // count(*) AS BIGINT) AS avg_price,
           CAST(sum(price // sqm) // count(*) AS BIGINT) AS avg_price_sqm, count(*) AS n_listings
    FROM day_clean GROUP BY snapshot_date, microzone, band)
),
dkept_1 AS (
  SELECT s.* FROM day_clean s JOIN dpass_1 a USING (snapshot_date, microzone, band)
  WHERE NOT coalesce(CASE WHEN s.band IN ('0_50', '51_70')
              THEN (s.price - a.target_price) / NULLIF(a.target_price, 0)
              ELSE (s.price / s.sqm - a.target_price_sqm) / NULLIF(a.target_price_sqm, 0) END > 1, false) AND s.price <= 10000000
),
dpass_2 AS (
  SELECT snapshot_date, microzone || band AS segment, microzone, band, factor, avg_price, avg_price_sqm,
         CAST(trunc(avg_price * factor) AS BIGINT) AS target_price,
         CAST(trunc(avg_price_sqm * factor) AS BIGINT) AS target_price_sqm, n_listings
  FROM (
    SELECT snapshot_date, microzone, band, any_value(factor) AS factor,
           CAST(sum(price) // count(*) AS BIGINT) AS avg_price,
           CAST(sum(price // sqm) // count(*) AS BIGINT) AS avg_price_sqm, count(*) AS n_listings
    FROM dkept_1 GROUP BY snapshot_date, microzone, band)
),
dkept_2 AS (
  SELECT s.* FROM dkept_1 s JOIN dpass_2 a USING (snapshot_date, microzone, band)
  WHERE NOT coalesce(CASE WHEN s.band IN ('0_50', '51_70')
              THEN (s.price - a.target_price) / NULLIF(a.target_price, 0)
              ELSE (s.price / s.sqm - a.target_price_sqm) / NULLIF(a.target_price_sqm, 0) END > 1, false)
),
dpass_3 AS (
  SELECT snapshot_date, microzone || band AS segment, microzone, band, factor, avg_price, avg_price_sqm,
         CAST(trunc(avg_price * factor) AS BIGINT) AS target_price,
         CAST(trunc(avg_price_sqm * factor) AS BIGINT) AS target_price_sqm, n_listings
  FROM (
    SELECT snapshot_date, microzone, band, any_value(factor) AS factor,
           CAST(sum(price) // count(*) AS BIGINT) AS avg_price,
           CAST(sum(price // sqm) // count(*) AS BIGINT) AS avg_price_sqm, count(*) AS n_listings
    FROM dkept_2 GROUP BY snapshot_date, microzone, band)
),
day_benchmarks AS (
  SELECT * EXCLUDE (pass_no, rn2) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, microzone, band ORDER BY pass_no DESC) AS rn2
    FROM (SELECT *, 1 AS pass_no FROM dpass_1 UNION ALL SELECT *, 2 FROM dpass_2 UNION ALL SELECT *, 3 FROM dpass_3)
  ) WHERE rn2 = 1
)
SELECT snapshot_date, segment, microzone, band, factor, avg_price, avg_price_sqm, target_price, target_price_sqm, n_listings FROM day_benchmarks;
