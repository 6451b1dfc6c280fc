-- Segments of the latest snapshot never seen in an earlier snapshot.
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
all_loads AS (
  SELECT snapshot_date, max(loaded_at) AS t FROM listing_rows GROUP BY snapshot_date
), all_rows AS (
  SELECT r.* FROM listing_rows r JOIN all_loads l ON r.snapshot_date = l.snapshot_date AND r.loaded_at = l.t
), all_filtered AS (
  SELECT listing_id, microzone, url, agency, address, sqm, floor, bathrooms, snapshot_date, price
  FROM all_rows WHERE NOT excluded AND price <> 0 AND sqm BETWEEN 10 AND 1000
), all_by_id AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, listing_id ORDER BY microzone, price, url) AS rn
    FROM all_filtered) WHERE rn = 1
), all_by_fp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY snapshot_date, address, microzone, sqm, price, floor, bathrooms, agency
      ORDER BY listing_id DESC) AS rn
    FROM all_by_id) WHERE rn = 1
),
all_clean AS (
  SELECT *,
    CASE WHEN sqm <= 50 THEN '0_50' WHEN sqm <= 70 THEN '51_70' WHEN sqm <= 90 THEN '71_90'
         WHEN sqm <= 110 THEN '91_110' ELSE '111_500' END AS band,
    CAST(CASE WHEN sqm <= 70 THEN 0.8 ELSE 0.7 END AS DOUBLE) AS factor,
    microzone || CASE WHEN sqm <= 50 THEN '0_50' WHEN sqm <= 70 THEN '51_70' WHEN sqm <= 90 THEN '71_90'
         WHEN sqm <= 110 THEN '91_110' ELSE '111_500' END AS segment
  FROM all_by_fp
)
SELECT microzone || band AS segment, microzone, band, any_value(factor) AS factor,
       count(*) AS n_listings, CAST(NULL AS BIGINT) AS avg_price, CAST(NULL AS BIGINT) AS avg_price_sqm
FROM clean
WHERE (microzone, band) NOT IN (
  SELECT (microzone, band) FROM all_clean WHERE snapshot_date < (SELECT d FROM snap))
GROUP BY microzone, band;
