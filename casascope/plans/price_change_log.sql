-- Each advert's dated prices with the change since its previous sighting.
-- Independent DuckDB statement of the query over the input tables, used by the tests.
WITH loads AS (
  SELECT snapshot_date, max(loaded_at) AS t FROM listing_rows GROUP BY snapshot_date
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
)
SELECT listing_id, snapshot_date, price, previous_price,
  CAST(date_diff('day', prev_date, snapshot_date) // 7 AS INTEGER) AS weeks_since,
  CASE WHEN previous_price IS NULL THEN NULL WHEN price < previous_price THEN 'RIBASSATO'
       WHEN price > previous_price THEN 'RIALZATO' ELSE '0' END AS change
FROM (SELECT listing_id, snapshot_date, price,
        lag(price) OVER (PARTITION BY listing_id ORDER BY snapshot_date) AS previous_price,
        lag(snapshot_date) OVER (PARTITION BY listing_id ORDER BY snapshot_date) AS prev_date
      FROM day_by_id);
