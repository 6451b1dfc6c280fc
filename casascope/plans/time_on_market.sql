-- Per advert: first and last sighting, snapshots listed, first and last price.
-- Independent DuckDB statement of the query over the input tables, used by the tests.
WITH loads AS (
  SELECT snapshot_date, max(loaded_at) AS t FROM listing_rows GROUP BY snapshot_date
), day_rows AS (
  SELECT r.* FROM listing_rows r JOIN loads l ON r.snapshot_date = l.snapshot_date AND r.loaded_at = l.t
), day_filtered AS (
  SELECT listing_id, microzone, url, snapshot_date, price
  FROM day_rows WHERE NOT excluded AND price <> 0 AND sqm BETWEEN 10 AND 1000
), daily AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, listing_id ORDER BY microzone, price, url) AS rn
    FROM day_filtered) WHERE rn = 1
), per_id AS (
  SELECT listing_id,
    arg_max(microzone, snapshot_date) AS microzone,
    min(snapshot_date) AS first_seen,
    max(snapshot_date) AS last_seen,
    count(*) AS n_snapshots,
    arg_min(price, snapshot_date) AS first_price,
    arg_max(price, snapshot_date) AS last_price
  FROM daily GROUP BY listing_id
)
SELECT listing_id, microzone, first_seen, last_seen, n_snapshots,
  CAST(date_diff('day', first_seen, last_seen) // 7 AS INTEGER) AS weeks_listed,
  first_price, last_price, last_price - first_price AS price_change,
  last_seen = (SELECT max(snapshot_date) FROM loads) AS still_listed
FROM per_id;
