-- Each agency's listings, share and rank within its micro-zone, latest snapshot.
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
counts AS (
  SELECT snapshot_date, microzone, agency, count(*) AS n_listings
  FROM by_fp GROUP BY snapshot_date, microzone, agency
)
SELECT snapshot_date, microzone, agency, n_listings,
  n_listings / sum(n_listings) OVER (PARTITION BY snapshot_date, microzone) AS share,
  CAST(dense_rank() OVER (PARTITION BY snapshot_date, microzone ORDER BY n_listings DESC) AS INTEGER) AS rank
FROM counts;
