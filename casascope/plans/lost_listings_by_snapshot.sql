-- Adverts new, returned, gone, cut and risen per snapshot and micro-zone.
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
),
dates AS (
  SELECT snapshot_date AS d, row_number() OVER (ORDER BY snapshot_date) AS i
  FROM (SELECT DISTINCT snapshot_date FROM listing_rows)
), pairs AS (
  SELECT a.d AS p, b.d AS d FROM dates a JOIN dates b ON b.i = a.i + 1
), cur AS (
  SELECT pr.d, x.listing_id, x.price, x.microzone FROM pairs pr JOIN day_by_id x ON x.snapshot_date = pr.d
), prev AS (
  SELECT pr.d, x.listing_id, x.price, x.microzone FROM pairs pr JOIN day_by_id x ON x.snapshot_date = pr.p
), changes AS (
  SELECT coalesce(c.d, p.d) AS snapshot_date, coalesce(c.listing_id, p.listing_id) AS listing_id,
         p.price AS previous_price, c.price AS price,
         CASE WHEN p.listing_id IS NULL THEN 'new' WHEN c.listing_id IS NULL THEN 'gone'
              WHEN c.price < p.price THEN 'cut' WHEN c.price > p.price THEN 'rise' ELSE 'same' END AS event,
         coalesce(c.microzone, p.microzone) AS microzone
  FROM cur c FULL OUTER JOIN prev p ON c.d = p.d AND c.listing_id = p.listing_id
),
first_seen AS (
  SELECT listing_id, min(snapshot_date) AS f FROM day_by_id GROUP BY listing_id
), tagged AS (
  SELECT c.*, CASE WHEN c.event = 'new' AND fs.f < c.snapshot_date THEN 'returned' ELSE c.event END AS ev
  FROM changes c LEFT JOIN first_seen fs USING (listing_id)
)
SELECT snapshot_date, microzone,
  count(*) FILTER (WHERE ev = 'new') AS n_new, count(*) FILTER (WHERE ev = 'returned') AS n_returned,
  count(*) FILTER (WHERE ev = 'gone') AS n_gone, count(*) FILTER (WHERE ev = 'cut') AS n_cut,
  count(*) FILTER (WHERE ev = 'rise') AS n_rise
FROM tagged GROUP BY snapshot_date, microzone;
