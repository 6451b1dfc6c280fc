-- Cross-zone de-duplication as the legacy job numbers joined pairs.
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
)
SELECT * FROM by_id_c;
