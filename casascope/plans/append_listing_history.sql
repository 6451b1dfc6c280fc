-- Banded rows of each snapshot date's first load.
-- Independent DuckDB statement of the query over the input tables, used by the tests.
WITH first_load AS (SELECT snapshot_date, min(loaded_at) AS t FROM listing_rows GROUP BY snapshot_date)
SELECT listing_id, microzone, sqm, price,
  CASE WHEN sqm < 0 THEN NULL WHEN sqm <= 50 THEN '0_50' WHEN sqm <= 70 THEN '51_70' WHEN sqm <= 90 THEN '71_90'
       WHEN sqm <= 110 THEN '91_110' WHEN sqm >= 111 THEN '111_500' END AS band,
  r.snapshot_date, r.loaded_at
FROM listing_rows r JOIN first_load f ON r.snapshot_date = f.snapshot_date AND r.loaded_at = f.t;
