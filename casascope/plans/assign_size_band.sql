-- Size band, factor and basis of every listing row.
-- Independent DuckDB statement of the query over the input tables, used by the tests.
SELECT listing_id, microzone, snapshot_date, loaded_at, sqm,
  CASE WHEN sqm < 0 THEN NULL WHEN sqm <= 50 THEN '0_50' WHEN sqm <= 70 THEN '51_70' WHEN sqm <= 90 THEN '71_90'
       WHEN sqm <= 110 THEN '91_110' WHEN sqm >= 111 THEN '111_500' END AS band,
  CASE WHEN sqm < 0 THEN NULL WHEN sqm <= 70 THEN CAST(0.8 AS DOUBLE) WHEN sqm >= 71 THEN CAST(0.7 AS DOUBLE) END AS factor,
  CASE WHEN sqm < 0 THEN NULL WHEN sqm <= 70 THEN 'total' WHEN sqm >= 71 THEN 'per_sqm' END AS basis
FROM listing_rows;
