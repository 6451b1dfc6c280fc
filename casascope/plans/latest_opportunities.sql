-- The ten newest opportunities not marked lost.
-- Independent DuckDB statement of the query over the input tables, used by the tests.
SELECT listing_id, first_seen, status, owner, microzone, address, sqm, floor, price, price_sqm,
       deviation, agency, url
FROM tracked_opportunities WHERE change <> 'LOST OPP!'
ORDER BY first_seen DESC, listing_id, url LIMIT 10;
