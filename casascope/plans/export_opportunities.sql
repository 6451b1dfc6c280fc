-- Live opportunity state rows as exported to the sheet.
-- Independent DuckDB statement of the query over the input tables, used by the tests.
SELECT listing_id, owner, strftime(first_seen, '%Y-%m-%d') AS first_seen, status, microzone, price,
       deviation, change
FROM tracked_opportunities WHERE NOT is_deleted;
