-- Tracked opportunities whose deviation is null or at most 0.1.
-- Independent DuckDB statement of the query over the input tables, used by the tests.
SELECT listing_id, owner, status, deviation, change FROM tracked_opportunities
WHERE deviation IS NULL OR deviation <= 0.1;
