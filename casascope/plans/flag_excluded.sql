-- Auction or new-build flag of each document.
-- Independent DuckDB statement of the query over the input tables, used by the tests.
WITH docs AS (
  SELECT doc_id, microzone AS row_microzone, snapshot_date,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM advert_docs
), parsed AS (
  SELECT doc_id, row_microzone, snapshot_date, j,
    j IS NULL AS invalid,
    json_type(j, '$.listing') IS NULL OR json_type(j, '$.listing') = 'NULL' AS no_listing,
    coalesce(json_array_length(j, '$.listing.properties'), 0) = 0 AS no_props,
    json_extract(j, '$.listing.properties[0]') AS p,
    coalesce(
      CASE WHEN json_type(j, '$.listing.id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN CAST(CAST(trunc(CAST(json_extract_string(j, '$.listing.id') AS DOUBLE)) AS BIGINT) AS VARCHAR)
           ELSE json_extract_string(j, '$.listing.id') END,
      nullif(regexp_extract(json_extract_string(j, '$.url'), '/annunci/([0-9]+)/', 1), '')) AS lid
  FROM docs
), ok AS (
  SELECT * FROM parsed WHERE NOT invalid AND p IS NOT NULL AND json_type(p) <> 'NULL'
)
SELECT doc_id,
  coalesce(TRY_CAST(json_extract_string(j, '$.trovakasa.inAsta') AS DOUBLE) > 0, false)
  OR coalesce(json_extract_string(p, '$.condition.id') = '1', false)
  OR coalesce(contains(json_extract_string(p, '$.description'), ' asta '), false)
  OR coalesce(contains(json_extract_string(p, '$.description'), ' giudiziari'), false)
  OR contains(coalesce(json_extract_string(j, '$.listing.advertiser.agency.displayName'), 'Private'), 'Tribunale') AS excluded
FROM ok;
