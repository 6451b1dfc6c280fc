-- Grids in long form under the header taken from row 2.
-- Independent DuckDB statement of the query over the input tables, used by the tests.
WITH h AS (
  SELECT DISTINCT table_id, cells[2:] AS header FROM cell_grids WHERE row_no = 2
), b AS (
  SELECT DISTINCT table_id, row_no, cells FROM cell_grids WHERE row_no >= 3
)
SELECT table_id, row_no, CAST(j AS INTEGER) AS column_no, header[j] AS header,
       CASE WHEN j + 1 <= len(cells) THEN cells[j + 1] END AS value
FROM (SELECT b.table_id, b.row_no, b.cells, h.header, unnest(range(1, len(h.header) + 1)) AS j
      FROM b JOIN h USING (table_id) WHERE len(h.header) > 0);
