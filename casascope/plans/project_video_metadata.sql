-- Flat video records of each playlist's non-null entries.
-- Independent DuckDB statement of the query over the input tables, used by the tests.
SELECT playlist_id, CAST(pos - 1 AS INTEGER) AS position, e.id AS id, e.title AS title,
  CASE WHEN regexp_full_match(e.upload_date, '[0-9]{8}')
       THEN strftime(TRY_STRPTIME(e.upload_date, '%Y%m%d'), '%d-%m-%Y') END AS upload_date,
  e.duration AS duration, e.view_count AS view_count, e.like_count AS like_count, e.dislike_count AS dislike_count
FROM (SELECT playlist_id, unnest(entries) AS e, unnest(range(1, len(entries) + 1)) AS pos
      FROM video_playlists WHERE entries IS NOT NULL AND len(entries) > 0)
WHERE e IS NOT NULL;
