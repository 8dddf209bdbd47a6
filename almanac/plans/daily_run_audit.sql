-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH m AS (
  SELECT message_id, min(sent_at) AS sent_at, max(body) AS body FROM queue_messages GROUP BY message_id
),
e AS (
  SELECT 'l' AS stage, fetched_at AS seen_at, CAST(listing_id AS VARCHAR) AS item FROM dir_listings WHERE status = 200
  UNION ALL SELECT 'f', fetched_at, url FROM past_fetches WHERE status = 200 AND content_md5 IS NOT NULL
  UNION ALL SELECT 'f', fetched_at, url FROM file_fetches WHERE status = 200 AND content IS NOT NULL
  UNION ALL SELECT 's', fetched_at, CAST(snapshot_id AS VARCHAR) FROM api_snapshots WHERE dataset = 'population_data'
  UNION ALL SELECT 'c', sent_at, CAST(message_id AS VARCHAR) FROM m
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_extract_string(body, '$.type') = 'data_sync_complete'
    AND coalesce(json_array_length(body, '$.Records'), 0) = 0 END
),
d AS (SELECT CAST(timezone('UTC', seen_at) AS DATE) AS day, stage, item FROM e),
n AS (
  SELECT day, count(DISTINCT item) FILTER (stage = 'l') AS listings, count(DISTINCT item) FILTER (stage = 'f') AS files,
         count(DISTINCT item) FILTER (stage = 's') AS snapshots, count(DISTINCT item) FILTER (stage = 'c') AS completions
  FROM d GROUP BY day
),
a AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (
  SELECT a.day, coalesce(listings, 0) AS listings, coalesce(files, 0) AS files, coalesce(snapshots, 0) AS snapshots,
         coalesce(completions, 0) AS completions
  FROM a LEFT JOIN n USING (day)
)
SELECT *, CASE WHEN listings = 0 THEN 'listing' WHEN files = 0 THEN 'download' WHEN snapshots = 0 THEN 'snapshot'
               WHEN completions = 0 THEN 'completion' END AS stopped_at
FROM f
