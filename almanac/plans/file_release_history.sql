-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH downloads AS (
  SELECT url, fetched_at, fetch_id, content_md5, size_bytes FROM past_fetches WHERE status = 200 AND content_md5 IS NOT NULL
  UNION ALL
  SELECT url, fetched_at, fetch_id, md5(content), octet_length(content) FROM file_fetches WHERE status = 200 AND content IS NOT NULL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id)
            - row_number() OVER (PARTITION BY url, content_md5 ORDER BY fetched_at, fetch_id) AS run
  FROM downloads
),
runs AS (
  SELECT url, content_md5, arg_min(size_bytes, (fetched_at, fetch_id)) AS size_bytes, min((fetched_at, fetch_id)) AS start,
         min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS downloads
  FROM numbered GROUP BY url, content_md5, run
)
SELECT url, row_number() OVER (PARTITION BY url ORDER BY start) AS edition, content_md5, size_bytes, first_seen, last_seen, downloads,
       EXISTS (SELECT 1 FROM runs e WHERE e.url = r.url AND e.content_md5 = r.content_md5 AND e.start < r.start) AS returned
FROM runs r
