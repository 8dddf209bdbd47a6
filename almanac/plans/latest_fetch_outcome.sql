-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH a AS (
  SELECT url, fetch_id, status, status = 200 AND content IS NOT NULL AS ok,
         CASE WHEN status = 200 AND content IS NOT NULL THEN md5(content) END AS content_md5, error,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM file_fetches
)
SELECT url, fetch_id, status, ok, content_md5, error FROM a WHERE rn = 1
