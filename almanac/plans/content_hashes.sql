-- Reference result of the query of the same name, for DuckDB over the raw tables.
SELECT fetch_id, url, md5(content) AS content_md5, CAST(octet_length(content) AS BIGINT) AS size_bytes
FROM file_fetches WHERE status = 200 AND content IS NOT NULL
