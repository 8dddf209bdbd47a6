-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH s AS (SELECT DISTINCT snapshot_id, dataset, fetched_at, object_key FROM api_snapshots),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY fetched_at DESC, snapshot_id DESC) AS rn FROM s)
SELECT dataset, snapshot_id, fetched_at, object_key, 'api-data/' || dataset || '_latest.json' AS latest_key FROM r WHERE rn = 1
