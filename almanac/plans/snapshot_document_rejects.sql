-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH s AS (SELECT DISTINCT * FROM api_snapshots),
d AS (
  SELECT snapshot_id, dataset, object_key, fetched_at, body,
         CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
  FROM s
),
arr AS (
  SELECT *,
         CASE WHEN json_type(doc, '$.data.data') = 'ARRAY' THEN json_extract(doc, '$.data.data')
              WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data')
              WHEN json_type(doc) = 'ARRAY' THEN doc END AS a
  FROM d
),
f AS (
  SELECT snapshot_id, dataset, object_key, fetched_at, doc, a,
         doc IS NOT NULL AS parsed,
         (json_type(doc) = 'OBJECT' AND json_extract(doc, '$.metadata') IS NOT NULL) AS has_meta
  FROM arr
)
SELECT snapshot_id, dataset, object_key,
       CASE WHEN NOT parsed THEN 'not_json' WHEN a IS NULL THEN 'no_records' ELSE 'empty_records' END AS reason
FROM f WHERE NOT parsed OR a IS NULL OR json_array_length(a) = 0
