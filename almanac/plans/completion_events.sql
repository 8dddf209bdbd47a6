-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH m AS (
  SELECT message_id, min(sent_at) AS sent_at, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
         count(DISTINCT receive_count) AS deliveries, max(body) AS body
  FROM queue_messages GROUP BY message_id
),
d AS (
  SELECT *, coalesce(body, '{}') AS t,
         CASE WHEN json_valid(coalesce(body, '{}')) THEN CAST(coalesce(body, '{}') AS JSON) END AS doc
  FROM m
),
k AS (
  SELECT *,
         CASE WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'invalid'
              WHEN json_type(doc, '$.Records') = 'ARRAY' AND json_array_length(doc, '$.Records') > 0 THEN 'object_created'
              WHEN json_extract_string(doc, '$.type') = 'data_sync_complete' THEN 'sync_complete'
              WHEN json_extract(doc, '$.Event') IS NOT NULL THEN 'test'
              ELSE 'empty' END AS kind
  FROM d
)
SELECT message_id, timezone('UTC', TRY_CAST(json_extract_string(doc, '$.timestamp') AS TIMESTAMP)) AS completed_at,
       TRY_CAST(json_extract_string(doc, '$.bls_files') AS BIGINT) AS bls_files,
       json_extract_string(doc, '$.population_key') AS population_key, sent_at
FROM k WHERE kind <> 'invalid' AND json_extract_string(doc, '$.type') = 'data_sync_complete'
