-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH m AS (SELECT message_id, max(receive_count) AS attempts, max(body) AS body FROM queue_messages GROUP BY message_id),
r AS (
  SELECT message_id, body, attempts,
         CASE WHEN body IS NOT NULL AND coalesce(CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) END, '') <> 'OBJECT' THEN 'invalid_body'
              WHEN attempts >= 3 THEN 'max_deliveries' END AS reason
  FROM m
)
SELECT message_id, body, reason, attempts FROM r WHERE reason IS NOT NULL
