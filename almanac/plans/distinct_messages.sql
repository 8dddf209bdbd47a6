-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH m AS (
  SELECT message_id, min(sent_at) AS sent_at, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
         count(DISTINCT receive_count) AS deliveries, max(body) AS body
  FROM queue_messages GROUP BY message_id
)
SELECT message_id, sent_at, first_received_at, last_received_at, deliveries, body FROM m
