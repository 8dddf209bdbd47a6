-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH d AS (SELECT DISTINCT message_id, receive_count, sent_at, received_at FROM queue_messages)
SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS window_start,
       count(DISTINCT message_id) AS messages, count(*) AS deliveries,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS late_deliveries,
       max((epoch_us(received_at) - epoch_us(sent_at)) / 1000000.0) AS max_latency_seconds
FROM d GROUP BY 1
