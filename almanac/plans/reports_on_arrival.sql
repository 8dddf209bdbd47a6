-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH m AS (SELECT message_id, max(body) AS body, count(DISTINCT receive_count) AS deliveries FROM queue_messages GROUP BY message_id)
SELECT message_id,
       CASE WHEN coalesce(CASE WHEN json_valid(coalesce(body, '{}')) THEN json_type(CAST(coalesce(body, '{}') AS JSON)) END, '') = 'OBJECT'
            THEN 'processed' ELSE 'quarantined' END AS status,
       deliveries
FROM m
