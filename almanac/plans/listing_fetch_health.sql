-- Reference result of the query of the same name, for DuckDB over the raw tables.
SELECT base_url, count(*) AS fetches, count(*) FILTER (WHERE status <> 200) AS failures,
       count(*) FILTER (WHERE status = 403) AS refused, max(fetched_at) FILTER (WHERE status = 200) AS last_success_at,
       arg_max(status, (fetched_at, listing_id)) AS last_status
FROM dir_listings GROUP BY base_url
