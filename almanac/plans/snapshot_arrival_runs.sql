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
elems AS (
  SELECT snapshot_id, dataset, fetched_at, unnest(json_extract(a, '$[*]')) AS r FROM arr WHERE a IS NOT NULL
),
records AS (
  SELECT snapshot_id, dataset, fetched_at,
         coalesce(json_extract_string(r, '$."ID Nation"'), json_extract_string(r, '$."ID State"')) AS geo_id,
         CASE WHEN TRY_CAST(json_extract_string(r, '$.Year') AS DECIMAL(38,10)) = floor(TRY_CAST(json_extract_string(r, '$.Year') AS DECIMAL(38,10)))
              THEN TRY_CAST(TRY_CAST(json_extract_string(r, '$.Year') AS DECIMAL(38,10)) AS INTEGER) END AS year,
         CASE WHEN TRY_CAST(json_extract_string(r, '$.Population') AS DECIMAL(38,10)) = floor(TRY_CAST(json_extract_string(r, '$.Population') AS DECIMAL(38,10)))
              THEN TRY_CAST(TRY_CAST(json_extract_string(r, '$.Population') AS DECIMAL(38,10)) AS BIGINT) END AS population
  FROM elems WHERE json_type(r) = 'OBJECT'
),
readable AS (SELECT DISTINCT snapshot_id FROM records WHERE dataset = 'population_data'),
stats AS (
  SELECT snapshot_id, avg(population) AS mean_population, stddev_samp(population) AS std_population
  FROM records WHERE dataset = 'population_data' AND year BETWEEN 2013 AND 2018 GROUP BY snapshot_id
),
ordered AS (
  SELECT s.object_key, s.arrived_at,
         max(CASE WHEN rd.snapshot_id IS NOT NULL THEN {'f': s.fetched_at, 'id': s.snapshot_id} END)
           OVER (ORDER BY s.arrived_at, s.snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM (SELECT DISTINCT snapshot_id, dataset, object_key, fetched_at, arrived_at FROM api_snapshots) s
  LEFT JOIN readable rd ON rd.snapshot_id = s.snapshot_id
)
SELECT o.object_key, o.arrived_at, o.best.id AS used_snapshot_id, st.mean_population, st.std_population
FROM ordered o LEFT JOIN stats st ON st.snapshot_id = o.best.id
WHERE o.object_key LIKE 'api-data/%' AND o.object_key LIKE '%.json' AND o.object_key NOT LIKE '%\_latest.json' ESCAPE '\'
