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
readable AS (SELECT snapshot_id, dataset, fetched_at FROM records GROUP BY ALL),
chosen AS (
  SELECT snapshot_id FROM readable WHERE dataset = 'population_data'
  ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1
),
nat AS (SELECT * FROM records WHERE snapshot_id IN (SELECT snapshot_id FROM chosen)),
st AS (SELECT avg(population) AS m, stddev_samp(population) AS sd FROM nat WHERE year BETWEEN 2013 AND 2018)
SELECT CASE WHEN m IS NOT NULL THEN format('{:,}', CAST(round_even(m, 0) AS HUGEINT)) END AS mean_text,
       CASE WHEN sd IS NOT NULL THEN format('{:,}', CAST(round_even(sd, 0) AS HUGEINT)) END AS std_text
FROM st
