-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
raw AS (SELECT DISTINCT * FROM observations),
t AS (
  SELECT nullif(trim(series_id, w), '') AS series_id,
         nullif(trim(year, w), '') AS year_t,
         nullif(trim(period, w), '') AS period,
         nullif(trim(value, w), '') AS value_t,
         nullif(trim(footnote_codes, w), '') AS footnote_codes,
         nullif(trim(file_name, w), '') AS file_name,
         line_no
  FROM raw, ws
),
cleaned AS (
  SELECT series_id,
         CASE WHEN regexp_full_match(year_t, '[+-]?[0-9]+') THEN TRY_CAST(year_t AS INTEGER) END AS year,
         period,
         CASE WHEN regexp_full_match(value_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(value_t AS DOUBLE) END AS value,
         footnote_codes, file_name, line_no
  FROM t
  WHERE series_id IS NOT NULL
    AND (CASE WHEN regexp_full_match(year_t, '[+-]?[0-9]+') THEN TRY_CAST(year_t AS INTEGER) END) IS NOT NULL
),
totals AS (
  SELECT series_id, year, CAST(sum(CAST(value AS DECIMAL(18,3))) AS DOUBLE) AS total
  FROM cleaned WHERE period LIKE 'Q%' AND value IS NOT NULL GROUP BY ALL
),
s AS (SELECT DISTINCT * FROM api_snapshots),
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
figures AS (SELECT year, max(population) AS figure FROM nat WHERE population IS NOT NULL GROUP BY year)
SELECT series_id, count(*) AS years,
       CASE WHEN min(total) < max(total) AND min(figure) < max(figure) THEN corr(total, figure) END AS correlation
FROM totals JOIN figures USING (year) GROUP BY series_id HAVING count(*) >= 3
