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
v AS (
  SELECT series_id, period, year * 4 + CAST(period[3:3] AS INTEGER) AS slot, avg(value) AS value
  FROM cleaned WHERE value IS NOT NULL AND period IN ('Q01', 'Q02', 'Q03', 'Q04') GROUP BY series_id, year, period
),
d AS (
  SELECT v.series_id, v.period, v.value - (v.value + a.value + b.value + (c.value + e.value) / 2) / 4 AS deviation
  FROM v JOIN v a ON a.series_id = v.series_id AND a.slot = v.slot - 1
         JOIN v b ON b.series_id = v.series_id AND b.slot = v.slot + 1
         JOIN v c ON c.series_id = v.series_id AND c.slot = v.slot - 2
         JOIN v e ON e.series_id = v.series_id AND e.slot = v.slot + 2
),
m AS (SELECT series_id, period, count(*) AS quarters, avg(deviation) AS mean FROM d GROUP BY ALL),
o AS (SELECT series_id, avg(mean) AS overall FROM m GROUP BY series_id HAVING count(*) = 4)
SELECT series_id, period, quarters, mean - overall AS effect FROM m JOIN o USING (series_id)
