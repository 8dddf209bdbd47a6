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
cycles(cycle, n) AS (VALUES ('Q', 4), ('M', 12), ('S', 2), ('A', 1)),
calendar AS (
  SELECT cycle, y AS year, cycle || lpad(CAST(p AS VARCHAR), 2, '0') AS period, y * n + p AS slot
  FROM cycles, generate_series((SELECT min(year) FROM cleaned), (SELECT max(year) FROM cleaned)) years(y), generate_series(1, 12) periods(p)
  WHERE p <= n
),
filled AS (SELECT DISTINCT series_id, cycle, slot FROM cleaned JOIN calendar USING (year, period) WHERE value IS NOT NULL),
spans AS (SELECT series_id, cycle, min(slot) AS a, max(slot) AS b FROM filled GROUP BY ALL),
missing AS (
  SELECT s.series_id, c.cycle, c.slot, c.year, c.period,
         c.slot - row_number() OVER (PARTITION BY s.series_id, c.cycle ORDER BY c.slot) AS run
  FROM spans s JOIN calendar c ON c.cycle = s.cycle AND c.slot BETWEEN s.a AND s.b
  ANTI JOIN filled f ON f.series_id = s.series_id AND f.cycle = c.cycle AND f.slot = c.slot
)
SELECT series_id, arg_min(year, slot) AS first_year, arg_min(period, slot) AS first_period,
       arg_max(year, slot) AS last_year, arg_max(period, slot) AS last_period, count(*) AS missing
FROM missing GROUP BY series_id, cycle, run
