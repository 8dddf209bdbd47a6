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
sums AS (
  SELECT series_id, year, sum(CAST(value AS DECIMAL(18,3))) AS total, count(*) AS lines
  FROM cleaned WHERE period LIKE 'Q%' GROUP BY series_id, year
),
ranked AS (
  SELECT series_id, year, coalesce(total, 0) AS rank_total,
         row_number() OVER (PARTITION BY series_id ORDER BY coalesce(total, 0) DESC NULLS LAST, year) AS rn
  FROM sums
)
SELECT series_id, year, CAST(rank_total AS DOUBLE) AS value FROM ranked WHERE rn = 1
