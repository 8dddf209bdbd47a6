-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
raw AS (SELECT DISTINCT * FROM observations),
t AS (SELECT nullif(trim(file_name, w), '') AS file_name, line_no, nullif(trim(series_id, w), '') AS series_id, nullif(trim(year, w), '') AS y FROM raw, ws),
c AS (SELECT file_name, line_no, series_id, CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN TRY_CAST(y AS INTEGER) END AS year FROM t)
SELECT file_name, count(*) AS lines, count(DISTINCT series_id) AS series, min(year) AS first_year, max(year) AS last_year,
       count(*) FILTER (WHERE year IS NULL) AS null_years
FROM c GROUP BY file_name
