-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
raw AS (SELECT DISTINCT * FROM observations),
t AS (
  SELECT file_name, line_no, value IS NULL AND footnote_codes IS NULL AS short_line,
         trim(year, w) AS y, trim(period, w) AS p, trim(value, w) AS v
  FROM raw, ws
),
r AS (
  SELECT file_name, line_no,
         CASE WHEN y = 'year' THEN 'header'
              WHEN short_line THEN 'short_line'
              WHEN y = '' OR NOT regexp_full_match(y, '[+-]?[0-9]+') THEN 'bad_year'
              WHEN p IS NULL OR NOT regexp_full_match(p, '[A-Z][0-9]{2}') THEN 'bad_period'
              WHEN v IS NOT NULL AND v <> '' AND NOT regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_value'
              WHEN v IS NULL OR v = '' THEN 'missing_value' END AS reason
  FROM t
)
SELECT file_name, line_no, reason FROM r WHERE reason IS NOT NULL
