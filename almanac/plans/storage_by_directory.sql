-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH v AS (
  SELECT *, lead(written_at) OVER (PARTITION BY object_key ORDER BY written_at, version_id) AS superseded_at FROM object_versions
),
f AS (
  SELECT *, superseded_at IS NOT NULL AND superseded_at + INTERVAL 30 DAY <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AS expired FROM v
)
SELECT regexp_extract(object_key, '^(.*/)', 1) AS directory,
       count(*) FILTER (WHERE superseded_at IS NULL AND NOT delete_marker) AS live_objects,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE superseded_at IS NULL AND NOT delete_marker), 0) AS BIGINT) AS live_bytes,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE superseded_at IS NOT NULL AND NOT expired), 0) AS BIGINT) AS retained_bytes,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE expired), 0) AS BIGINT) AS expired_bytes
FROM f GROUP BY 1
