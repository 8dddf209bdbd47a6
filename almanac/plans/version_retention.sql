-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH v AS (
  SELECT *, lead(written_at) OVER (PARTITION BY object_key ORDER BY written_at, version_id) AS superseded_at FROM object_versions
),
f AS (
  SELECT *, superseded_at IS NOT NULL AND superseded_at + INTERVAL 30 DAY <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AS expired FROM v
)
SELECT object_key, version_id, written_at, superseded_at, expired FROM f
