-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY written_at DESC, version_id DESC) AS rn
  FROM object_versions WHERE written_at <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
)
SELECT object_key, version_id, written_at, size_bytes FROM r WHERE rn = 1 AND NOT delete_marker
