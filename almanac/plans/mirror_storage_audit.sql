-- Reference result of the query of the same name, for DuckDB over the raw tables.
WITH v AS (
  SELECT object_key, arg_max(delete_marker, (written_at, version_id)) AS gone, max(written_at) AS written_at
  FROM object_versions GROUP BY object_key
)
SELECT m.object_key, m.href, CASE WHEN v.object_key IS NULL THEN 'missing' ELSE 'deleted' END AS issue, v.written_at AS last_written_at
FROM mirror_manifest m LEFT JOIN v USING (object_key) WHERE v.object_key IS NULL OR v.gone
UNION ALL
SELECT object_key, NULL, 'unrecorded', written_at FROM v
WHERE NOT gone AND object_key NOT IN (SELECT object_key FROM mirror_manifest)
