"""Stored input tables, one parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw tables: the reader never infers types.
SCHEMAS = {
    "observations": "series_id string, year string, period string, value string, "
    "footnote_codes string, file_name string, line_no bigint",
    "api_snapshots": "snapshot_id bigint, dataset string, object_key string, "
    "fetched_at timestamp, arrived_at timestamp, body string",
    "dir_listings": "listing_id bigint, base_url string, fetched_at timestamp, status int, html string",
    "mirror_manifest": "href string, url string, last_modified string, file_hash string, "
    "object_key string, synced_at timestamp",
    "file_fetches": "fetch_id bigint, url string, fetched_at timestamp, status int, "
    "content binary, error string",
    "object_versions": "object_key string, version_id string, written_at timestamp, "
    "size_bytes bigint, delete_marker boolean",
    "queue_messages": "message_id string, sent_at timestamp, received_at timestamp, "
    "receive_count int, body string",
    "period_codes": "period string, period_abbr string, period_name string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema (column pruning and filter
    pushdown reach the parquet scan)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows stored at ``path``, none if nothing has been written there yet. Any other
    fault in reading them is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a named table as a file stream: every parquet file that lands in the
    table's location becomes input of a later micro-batch.

    A table stored as a single file is streamed from its folder with a glob filter.
    """
    import os

    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
