"""Streaming jobs run over a stored table as a file stream until all its files are
processed (``availableNow``), returning the published result.

Each job keeps its checkpoint and state in one folder; calling it again with the
same folder resumes after the last finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.series import SERIES_COLUMNS
from almanac.session import job_folder
from almanac.sources.tables import read_table_stream
from almanac.streaming import jobs as J
from almanac.streaming.state import run_to_end


def series_table_upsert(spark: SparkSession, tables_dir: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream observation lines into the stored series table; returns the table."""
    folder = folder or job_folder(spark, "series_upsert")
    handler = J.SeriesTableUpsert(spark, f"{folder}/table", f"{folder}/staging")
    run_to_end(read_table_stream(spark, tables_dir, "observations", max_files), handler, f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/table").select(*SERIES_COLUMNS)


def streaming_best_year(spark: SparkSession, tables_dir: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the best-year report current over streamed lines; returns the latest result."""
    folder = folder or job_folder(spark, "best_year_stream")
    handler = J.StreamingBestYear(spark, f"{folder}/table", f"{folder}/staging", f"{folder}/results")
    run_to_end(read_table_stream(spark, tables_dir, "observations", max_files), handler, f"{folder}/checkpoint")
    return J.latest_result(spark, f"{folder}/results", J.BEST_YEAR_SCHEMA)


def streaming_latest_snapshot_upsert(spark: SparkSession, tables_dir: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    folder = folder or job_folder(spark, "latest_snapshot_stream")
    handler = J.LatestSnapshotUpsert(spark, f"{folder}/latest")
    run_to_end(read_table_stream(spark, tables_dir, "api_snapshots", max_files), handler, f"{folder}/checkpoint")
    return J.latest_result(spark, f"{folder}/latest", J.LATEST_SCHEMA)


def delivery_latency_by_hour(spark: SparkSession, tables_dir: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    folder = folder or job_folder(spark, "delivery_latency_stream")
    handler = J.DeliveryLatency(spark, f"{folder}/deliveries", f"{folder}/staging", f"{folder}/results")
    run_to_end(read_table_stream(spark, tables_dir, "queue_messages", max_files), handler, f"{folder}/checkpoint")
    return J.latest_result(spark, f"{folder}/results", J.DeliveryLatency.SCHEMA)


def snapshot_arrival_runs(spark: SparkSession, tables_dir: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    folder = folder or job_folder(spark, "snapshot_arrival_stream")
    handler = J.SnapshotArrivalRuns(spark, f"{folder}/state", f"{folder}/runs")
    run_to_end(read_table_stream(spark, tables_dir, "api_snapshots", max_files), handler, f"{folder}/checkpoint")
    runs = J.all_versions(spark, f"{folder}/runs", J.SnapshotArrivalRuns.RUN_SCHEMA)
    first = runs.groupBy("object_key").agg(F.min_by(F.struct(*[c for c in runs.columns if c != "object_key"]), "batch").alias("r"))
    return first.select("object_key", "r.arrived_at", "r.used_snapshot_id", "r.mean_population", "r.std_population")


def reports_on_arrival(spark: SparkSession, tables_dir: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run the report bundle once per arriving message; returns message_id, status, deliveries."""
    from almanac.plans.reports import report_bundle_frame

    folder = folder or job_folder(spark, "reports_on_arrival")
    handler = J.ReportsOnArrival(spark, folder, lambda: report_bundle_frame(spark, tables_dir))
    run_to_end(read_table_stream(spark, tables_dir, "queue_messages", max_files), handler, f"{folder}/checkpoint")
    statuses = spark.read.schema(J.ReportsOnArrival.STATUS_SCHEMA).parquet(f"{folder}/statuses")
    deliveries = spark.read.parquet(f"{folder}/deliveries").groupBy("message_id").agg(
        F.count_distinct("receive_count").alias("deliveries")
    )
    return statuses.join(deliveries, "message_id").select("message_id", "status", "deliveries")
