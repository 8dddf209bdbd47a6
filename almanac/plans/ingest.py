"""The scheduled ingest run: mirror the directories, snapshot the API, then emit one
completion event. Stages run in that order; an error stops the later stages and is
reported in the run's status row instead of being raised."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import daily_runs
from almanac.operators.messages import SYNC_COMPLETE
from almanac.plans.mirror import DEFAULT_RUN_AT, apply_reload, apply_sync
from almanac.plans.snapshots import write_snapshots
from almanac.session import job_folder
from almanac.sources.tables import read_table

STATUS_SCHEMA = (
    "run_at timestamp, mode string, mirror_status string, files_added long, files_updated long, "
    "files_deleted long, files_failed long, files_synced long, snapshot_status string, "
    "snapshots_written long, population_key string, event_status string, event_path string, error string"
)

NATIONAL_DATASET = "population_data"


def completion_event(run_at: dt.datetime, files_synced: int, population_key: str | None) -> str:
    """The completion notice as JSON text, in the layout the report trigger decodes."""
    return json.dumps(
        {
            "type": SYNC_COMPLETE,
            "timestamp": run_at.astimezone(dt.timezone.utc).isoformat(),
            "bls_files": files_synced,
            "population_key": population_key,
        }
    )


def run_ingest(
    spark: SparkSession,
    dir_listings: DataFrame,
    manifest: DataFrame,
    file_fetches: DataFrame,
    api_responses: DataFrame,
    folder: str,
    run_at: dt.datetime,
    mode: str = "incremental",
) -> dict:
    """Run the three stages and return the status as a dict (see STATUS_SCHEMA)."""
    status: dict = {k.split()[0]: None for k in STATUS_SCHEMA.split(", ")}
    status.update(run_at=run_at, mode=mode, mirror_status="skipped", snapshot_status="skipped", event_status="skipped")
    try:
        mirror = dict(mirror_root=f"{folder}/objects", manifest_root=f"{folder}/manifest", work=f"{folder}/work/mirror", run_at=run_at)
        if mode == "reload":
            result = apply_reload(spark, dir_listings, file_fetches, manifest, **mirror)
            status.update(files_synced=result["written"])
        else:
            counters = apply_sync(spark, dir_listings, manifest, file_fetches, **mirror)["counters"]
            status.update(
                files_added=counters["added"], files_updated=counters["updated"], files_deleted=counters["deleted"],
                files_failed=counters["failed"], files_synced=counters["added"] + counters["updated"],
            )
        status["mirror_status"] = "ok"
    except Exception as exc:
        status.update(mirror_status="error", error=f"mirror: {type(exc).__name__}: {exc}")
        return status
    try:
        written = write_snapshots(spark, api_responses, f"{folder}/objects", f"{folder}/work/snapshots")
        if written["failures"]:
            raise RuntimeError(f"{written['failures']} snapshot documents were not stored")
        plan = spark.read.parquet(written["plan"])
        national = plan.where((plan.dataset == NATIONAL_DATASET) & plan.is_latest).select("object_key").first()
        status.update(snapshot_status="ok", snapshots_written=plan.count(), population_key=national[0] if national else None)
    except Exception as exc:
        status.update(snapshot_status="error", error=f"snapshot: {type(exc).__name__}: {exc}")
        return status
    try:
        event_path = f"{folder}/events"
        body = completion_event(run_at, int(status["files_synced"] or 0), status["population_key"])
        spark.createDataFrame([(body,)], "value string").coalesce(1).write.mode("append").text(event_path)
        status.update(event_status="ok", event_path=event_path)
    except Exception as exc:
        status.update(event_status="error", error=f"event: {type(exc).__name__}: {exc}")
    return status


def ingest_run(
    spark: SparkSession, tables_dir: str, target: str | None = None, run_at: dt.datetime = DEFAULT_RUN_AT, mode: str = "incremental"
) -> DataFrame:
    """One ingest run over the stored listings, manifest, downloads and API responses;
    returns its one-row status."""
    folder = target or job_folder(spark, "ingest")
    status = run_ingest(
        spark,
        read_table(spark, tables_dir, "dir_listings"),
        read_table(spark, tables_dir, "mirror_manifest"),
        read_table(spark, tables_dir, "file_fetches"),
        read_table(spark, tables_dir, "api_snapshots"),
        folder,
        run_at,
        mode,
    )
    return spark.createDataFrame([status], STATUS_SCHEMA)


def daily_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day what each stage of the daily ingest left, and where it stopped."""
    names = ("dir_listings", "past_fetches", "file_fetches", "api_snapshots", "queue_messages")
    return daily_runs.daily_run_audit(*[read_table(spark, tables_dir, name) for name in names])
