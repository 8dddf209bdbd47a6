"""The whole chain: an ingest stores files and API replies and emits a completion event,
and a stream over these events runs the reports on what was stored."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import population as P
from almanac.operators import reports as R
from almanac.operators.messages import SYNC_COMPLETE
from almanac.plans.ingest import completion_event
from almanac.plans.mirror import DEFAULT_RUN_AT, apply_sync
from almanac.session import job_folder
from almanac.sinks.manifest import MANIFEST_SCHEMA, read_latest_manifest
from almanac.sinks.objects import write_objects
from almanac.sinks.tables import write_table
from almanac.sources.delimited import stored_data_rows
from almanac.sources.documents import read_documents
from almanac.sources.tables import read_table
from almanac.streaming.report_runs import ReportRuns, read_event_stream
from almanac.streaming.state import run_to_end


class IngestError(RuntimeError):
    """A stage of the ingest left something unstored, so no event was emitted."""


def _stored(status: DataFrame, path: str, what: str) -> None:
    stored = status.sparkSession.read.parquet(write_table(status, path))
    if failed := stored.where("not ok").count():
        raise IngestError(f"{failed} {what} were not stored")


def ingest_and_announce(
    spark: SparkSession, dir_listings: DataFrame, file_fetches: DataFrame, replies: DataFrame, folder: str, run_at: dt.datetime
) -> str:
    """Mirror the listed files into an empty mirror, store the API replies as they came and
    emit one completion event below ``folder``; returns the event's text.

    ``replies`` (snapshot_id, dataset, object_key, fetched_at, body) are stored readable or
    not. Any fault before the event is raised, so reports never start on part of the data.
    """
    synced = apply_sync(
        spark, dir_listings, spark.createDataFrame([], MANIFEST_SCHEMA), file_fetches,
        f"{folder}/files", f"{folder}/manifest", f"{folder}/work/mirror", run_at, allow_empty=True,
    )
    # A reply that was delivered twice is written twice, with the same bytes.
    content = F.encode(F.coalesce("body", F.lit("")), "UTF-8").alias("content")
    _stored(write_objects(replies.select("object_key", content), f"{folder}/replies"), f"{folder}/work/replies", "API replies")
    write_table(replies.select("snapshot_id", "dataset", "object_key", "fetched_at").distinct(), f"{folder}/reply_index")
    newest = replies.agg(F.max_by("object_key", F.struct("fetched_at", "snapshot_id"))).first()[0]
    event = completion_event(run_at, synced["counters"]["added"], newest)
    name = f"{run_at.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S%f}.json"
    document = spark.createDataFrame([(name, event.encode())], "object_key string, content binary")
    _stored(write_objects(document, f"{folder}/events"), f"{folder}/work/event", "events")
    return event


def best_year_per_file(rows: DataFrame) -> DataFrame:
    """The best year of each series within each file (url), over that file's rows alone."""
    keyed = rows.where(F.col("period").startswith("Q")).select(F.struct("url", "series_id").alias("series_id"), "year", "value")
    return R.pick_best_year(R.sum_rows(keyed)).select("series_id.url", "series_id.series_id", "year", "value")


def store_reports(spark: SparkSession, folder: str, run_id: str, event: str) -> None:
    """Compute the three reports from what an ingest stored below ``folder``, and store them
    under ``run_id``: population statistics, best years with population, and one series with
    population. Text that is no completion event is refused."""
    if json.loads(event).get("type") != SYNC_COMPLETE:
        raise ValueError("not a completion event")
    reports = f"{folder}/reports/{run_id}"
    urls = read_latest_manifest(spark, f"{folder}/manifest").select("object_key", "url")
    rows = stored_data_rows(spark, f"{folder}/files").join(urls, "object_key").drop("object_key")
    # Filtered once stored: before, Spark would cut and clean each line again for every test in the filter.
    series = spark.read.parquet(write_table(rows, f"{reports}/series")).where("series_id is not null and year is not null")
    replies = read_documents(spark, f"{folder}/replies").join(spark.read.parquet(f"{folder}/reply_index"), "object_key")
    records = P.latest_national_records(replies.withColumn("arrived_at", F.col("fetched_at")))
    population = spark.read.parquet(write_table(records, f"{reports}/population"))

    write_table(R.range_stats(population), f"{reports}/population_stats")
    write_table(R.series_population(series, population), f"{reports}/series_population")
    figures = population.groupBy("year").agg(F.max("population").alias("Population"))
    best = best_year_per_file(series).join(figures, "year", "left")
    write_table(best.select("url", "series_id", "year", "value", "Population"), f"{reports}/best_years")


def ingest_to_reports(spark: SparkSession, tables_dir: str, folder: str | None = None, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Ingest once, let the completion event start the reports, and return the best year of
    each file's series with that year's population."""
    folder = folder or job_folder(spark, "chain")
    replies = read_table(spark, tables_dir, "api_snapshots").where(F.col("dataset") == P.NATIONAL_DATASET)
    event = ingest_and_announce(
        spark, read_table(spark, tables_dir, "dir_listings"), read_table(spark, tables_dir, "file_fetches"), replies, folder, run_at
    )
    runs = ReportRuns(spark, f"{folder}/runs", lambda run_id, text: store_reports(spark, folder, run_id, text))
    run_to_end(read_event_stream(spark, f"{folder}/events"), runs, f"{folder}/checkpoint")
    done = runs.attempts().where((F.col("body") == event) & F.col("error").isNull()).first()
    if done is None:
        raise RuntimeError(f"no report run ended: {[r['error'] for r in runs.set_aside().collect()]}")
    return spark.read.parquet(f"{folder}/reports/{done['event_id']}/best_years")
