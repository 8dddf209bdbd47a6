"""Micro-batch handlers of the streaming jobs, and runners that follow a stream
to its end (``availableNow``) and return the published result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import messages as Q
from almanac.operators.ordered import running_max
from almanac.operators import population as P
from almanac.operators import reports as R
from almanac.operators.series import SERIES_COLUMNS, series_rows
from almanac.sources.tables import stored_rows
from almanac.streaming.state import (
    read_latest_version,
    read_version_before,
    upsert_partitions,
    write_version,
)

SERIES_BUCKETS = 64
BEST_YEAR_SCHEMA = "series_id string, year int, value double"
LATEST_SCHEMA = "dataset string, snapshot_id bigint, fetched_at timestamp, object_key string"


def series_bucket(series_id: "F.Column", buckets: int = SERIES_BUCKETS) -> "F.Column":
    """Partition of the stored series table: a hash bucket of the series id.

    All copies of a line share its series id, so upserts by line find the stored
    copy in the same bucket, and every line of a series sits in one bucket.
    """
    return F.pmod(F.xxhash64(series_id), F.lit(buckets)).cast("int")


class SeriesTableUpsert:
    """Merge each batch of raw observation lines into the typed series table,
    keyed by (file_name, line_no) and partitioned by series bucket."""

    def __init__(self, spark: SparkSession, table: str, staging: str, buckets: int = SERIES_BUCKETS):
        self.spark, self.table, self.staging, self.buckets = spark, table, staging, buckets

    def merge(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, list]:
        rows = series_rows(batch).withColumn("bucket", series_bucket(F.col("series_id"), self.buckets))
        rows = rows.persist()
        touched = upsert_partitions(
            self.spark, rows, self.table, ["file_name", "line_no"], "bucket", f"{self.staging}/batch={batch_id}"
        )
        return rows, touched

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows, _ = self.merge(batch, batch_id)
        rows.unpersist()


class StreamingBestYear(SeriesTableUpsert):
    """Keep the best-year report current: upsert the batch's lines, recompute the
    series it touched from their stored rows, and publish a new result version."""

    def __init__(self, spark: SparkSession, table: str, staging: str, results: str, buckets: int = SERIES_BUCKETS):
        super().__init__(spark, table, staging, buckets)
        self.results = results

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows, touched = self.merge(batch, batch_id)
        try:
            previous = read_version_before(self.spark, self.results, batch_id, BEST_YEAR_SCHEMA)
            if not touched:
                write_version(previous, self.results, batch_id)
                return
            series = rows.select("series_id").distinct()
            stored = self.spark.read.parquet(self.table).where(F.col("bucket").isin(touched))
            affected = stored.join(series, "series_id", "left_semi").where(F.col("period").startswith("Q"))
            best = R.pick_best_year(R.sum_rows(affected))
            result = previous.join(series, "series_id", "left_anti").unionByName(best)
            write_version(result, self.results, batch_id)
        finally:
            rows.unpersist()


class LatestSnapshotUpsert:
    """Hold the newest snapshot per dataset; a late arrival older than the held
    row changes nothing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        candidates = P.newest_per_dataset(batch.select("dataset", "snapshot_id", "fetched_at", "object_key"))
        held = read_version_before(self.spark, self.root, batch_id, LATEST_SCHEMA)
        merged = P.newest_per_dataset(held.unionByName(candidates))
        write_version(merged, self.root, batch_id)


def hour_window(ts: str) -> "F.Column":
    """Start of the UTC hour holding ``ts`` (windows are aligned to the epoch)."""
    return F.window(ts, "1 hour")["start"]


def send_month(window_start: "F.Column") -> "F.Column":
    """Partition of the stored deliveries: the UTC month of the sending hour.

    Every delivery of an hour lies in one month, and deliveries arrive hours or
    days late, so a batch rewrites one or two months; a month is coarse enough
    that the partition count stays small over the years the table spans.
    """
    return F.trunc(F.to_date(window_start.cast("timestamp_ntz")), "month")


class DeliveryLatency:
    """Hourly delivery statistics by sending time, recomputed for the hours a
    batch touches from the stored, de-duplicated deliveries."""

    SCHEMA = (
        "window_start timestamp, messages bigint, deliveries bigint, late_deliveries bigint, "
        "max_latency_seconds double"
    )

    def __init__(self, spark: SparkSession, deliveries: str, staging: str, results: str, late_after_seconds: int = 3600):
        self.spark, self.deliveries, self.staging, self.results = spark, deliveries, staging, results
        self.late = late_after_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "message_id", "receive_count", "sent_at", "received_at", hour_window("sent_at").alias("window_start")
        ).dropDuplicates(["message_id", "receive_count"]).withColumn("month", send_month(F.col("window_start")))
        rows = rows.persist()
        try:
            months = upsert_partitions(self.spark, rows, self.deliveries, ["message_id", "receive_count"], "month", f"{self.staging}/batch={batch_id}")
            previous = read_version_before(self.spark, self.results, batch_id, self.SCHEMA)
            if not months:
                write_version(previous, self.results, batch_id)
                return
            hours = rows.select("window_start").distinct()
            stored = self.spark.read.parquet(self.deliveries).where(F.col("month").isin(months)).join(hours, "window_start", "left_semi")
            latency = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
            stats = stored.groupBy("window_start").agg(
                F.count_distinct("message_id").alias("messages"),
                F.count(F.lit(1)).alias("deliveries"),
                F.count_if(latency > F.lit(float(self.late))).alias("late_deliveries"),
                F.max(latency).alias("max_latency_seconds"),
            )
            result = previous.join(hours, "window_start", "left_anti").unionByName(stats)
            write_version(result, self.results, batch_id)
        finally:
            rows.unpersist()


class SnapshotArrivalRuns:
    """One statistics run per arriving timestamped snapshot, using the newest
    readable national snapshot that has arrived so far.

    State between batches: the best national snapshot so far (one row) and the
    range statistics of every readable national snapshot seen (one row each).
    Within a batch rows are taken in (arrived_at, snapshot_id) order; the running
    best is computed slice by slice over that order (``running_max``), so no task
    holds the whole batch.
    """

    BEST_SCHEMA = "fetched_at timestamp, snapshot_id bigint"
    STATS_SCHEMA = "snapshot_id bigint, mean_population double, std_population double"
    RUN_SCHEMA = (
        "object_key string, arrived_at timestamp, used_snapshot_id bigint, mean_population double, "
        "std_population double, batch bigint"
    )

    def __init__(self, spark: SparkSession, state: str, results: str, lo: int = 2013, hi: int = 2018):
        self.spark, self.state, self.results, self.lo, self.hi = spark, state, results, lo, hi

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        facts = P.snapshot_facts(batch)
        national = (F.col("dataset") == F.lit(P.NATIONAL_DATASET)) & (F.col("object_records") > 0)
        best_before = read_version_before(self.spark, f"{self.state}/best", batch_id, self.BEST_SCHEMA)
        stats_before = read_version_before(self.spark, f"{self.state}/stats", batch_id, self.STATS_SCHEMA)

        recs = P.population_records(batch.where(F.col("dataset") == F.lit(P.NATIONAL_DATASET)))
        in_range = recs.where(F.col("year").between(self.lo, self.hi))
        new_stats = (
            facts.where(national).select("snapshot_id")
            .join(in_range.groupBy("snapshot_id").agg(
                F.avg("population").alias("mean_population"), F.stddev_samp("population").alias("std_population")
            ), "snapshot_id", "left")
        )
        stats = stats_before.join(new_stats.select("snapshot_id"), "snapshot_id", "left_anti").unionByName(new_stats)

        seed = best_before.select(F.struct("fetched_at", "snapshot_id").alias("best"))
        candidate = F.when(national, F.struct("fetched_at", "snapshot_id"))
        ranked = running_max(
            facts.select("object_key", "arrived_at", "snapshot_id", "fetched_at", "dataset", "object_records"),
            ["arrived_at", "snapshot_id"],
            candidate,
            "running",
            f"{self.state}/order/batch={batch_id}",
        ).select("object_key", "arrived_at", "running")
        seed_row = seed.first()
        seed_val = seed_row["best"] if seed_row else None
        if seed_val is not None:
            seed_lit = F.struct(F.lit(seed_val["fetched_at"]).cast("timestamp").alias("fetched_at"), F.lit(seed_val["snapshot_id"]).cast("long").alias("snapshot_id"))
            best = F.when(F.col("running").isNull(), seed_lit).otherwise(F.greatest(F.col("running"), seed_lit))
        else:
            best = F.col("running")
        triggers = ranked.where(Q.is_snapshot_key(F.col("object_key"))).select(
            "object_key", "arrived_at", best["snapshot_id"].alias("used_snapshot_id")
        )
        runs = triggers.join(stats.withColumnRenamed("snapshot_id", "used_snapshot_id"), "used_snapshot_id", "left").select(
            "object_key", "arrived_at", "used_snapshot_id", "mean_population", "std_population", F.lit(batch_id).cast("long").alias("batch")
        )
        write_version(runs, f"{self.results}", batch_id)
        batch_best = facts.where(national).agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("b")).select("b.*")
        new_best = best_before.unionByName(batch_best).where(F.col("snapshot_id").isNotNull()).agg(
            F.max(F.struct("fetched_at", "snapshot_id")).alias("b")
        ).select("b.*").where(F.col("snapshot_id").isNotNull())
        write_version(stats, f"{self.state}/stats", batch_id)
        write_version(new_best, f"{self.state}/best", batch_id)


class ReportsOnArrival:
    """Queue-triggered reports: each newly seen message is decoded once; a valid
    one gets one stored report bundle over the current inputs, an invalid one a
    quarantine row. Deliveries are kept per (message_id, receive_count).

    Writes per batch, in order: bundles (one row per run id = message id), quarantine
    rows, then the message statuses, each in a folder of the batch, so the number of files
    doesn't follow that of the messages. A replayed batch writes
    the same rows in the same places; messages that earlier batches decided stay as
    they are.
    """

    STATUS_SCHEMA = "message_id string, status string, error string, batch bigint"

    def __init__(self, spark: SparkSession, root: str, bundle_source):
        self.spark, self.root, self.bundle_source = spark, root, bundle_source

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        deliveries = batch.select("message_id", "receive_count", "body").dropDuplicates(["message_id", "receive_count"])
        deliveries = deliveries.withColumn("bucket", F.pmod(F.xxhash64("message_id"), F.lit(SERIES_BUCKETS)).cast("int"))
        upsert_partitions(spark, deliveries, f"{self.root}/deliveries", ["message_id", "receive_count"], "bucket", f"{self.root}/staging/batch={batch_id}")

        messages = deliveries.groupBy("message_id").agg(F.max("body").alias("body"))
        decoded = Q.decode(messages)
        status_path = f"{self.root}/statuses"
        # A replayed batch decides its own messages again, with the same outcome.
        seen = stored_rows(spark, status_path, self.STATUS_SCHEMA).where(F.col("batch") != batch_id)
        fresh = decoded.join(seen.select("message_id"), "message_id", "left_anti")
        fresh = fresh.select(
            "message_id", "body", F.when(F.col("valid"), "processed").otherwise("quarantined").alias("status")
        ).persist()
        try:
            processed = fresh.where(F.col("status") == "processed").select(F.col("message_id").alias("run_id"))
            if processed.limit(1).count():
                # The bundle is one row; attaching it to each processed message is a
                # join with a one-row side, so its output has one row per message.
                bundle = self.bundle_source().withColumn("_k", F.lit(1))
                per_message = processed.withColumn("_k", F.lit(1)).join(F.broadcast(bundle), "_k").drop("_k")
                per_message.write.mode("overwrite").parquet(f"{self.root}/bundles/batch={batch_id}")
            bad = fresh.where(F.col("status") == "quarantined").select(
                "message_id", "body", F.lit("body is not a JSON object").alias("error")
            )
            bad.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
            fresh.select(
                "message_id", "status",
                F.when(F.col("status") == "quarantined", F.lit("body is not a JSON object")).alias("error"),
                F.lit(batch_id).cast("long").alias("batch"),
            ).write.mode("overwrite").parquet(f"{status_path}/batch={batch_id}")
            spark.createDataFrame([(batch_id, processed.count())], "batch bigint, processed bigint").write.mode(
                "overwrite"
            ).parquet(f"{self.root}/runs/batch={batch_id}")
        finally:
            fresh.unpersist()


def all_versions(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of every batch's version below ``root`` (for per-batch outputs)."""
    from almanac.streaming.state import _versions, version_path

    versions = _versions(root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[version_path(root, v) for v in versions])


def latest_result(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return read_latest_version(spark, root, schema)


__all__ = [
    "SERIES_COLUMNS",
    "SeriesTableUpsert",
    "StreamingBestYear",
    "LatestSnapshotUpsert",
    "DeliveryLatency",
    "SnapshotArrivalRuns",
    "all_versions",
    "latest_result",
]
