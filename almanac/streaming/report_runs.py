"""Report runs started by the completion events that an ingest leaves in a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.sources.tables import stored_rows

ATTEMPT_SCHEMA = "event_id string, body string, attempt int, error string"


def read_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each JSON document that lands in ``folder``, whole, as ``body``."""
    return spark.readStream.schema("value string").option("wholetext", "true").option("pathGlobFilter", "*.json").text(folder).withColumnRenamed("value", "body")


class ReportRuns:
    """Start one run per event, and set an event aside once ``limit`` attempts have failed.

    An event is known by its text, so a second delivery starts nothing. Every attempt is
    stored under ``root`` before the next one starts: a restarted stream goes on counting
    where it stopped and leaves finished events alone. ``run`` takes (event_id, body) and has
    to replace what an interrupted run of the same event left.

    Events are taken one after another, as each run is itself a job over all stored data.
    """

    def __init__(self, spark: SparkSession, root: str, run: Callable[[str, str], None], limit: int = 3):
        self.spark, self.root, self.run, self.limit = spark, root, run, limit

    def attempts(self) -> DataFrame:
        """All attempts so far: event_id, body, attempt (from 1) and error, null on success."""
        return stored_rows(self.spark, f"{self.root}/attempts", ATTEMPT_SCHEMA)

    def set_aside(self) -> DataFrame:
        """Events given up after ``limit`` failed attempts: event_id, body and the last error."""
        events = self.attempts().groupBy("event_id", "body").agg(
            F.max("attempt").alias("attempts"), F.max_by("error", "attempt").alias("error"), F.every(F.col("error").isNotNull()).alias("failed")
        )
        return events.where(F.col("failed") & (F.col("attempts") >= self.limit)).drop("failed")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.attempts().groupBy("event_id").agg(F.max("attempt").alias("attempts"), F.some(F.col("error").isNull()).alias("done"))
        events = batch.select(F.sha2("body", 256).alias("event_id"), "body").distinct().join(before, "event_id", "left")
        due = events.where(~F.coalesce("done", F.lit(False))).select("event_id", "body", F.coalesce("attempts", F.lit(0)).alias("attempts"))
        for event in due.collect():
            for attempt in range(event["attempts"] + 1, self.limit + 1):
                error = self._try(event["event_id"], event["body"])
                row = self.spark.createDataFrame([(event["event_id"], event["body"], attempt, error)], ATTEMPT_SCHEMA)
                row.coalesce(1).write.mode("append").parquet(f"{self.root}/attempts")
                if error is None:
                    break

    def _try(self, event_id: str, body: str) -> str | None:
        try:
            self.run(event_id, body)
        except Exception as exc:  # whatever stopped the run is stored with the attempt
            return f"{type(exc).__name__}: {exc}"
        return None
