"""Population snapshots: stored API documents unwrapped into typed records, their
layout and metadata checked, and statistics over the latest readable snapshot.

A snapshot row may be delivered twice (same snapshot_id). Per-document facts are
computed map-side from the body and only the small results are de-duplicated, so
document bodies never cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions import json as J
from almanac.functions.time import format_utc, parse_utc

NATIONAL_DATASET = "population_data"
SNAPSHOT_PREFIX = "api-data/"


def _documents(api_snapshots: DataFrame) -> DataFrame:
    return api_snapshots.withColumn("doc", J.parse("body"))


def population_records(api_snapshots: DataFrame) -> DataFrame:
    """One typed row per record object of every distinct snapshot.

    Columns: snapshot_id, dataset, fetched_at, geo_id, year, population. Records are
    exploded with their position, and repeated deliveries of a snapshot collapse on
    (snapshot_id, position), which keeps a record repeated inside one document.
    """
    docs = _documents(api_snapshots)
    exploded = docs.select(
        "snapshot_id", "dataset", "fetched_at", F.posexplode(J.records_array(F.col("doc"))).alias("pos", "rec")
    )
    rec = F.col("rec")
    typed = exploded.where(J.is_object(rec)).select(
        "snapshot_id",
        "dataset",
        "fetched_at",
        "pos",
        F.coalesce(J.get(rec, "$['ID Nation']"), J.get(rec, "$['ID State']")).alias("geo_id"),
        J.whole_number(rec, "$.Year", "int").alias("year"),
        J.whole_number(rec, "$.Population", "long").alias("population"),
    )
    # Copies of a snapshot give identical records, so distinct rows are distinct records.
    return typed.distinct().drop("pos")


def snapshot_facts(api_snapshots: DataFrame) -> DataFrame:
    """Per distinct snapshot: parse and layout facts of its document.

    Columns: snapshot_id, dataset, object_key, fetched_at, arrived_at, parsed, shape,
    has_records_array, records (array length), object_records (elements that are
    objects), source, declared (metadata.record_count), envelope_time.
    """
    docs = _documents(api_snapshots)
    doc = F.col("doc")
    arr = J.records_array(doc)
    is_obj = J.is_object_text("body", doc)
    is_arr = J.is_array_text("body", doc)
    has_meta = is_obj & J.get(doc, "$.metadata", "variant").isNotNull()
    facts = docs.select(
        "snapshot_id",
        "dataset",
        "object_key",
        "fetched_at",
        "arrived_at",
        doc.isNotNull().alias("parsed"),
        F.when(doc.isNull(), "invalid")
        .when(has_meta, "envelope")
        .when(is_obj, "payload")
        .when(is_arr, "array")
        .otherwise("other")
        .alias("shape"),
        arr.isNotNull().alias("has_records_array"),
        F.size(arr).alias("records"),
        F.size(F.filter(arr, J.is_object)).alias("object_records"),
        F.when(has_meta, J.get(doc, "$.metadata.source")).alias("source"),
        F.when(has_meta, J.get(doc, "$.metadata.record_count", "long")).alias("declared"),
        F.when(has_meta, parse_utc(J.get(doc, "$.metadata.fetched_at"))).alias("envelope_time"),
    )
    # Copies of a snapshot give identical facts.
    return facts.distinct()


def snapshot_document_rejects(api_snapshots: DataFrame) -> DataFrame:
    """Snapshots that cannot supply records: not_json, no_records or empty_records."""
    f = snapshot_facts(api_snapshots)
    reason = (
        F.when(~F.col("parsed"), "not_json")
        .when(~F.col("has_records_array"), "no_records")
        .when(F.col("records") == 0, "empty_records")
    )
    return f.select("snapshot_id", "dataset", "object_key", reason.alias("reason")).where(F.col("reason").isNotNull())


def snapshot_shapes(api_snapshots: DataFrame) -> DataFrame:
    """Layout of each snapshot document and its envelope metadata."""
    f = snapshot_facts(api_snapshots)
    return f.select("snapshot_id", "dataset", "shape", "source", F.col("declared").alias("record_count"))


def snapshot_record_counts(api_snapshots: DataFrame) -> DataFrame:
    """Records found in each document against the count its envelope declares."""
    f = snapshot_facts(api_snapshots)
    records = F.when(F.col("parsed"), F.coalesce(F.col("records"), F.lit(0))).cast("long")
    return f.select(
        "snapshot_id",
        "dataset",
        "parsed",
        records.alias("records"),
        "declared",
        (records == F.col("declared")).alias("matches"),
    )


def expected_snapshot_key(dataset: Column | str = "dataset", fetched_at: Column | str = "fetched_at", prefix: str = SNAPSHOT_PREFIX):
    """Storage key of a timestamped snapshot: prefix, dataset, '_', UTC yyyyMMdd_HHmmss, '.json'."""
    ds = F.col(dataset) if isinstance(dataset, str) else dataset
    return F.concat(F.lit(prefix), ds, F.lit("_"), format_utc(fetched_at, "yyyyMMdd_HHmmss"), F.lit(".json"))


def latest_key(dataset: Column | str = "dataset", prefix: str = SNAPSHOT_PREFIX):
    ds = F.col(dataset) if isinstance(dataset, str) else dataset
    return F.concat(F.lit(prefix), ds, F.lit("_latest.json"))


def snapshot_key_check(api_snapshots: DataFrame) -> DataFrame:
    """Whether each key matches its dataset and fetch time, and the envelope time agrees."""
    f = snapshot_facts(api_snapshots)
    expected = expected_snapshot_key()
    return f.select(
        "snapshot_id",
        expected.alias("expected_key"),
        (F.col("object_key") == expected).alias("key_ok"),
        "envelope_time",
        F.when(F.col("envelope_time").isNotNull(), F.col("envelope_time") == F.col("fetched_at")).alias("time_ok"),
    )


def newest_per_dataset(snapshots: DataFrame) -> DataFrame:
    """Per dataset, the row with the greatest fetched_at (ties: larger snapshot_id)."""
    order = F.struct("fetched_at", "snapshot_id")
    cols = [c for c in snapshots.columns if c != "dataset"]
    picked = snapshots.groupBy("dataset").agg(F.max_by(F.struct(*cols), order).alias("s"))
    return picked.select("dataset", *[F.col(f"s.{c}").alias(c) for c in cols])


def latest_snapshot_per_dataset(api_snapshots: DataFrame) -> DataFrame:
    """The snapshot each dataset's latest copy must hold, and that copy's key."""
    meta = api_snapshots.select("dataset", "snapshot_id", "fetched_at", "object_key")
    latest = newest_per_dataset(meta)
    return latest.select("dataset", "snapshot_id", "fetched_at", "object_key", latest_key().alias("latest_key"))


def readable_snapshots(api_snapshots: DataFrame) -> DataFrame:
    """Distinct snapshots whose body yields at least one record object."""
    f = snapshot_facts(api_snapshots)
    return f.where(F.col("object_records") > 0).select("snapshot_id", "dataset", "fetched_at", "object_key", "arrived_at")


def latest_readable(api_snapshots: DataFrame, dataset: str | None = NATIONAL_DATASET) -> DataFrame:
    """Per dataset (or for one dataset) the newest snapshot that yields records."""
    readable = readable_snapshots(api_snapshots)
    if dataset is not None:
        readable = readable.where(F.col("dataset") == F.lit(dataset))
    return newest_per_dataset(readable.select("dataset", "snapshot_id", "fetched_at"))


def latest_national_records(api_snapshots: DataFrame, dataset: str = NATIONAL_DATASET) -> DataFrame:
    """Records of the newest readable national snapshot.

    The chosen snapshot is a single row, so the semi join broadcasts it.
    """
    chosen = latest_readable(api_snapshots, dataset).select("snapshot_id")
    national = api_snapshots.where(F.col("dataset") == F.lit(dataset))
    return population_records(national).join(F.broadcast(chosen), "snapshot_id", "left_semi")


def range_stats_per_snapshot(api_snapshots: DataFrame, lo: int = 2013, hi: int = 2018, dataset: str = NATIONAL_DATASET) -> DataFrame:
    """Range statistics of every readable national snapshot, to follow revisions."""
    recs = population_records(api_snapshots.where(F.col("dataset") == F.lit(dataset)))
    in_range = F.col("year").between(lo, hi)
    pop = F.when(in_range, F.col("population"))
    return recs.groupBy("snapshot_id", "fetched_at").agg(
        F.avg(pop).alias("mean_population"),
        F.stddev_samp(pop).alias("std_population"),
        F.count(pop).alias("values"),
        F.count_distinct(F.when(in_range, F.col("year"))).alias("years"),
    )


def range_stats_per_province(api_snapshots: DataFrame, lo: int = 2013, hi: int = 2018, national: str = NATIONAL_DATASET) -> DataFrame:
    """Range mean and deviation per province, from each province dataset's newest
    readable snapshot."""
    provinces = api_snapshots.where(F.col("dataset") != F.lit(national))
    chosen = latest_readable(provinces, None).select("snapshot_id")
    recs = population_records(provinces).join(chosen, "snapshot_id", "left_semi")
    kept = recs.where(F.col("year").between(lo, hi) & F.col("geo_id").isNotNull())
    return kept.groupBy("dataset", "geo_id").agg(
        F.avg("population").alias("mean_population"),
        F.stddev_samp("population").alias("std_population"),
        F.count_distinct("year").alias("years"),
    )


def population_revision_history(api_snapshots: DataFrame, dataset: str = NATIONAL_DATASET) -> DataFrame:
    """Per year: first and latest published national figure, snapshots and distinct figures.

    A snapshot's figure for a year is its largest non-null population for that year.
    """
    recs = population_records(api_snapshots.where(F.col("dataset") == F.lit(dataset)))
    figures = (
        recs.where(F.col("population").isNotNull() & F.col("year").isNotNull())
        .groupBy("snapshot_id", "fetched_at", "year")
        .agg(F.max("population").alias("figure"))
    )
    order = F.struct("fetched_at", "snapshot_id")
    return figures.groupBy("year").agg(
        F.min_by("figure", order).alias("first_population"),
        F.max_by("figure", order).alias("latest_population"),
        F.count(F.lit(1)).alias("snapshots"),
        F.count_distinct("figure").alias("distinct_values"),
    )


def snapshot_responses(api_snapshots: DataFrame) -> DataFrame:
    """Stored bodies read back as API responses: every distinct parsable snapshot
    with the payload it holds (``data`` of an envelope, else the whole body).

    Columns: snapshot_id, dataset, fetched_at, body, source, record_count (length
    of the payload's ``data`` array, 0 when absent or not an array).
    """
    docs = _documents(api_snapshots).where(F.col("doc").isNotNull())
    doc = F.col("doc")
    has_meta = J.is_object_text("body", doc) & J.get(doc, "$.metadata", "variant").isNotNull()
    payload_doc = F.when(has_meta, J.get(doc, "$.data", "variant")).otherwise(doc)
    count = F.coalesce(F.size(J.get(payload_doc, "$.data", "array<variant>")), F.lit(0)).cast("long")
    return docs.select(
        "snapshot_id", "dataset", "fetched_at", "body",
        F.when(has_meta, J.get(doc, "$.metadata.source")).alias("source"),
        count.alias("record_count"),
    ).dropDuplicates(["snapshot_id"])


def snapshot_write_plan(api_snapshots: DataFrame) -> DataFrame:
    """Key, record count and latest flag of every response to store.

    Columns: snapshot_id, dataset, fetched_at, body, source, record_count,
    object_key, latest_key, is_latest (newest fetch of its dataset, ties: larger id).
    """
    responses = snapshot_responses(api_snapshots)
    newest = newest_per_dataset(responses.select("dataset", "snapshot_id", "fetched_at")).select(
        "snapshot_id", F.lit(True).alias("is_latest")
    )
    return responses.join(newest, "snapshot_id", "left").select(
        "snapshot_id", "dataset", "fetched_at", "body", "source", "record_count",
        expected_snapshot_key().alias("object_key"),
        latest_key().alias("latest_key"),
        F.coalesce(F.col("is_latest"), F.lit(False)).alias("is_latest"),
    )
