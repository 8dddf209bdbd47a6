"""The typed series table built from raw observation lines, and its quality checks.

Raw lines come from tab-separated files: fields are padded, some lines are stray
headers, some are short, and a line can be delivered more than once. Every report
reads the cleaned rows produced here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    PERIOD_PATTERN,
    clean_text,
    parse_decimal_double,
    parse_int,
)
from almanac.operators.joins import broadcast_if_small

SERIES_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes", "file_name", "line_no"]
LINE_KEY = ["file_name", "line_no"]

# Lines that one task merges; they take some 100 MB.
LINES_PER_TASK = 500_000


def typed_lines(observations: DataFrame) -> DataFrame:
    """Trim every text field (empty becomes null) and type year and value.

    No rows are dropped or merged: filters on the typed columns can run before the
    de-duplication by line, since copies of a line are identical.

    Because copies of a line are identical, every projection of them is identical
    too, so the de-duplications below are ``distinct()`` over the projected columns:
    a hash aggregate, where keeping one row per line key would sort every row.
    """
    series_id = clean_text("series_id")
    year_text = clean_text("year")
    value_text = clean_text("value")
    return observations.select(
        series_id.alias("series_id"),
        parse_int(year_text).alias("year"),
        clean_text("period").alias("period"),
        parse_decimal_double(value_text).alias("value"),
        clean_text("footnote_codes").alias("footnote_codes"),
        clean_text("file_name").alias("file_name"),
        F.col("line_no"),
    )


def dealt_out(rows: DataFrame, lines: int, *keys: str) -> DataFrame:
    """Deal ``rows``, made from that many ``lines``, out by ``keys``: about LINES_PER_TASK to a task.

    Lines that resemble each other shrink to a few bytes in a shuffle, so the sizes by which
    adaptive execution joins partitions say little about the memory they need. Tables that fill
    no more than one task for each core are left to it.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` partitions, a task writes each line as it
    reads it. With more it holds the lines of its whole split first, so there are never more.
    """
    at_once = int(rows.sparkSession.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = min(-(-lines // LINES_PER_TASK), at_once)
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(tasks, *keys)


def one_per_line(rows: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge the copies of each line; ``rows`` come from ``observations`` and have the line key.

    Lines are dealt out by their key first. Otherwise each task would first merge all it reads,
    and hold nearly every line of a split that may unpack to many times its stored size. Counting
    a stored table reads no more than the row counts in its files.
    """
    return dealt_out(rows, observations.count(), *LINE_KEY).distinct()


def series_rows(observations: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The cleaned series table: one row per line with a series id and a year.

    ``columns`` keeps only those columns (plus the line key, so lines stay
    distinct), letting the scan skip the others.
    """
    rows = typed_lines(observations).where(F.col("series_id").isNotNull() & F.col("year").isNotNull())
    if columns is not None:
        rows = rows.select(*dict.fromkeys([*columns, *LINE_KEY]))
    return one_per_line(rows, observations)


def quarterly_rows(observations: DataFrame, periods: list[str] | None = None) -> DataFrame:
    """Cleaned rows whose period starts with upper-case 'Q' (or, with ``periods``,
    is exactly one of them). Filtering happens before the de-duplication so the
    shuffle carries only the rows that count."""
    lines = typed_lines(observations).where(F.col("series_id").isNotNull() & F.col("year").isNotNull())
    if periods is None:
        lines = lines.where(F.col("period").startswith("Q"))
    else:
        lines = lines.where(F.col("period").isin(list(periods)))
    return one_per_line(lines.select("series_id", "year", "value", "file_name", "line_no"), observations)


def line_rejects(observations: DataFrame) -> DataFrame:
    """Lines that cannot feed the reports, each with the first reason that applies:
    header, short_line, bad_year, bad_period, bad_value, missing_value."""
    year = clean_text("year")
    period = clean_text("period")
    value = clean_text("value")
    reason = (
        F.when(year == F.lit("year"), F.lit("header"))
        .when(F.col("value").isNull() & F.col("footnote_codes").isNull(), F.lit("short_line"))
        .when(year.isNull() | ~year.rlike(INTEGER_PATTERN), F.lit("bad_year"))
        .when(period.isNull() | ~period.rlike(PERIOD_PATTERN), F.lit("bad_period"))
        .when(value.isNotNull() & ~value.rlike(DECIMAL_PATTERN), F.lit("bad_value"))
        .when(value.isNull(), F.lit("missing_value"))
    )
    return one_per_line(observations.select("file_name", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull()), observations)


def deduplicated_lines(observations: DataFrame) -> DataFrame:
    """Raw lines, one per (file_name, line_no)."""
    return one_per_line(observations, observations)


def file_summary(observations: DataFrame) -> DataFrame:
    """Per data file: distinct lines, distinct series, year span, lines without a year."""
    lines = one_per_line(typed_lines(observations).select("file_name", "line_no", "series_id", "year"), observations)
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("series_id").alias("series"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_if(F.col("year").isNull()).alias("null_years"),
    )


def approx_distinct_series_per_file(observations: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct series per file with a theta sketch: one small sketch per
    file, merged map-side, so no de-duplication shuffle of the lines is needed. Counts up
    to 2 ** ``lg_entries`` are exact."""
    return (
        observations.select("file_name", clean_text("series_id").alias("series_id"))
        .groupBy("file_name")
        .agg(F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("series_id", lg_entries)), F.lit(0)).cast("long").alias("approx_series"))
    )


def unknown_period_codes(observations: DataFrame, period_codes: DataFrame) -> DataFrame:
    """Trimmed period codes in use that the code list does not define, with line counts.

    The code list is a small reference table; the anti join broadcasts it after
    checking its size, and shuffles instead if it ever grows past the bound.
    """
    lines = observations.select("file_name", "line_no", clean_text("period").alias("period"))
    periods = one_per_line(lines.where(F.col("period").isNotNull()), observations)
    known = broadcast_if_small(period_codes.select("period").distinct())
    return (
        periods.join(known, "period", "left_anti")
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def repeated_observation_keys(observations: DataFrame) -> DataFrame:
    """(series_id, year, period) carried by two or more lines, with value disagreement."""
    rows = series_rows(observations, ["series_id", "year", "period", "value"])
    return (
        rows.groupBy("series_id", "year", "period")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("value").alias("distinct_values"),
            (F.max("value") - F.min("value")).alias("value_spread"),
        )
        .where(F.col("lines") >= 2)
    )


def series_quality_profile(observations: DataFrame) -> DataFrame:
    """Per series: lines, null values, year span, periods, files and revised keys.

    Counts roll up in two levels, first per (series, year, period) and then per
    series, so every group is reduced map-side. Files per series come from the
    distinct (series, file) pairs and are joined on afterwards.
    """
    rows = series_rows(observations, ["series_id", "year", "period", "value"])
    per_key = rows.groupBy("series_id", "year", "period").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )
    per_series = per_key.groupBy("series_id").agg(
        F.sum("n").alias("lines"),
        F.sum("null_values").alias("null_values"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("period").alias("periods"),
        F.count_if(F.col("n") > 1).alias("revised_keys"),
    )
    files = rows.select("series_id", "file_name").distinct().groupBy("series_id").agg(F.count(F.lit(1)).alias("files"))
    return per_series.join(files, "series_id").select(
        "series_id", "lines", "null_values", "first_year", "last_year", "periods", "files", "revised_keys"
    )


def period_labels(observations: DataFrame, period_codes: DataFrame) -> DataFrame:
    """The series table with each period's name from the code list (null for a code
    the list lacks): series_id, year, period, period_name, value, file_name, line_no.

    The code list is a small reference table, broadcast after its size is checked.
    """
    rows = series_rows(observations, ["series_id", "year", "period", "value"])
    names = broadcast_if_small(period_codes.select("period", "period_name"))
    return rows.join(names, "period", "left").select(
        "series_id", "year", "period", "period_name", "value", "file_name", "line_no"
    )


def footnote_code_summary(observations: DataFrame) -> DataFrame:
    """Per series and footnote code: lines carrying the code, all lines of the
    series, and the share of its lines that carry the code.

    Lines are counted per (series, code) first, so the per-series total is a
    window over a handful of rows per series.
    """
    rows = series_rows(observations, ["series_id", "footnote_codes"])
    per_code = rows.groupBy("series_id", "footnote_codes").agg(F.count(F.lit(1)).alias("lines"))
    totals = per_code.withColumn("series_lines", F.sum("lines").over(Window.partitionBy("series_id")))
    return totals.where(F.col("footnote_codes").isNotNull()).select(
        "series_id",
        F.col("footnote_codes").alias("footnote_code"),
        "lines",
        "series_lines",
        (F.col("lines") / F.col("series_lines")).alias("share"),
    )
