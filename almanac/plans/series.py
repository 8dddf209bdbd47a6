"""Jobs over the observation lines: the typed series table and its quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import series as S
from almanac.operators import series_patterns as SP
from almanac.session import job_folder
from almanac.sinks.tables import write_table
from almanac.sources.tables import read_table


def load_series_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Clean raw observation lines into the typed series table and store it, with
    the set-aside lines and their reasons stored beside it.

    Returns the stored table, read back.
    """
    obs = read_table(spark, tables_dir, "observations")
    folder = target or job_folder(spark, "series_table")
    write_table(S.series_rows(obs), f"{folder}/series")
    write_table(S.line_rejects(obs), f"{folder}/rejects")
    return spark.read.parquet(f"{folder}/series")


def series_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.series_rows(read_table(spark, tables_dir, "observations"))


def observation_line_rejects(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Quarantine list of lines that cannot feed the reports, stored and read back."""
    obs = read_table(spark, tables_dir, "observations")
    folder = target or job_folder(spark, "line_rejects")
    write_table(S.line_rejects(obs), f"{folder}/rejects")
    return spark.read.parquet(f"{folder}/rejects")


def repeated_observation_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.repeated_observation_keys(read_table(spark, tables_dir, "observations"))


def unknown_period_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.unknown_period_codes(read_table(spark, tables_dir, "observations"), read_table(spark, tables_dir, "period_codes"))


def file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.file_summary(read_table(spark, tables_dir, "observations"))


def approx_distinct_series_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_distinct_series_per_file(read_table(spark, tables_dir, "observations"))


def series_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.series_quality_profile(read_table(spark, tables_dir, "observations"))


def period_label_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.period_labels(read_table(spark, tables_dir, "observations"), read_table(spark, tables_dir, "period_codes"))


def footnote_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.footnote_code_summary(read_table(spark, tables_dir, "observations"))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.series_gaps(read_table(spark, tables_dir, "observations"))


def seasonal_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.seasonal_pattern(read_table(spark, tables_dir, "observations"))
