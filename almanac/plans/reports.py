"""Report jobs: best year per series, population statistics, the joined report and
the bundle of all three."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import population as P
from almanac.operators import reports as R
from almanac.operators import series_patterns as SP
from almanac.operators.series import series_rows
from almanac.session import stable_folder
from almanac.sinks.tables import write_table
from almanac.sources.tables import read_table


def _obs(spark, tables_dir):
    return read_table(spark, tables_dir, "observations")


def _snapshots(spark, tables_dir):
    return read_table(spark, tables_dir, "api_snapshots")


def yearly_quarter_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.yearly_quarter_sums(_obs(spark, tables_dir))


def best_year_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.best_year_per_series(_obs(spark, tables_dir))


def best_year_empty_as_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.best_year_per_series(_obs(spark, tables_dir), empty_as_zero=True)


def best_year_quarters_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.best_year_per_series(_obs(spark, tables_dir), periods=R.QUARTERS)


def tied_best_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.tied_best_years(_obs(spark, tables_dir))


def series_yearly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.series_yearly_change(_obs(spark, tables_dir))


def series_linear_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.series_linear_trend(_obs(spark, tables_dir))


def population_range_stats(spark: SparkSession, tables_dir: str, lo: int = 2013, hi: int = 2018) -> DataFrame:
    return R.range_stats(P.latest_national_records(_snapshots(spark, tables_dir)), lo, hi)


def population_growth_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.population_growth(P.latest_national_records(_snapshots(spark, tables_dir)))


def series_population_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.series_population_correlation(_obs(spark, tables_dir), P.latest_national_records(_snapshots(spark, tables_dir)))


def formatted_population_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.formatted_stats(population_range_stats(spark, tables_dir))


def series_population_report(
    spark: SparkSession, tables_dir: str, series_id: str = "PRS30006032", period: str = "Q01"
) -> DataFrame:
    series = series_rows(_obs(spark, tables_dir), R.SERIES_REPORT_COLUMNS)
    return R.series_population(series, P.latest_national_records(_snapshots(spark, tables_dir)), series_id, period)


def series_population_join_all(spark: SparkSession, tables_dir: str, period: str = "Q01") -> DataFrame:
    series = series_rows(_obs(spark, tables_dir), R.SERIES_REPORT_COLUMNS)
    return R.series_population(series, P.latest_national_records(_snapshots(spark, tables_dir)), None, period)


def report_bundle_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row bundle of the three reports over the current inputs (not stored)."""
    return R.report_bundle(
        population_range_stats(spark, tables_dir),
        best_year_per_series(spark, tables_dir),
        series_population_report(spark, tables_dir),
    )


def store_report_bundle(bundle: DataFrame, target: str, run_id: str) -> str:
    """Store a bundle under ``run_id``; rerunning a run replaces only that run."""
    return write_table(bundle.withColumn("run_id", F.lit(run_id)), target, partition_by=["run_id"])


def report_bundle(spark: SparkSession, tables_dir: str, run_id: str | None = None, target: str | None = None) -> DataFrame:
    """Compute the bundle, store it under a run identifier and return the stored row."""
    run = run_id or uuid.uuid4().hex
    folder = target or stable_folder(spark, "report_bundles")
    store_report_bundle(report_bundle_frame(spark, tables_dir), folder, run)
    return spark.read.parquet(folder).where(F.col("run_id") == F.lit(run)).drop("run_id")
