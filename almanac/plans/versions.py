"""Jobs over stored object versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import versions as V
from almanac.sources.tables import read_table

UTC = dt.timezone.utc
# Evaluation times of the retention and restore-point reports over the stored versions.
RETENTION_AS_OF = dt.datetime(2025, 1, 1, tzinfo=UTC)
RESTORE_POINT = dt.datetime(2024, 6, 30, tzinfo=UTC)


def _v(spark, tables_dir):
    return read_table(spark, tables_dir, "object_versions")


def version_retention(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    return V.version_retention(_v(spark, tables_dir), as_of)


def current_object_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.current_object_versions(_v(spark, tables_dir))


def mirror_state_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RESTORE_POINT) -> DataFrame:
    return V.mirror_state_as_of(_v(spark, tables_dir), as_of)


def storage_by_directory(spark: SparkSession, tables_dir: str, as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    return V.storage_by_directory(_v(spark, tables_dir), as_of)


def mirror_storage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded files without a live object, and live objects that the manifest doesn't name."""
    return V.storage_audit(read_table(spark, tables_dir, "mirror_manifest"), _v(spark, tables_dir))
