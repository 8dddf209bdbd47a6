"""Derived tables stored as parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as parquet at ``path`` and return the path.

    With ``partition_by`` and mode overwrite only the partitions present in ``df``
    are replaced (dynamic partition overwrite), so one run never erases another.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path
