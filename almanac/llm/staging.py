"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from almanac.session import job_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under ``spark.checkpoint.dir`` and read back.

    Later steps then read the stored rows instead of computing them again, survive the
    loss of an executor, and see the row counts that adaptive execution splits skewed
    joins by.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
