"""Running aggregates over one global order, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(df: DataFrame, order: list[str], value: Column, name: str, scratch: str, slices: int | None = None) -> DataFrame:
    """``df`` with column ``name``: the largest non-null ``value`` over every row
    whose position in ``order`` (ascending, compared column by column) is at or
    before the row's own; null while no such value exists. ``order`` must make
    positions unique.

    A window ordered over the whole frame would run in one task. Instead the rows
    are range-partitioned on ``order`` into contiguous slices (balanced by sampling,
    so a burst of rows at one moment is split too) and stored under ``scratch``,
    which fixes each row's slice. Each slice's maximum is one row; folding the
    maxima of the earlier slices gives every slice its carry-in (a window over at
    most ``slices`` rows). The running maximum inside each slice then starts from
    that carry.
    """
    spark = df.sparkSession
    slices = slices or max(spark.sparkContext.defaultParallelism, 1)
    (
        df.withColumn("_value", value)
        .repartitionByRange(slices, *order)
        .withColumn("_slice", F.spark_partition_id())
        .write.mode("overwrite")
        .parquet(scratch)
    )
    sliced = spark.read.parquet(scratch)
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        sliced.groupBy("_slice")
        .agg(F.max("_value").alias("_slice_max"))
        .select("_slice", F.max("_slice_max").over(before).alias("_carry"))
    )
    within = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = sliced.withColumn("_run", F.max("_value").over(within))
    # One carry row per slice: the broadcast side is bounded by the slice count.
    joined = running.join(F.broadcast(carry), "_slice", "left")
    return joined.withColumn(name, F.greatest(F.col("_run"), F.col("_carry"))).drop("_value", "_slice", "_run", "_carry")
