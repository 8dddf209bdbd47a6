"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.staging import staged

# Bytes counted for a row beside its text.
ROW_OVERHEAD = 16


def running_totals(rows: DataFrame, order: list[str], amount: str) -> DataFrame:
    """``rows`` with the global running totals ``amount_before`` and ``rows_before`` in ``order``.

    The rows are dealt into ranges of ``order``; only one total per range is summed
    globally, and each range sums its own rows. Equal rows follow each other in any order.
    """
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = staged(dealt.withColumn("part", F.spark_partition_id()), "running-totals")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        dealt.groupBy("part")
        .agg(F.sum(amount).alias("amount"), F.count("*").alias("n"))
        .select(
            "part",
            F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("part_amount"),
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_rows"),
        )
    )
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per range, at most as many as the session has shuffle partitions.
    return (
        dealt.withColumns({"own_amount": F.sum(amount).over(within), "own_rows": F.count("*").over(within)})
        .join(F.broadcast(parts), "part")
        .withColumns(
            {
                "amount_before": F.col("part_amount") + F.col("own_amount") - F.col(amount),
                "rows_before": F.col("part_rows") + F.col("own_rows") - 1,
            }
        )
        .drop("part", "part_amount", "part_rows", "own_amount", "own_rows")
    )


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to one of ``shards`` contiguous doc_id
    ranges of near-equal size: a row goes to the shard in which its first byte falls when
    the whole table is cut into ``shards`` equal lengths.

    Returns doc_id, size (UTF-8 bytes of the text plus 16; a null text has none),
    text_crc32 (null for a null text), shard and slot (place in the shard, from 0, in
    doc_id order). A shard differs from its target by less than its largest row, so a row
    larger than a shard can leave the next ones empty. Null doc_ids come first; repeated
    rows each get a slot. An empty table gives an empty result.
    """
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
    )
    placed = running_totals(rows, ["doc_id", "text_crc32", "size"], "size")
    total = placed.agg(F.max(F.col("amount_before") + F.col("size")).alias("total"))
    cut = placed.join(F.broadcast(total)).withColumn("shard", F.expr(f"cast(amount_before * {shards} div total as int)"))
    firsts = cut.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return cut.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("first_row")).alias("slot")
    )
