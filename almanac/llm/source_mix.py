"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should appear the same fractional number of times. The
fractions are settled in pairs: words move at random from one document's fraction to the
other's until one of the two is whole, and the other goes on to the next pair. Each group
of documents leaves one open fraction, groups of such leftovers are settled the same way,
and so on up a tree, so a source misses its target by less than one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.staging import staged

# Words are separated by these characters only.
WORD = r"[^\x20\x09-\x0D]+"

# Groups of leftovers that meet in one group of the next level.
FAN_IN = 64

DECIDED = "array<struct<doc_id:bigint,size:bigint,base:int,extra:int>>"


def source_targets(sources: DataFrame, weights: list[int], most_copies: int) -> DataFrame:
    """Target size of each source (source, source_size).

    In code-point order, null last, the sources take ``weights`` in turn and share the sum
    of all sizes by weight. No target exceeds ``most_copies`` times its source's size: what
    is above goes to the other sources by weight. The level that fits all of them is found
    in one pass over the sources, by the ratio of limit to weight.
    """
    rank = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sources.withColumn("place", F.row_number().over(rank) - 1).withColumn(
        "weight", F.array(*map(F.lit, weights))[F.col("place") % len(weights)]
    )
    limited = weighted.withColumn("limit", most_copies * F.col("source_size")).withColumn("fills_at", F.col("limit") / F.col("weight"))
    by_filling = Window.orderBy("fills_at", "place")
    earlier = by_filling.rowsBetween(Window.unboundedPreceding, -1)
    later = by_filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = limited.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))) / F.sum("weight").over(later),
    )
    # The level holds from the first source that it doesn't fill.
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "place", "level"))).over(everything)["level"]
    return levels.select(
        "source", "source_size", F.least(F.col("limit").cast("double"), F.col("weight") * level).alias("target")
    )


def _uniform(*key: Column) -> Column:
    """A number in [0, 1) that depends on ``key`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / float(1 << 53)


def _settle(seed: int, level: int):
    """One pairing: the open document meets the next one; one of them becomes whole."""

    def step(state: Column, b: Column) -> Column:
        a = state["open"]
        a_room, a_has = a["size"] * (1 - a["part"]), a["size"] * a["part"]
        b_room, b_has = b["size"] * (1 - b["part"]), b["size"] * b["part"]
        up, down = F.least(a_room, b_has), F.least(a_has, b_room)
        to_a = _uniform(a["doc_id"], b["doc_id"], F.lit(seed), F.lit(level)) * (up + down) < down
        a_whole = F.when(to_a, a_room <= b_has).otherwise(a_has <= b_room)

        def whole(x: Column, extra: Column) -> Column:
            return F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), x["base"].alias("base"), extra.cast("int").alias("extra"))

        def still_open(x: Column, words: Column) -> Column:
            part = F.least(F.lit(1.0), F.greatest(F.lit(0.0), words / x["size"]))
            return F.struct(x["place"].alias("place"), x["doc_id"].alias("doc_id"), x["size"].alias("size"), x["base"].alias("base"), part.alias("part"))

        moved = F.when(to_a, -a_room).otherwise(a_has)
        taken = F.when(to_a, b_has).otherwise(-b_room)
        return F.struct(
            F.when(a_whole, still_open(b, b_has + moved)).otherwise(still_open(a, a_has + taken)).alias("open"),
            F.concat(state["decided"], F.array(F.when(a_whole, whole(a, to_a)).otherwise(whole(b, ~to_a)))).alias("decided"),
        )

    return step


def mix_sources(docs: DataFrame, weights: list[int], most_copies: int = 3, seed: int = 0) -> DataFrame:
    """How often each document of ``docs`` (doc_id, text, source) appears in the mix.

    Returns doc_id, source, size (words), source_size, target (words wanted from its
    source), copies and taken (size times copies). Copies are the source's ratio of target
    to size, rounded up or down, the same on every run with the same ``seed``. Null and
    empty texts have size 0 and are taken as often as the ratio's whole part. Repeated rows
    are rounded one by one; rows without source form one source. An empty table gives an
    empty result.
    """
    sized = staged(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mix-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    largest = sources.agg(F.max("n")).first()[0] or 0
    targets = staged(source_targets(sources.drop("n"), weights, most_copies), "mix-targets")

    rows = sized.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).withColumn(
        "ratio", F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    )
    rows = rows.select("doc_id", "source", "size", F.floor("ratio").cast("int").alias("base"), (F.col("ratio") % 1).alias("part"))
    is_open = (F.col("part") > 0) & (F.col("size") > 0)
    whole = rows.where(~is_open).select("doc_id", "source", "size", "base", F.lit(0).alias("extra"))

    groups = 1
    while groups * FAN_IN < largest:
        groups *= FAN_IN
    place = F.xxhash64("doc_id", F.lit(seed))
    item = F.struct(place.alias("place"), "doc_id", "size", "base", "part")
    level, items = 0, rows.where(is_open).select("source", F.pmod(place, F.lit(groups)).alias("grp"), item.alias("item"))
    while True:
        folded = items.groupBy("source", "grp").agg(F.array_sort(F.collect_list("item")).alias("items"))
        start = F.struct(F.col("items")[0].alias("open"), F.array().cast(DECIDED).alias("decided"))
        state = F.aggregate(F.expr("slice(items, 2, size(items))"), start, _settle(seed, level))
        settled = staged(folded.select("source", "grp", state.alias("state")), "mix-level")
        whole = whole.union(settled.select("source", F.explode("state.decided").alias("d")).select("d.doc_id", "source", "d.size", "d.base", "d.extra"))
        items = settled.select("source", F.expr(f"grp div {FAN_IN}").alias("grp"), F.col("state.open").alias("item"))
        if groups == 1:
            break
        groups, level = groups // FAN_IN, level + 1
    last = (_uniform(F.col("item.doc_id"), F.lit(seed), F.lit(-1)) < F.col("item.part")).cast("int")
    whole = whole.union(items.select("item.doc_id", "source", "item.size", "item.base", last))

    copies = F.col("base") + F.col("extra")
    return whole.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )


def repeat_by_mix(docs: DataFrame, weights: list[int], most_copies: int = 3, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` with all their columns, each as often as the mix takes it."""
    taken = mix_sources(docs.select("doc_id", "text", "source"), weights, most_copies, seed)
    copies = taken.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mix_copies")).where("mix_copies > 0")
    rows = docs.select("doc_id", F.struct("*").alias("row"))  # in one column, so that no name of theirs can clash
    joined = rows.join(copies, F.col("doc_id").eqNullSafe(F.col("mixed_id")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), "mix_copies"))).select("row.*")
