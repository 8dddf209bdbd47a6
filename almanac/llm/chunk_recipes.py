"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own characters say so, each distinct chunk gets one verified
identifier, and texts are compared by their ordered lists of identifiers. Long texts
thus move once, as chunks that their copies share, and every later step handles short
lists of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.staging import staged

# A chunk ends after a white-space character that follows these two letters: about one
# cut in 1,500 characters of running text, wherever the same passage stands.
CHUNK_END = r"(?<=[dghlmv][dfhlmou]\s)"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are equal up to the case of A-Z.

    Returns one row per input row: doc_id, keep_id (largest doc_id of the group),
    group_size, kept, text_sha256 (of the normalised text) and n_chunks. A null text
    counts as empty, and empty texts are equal. Rows that repeat a doc_id with the same
    text count one by one in group_size and share their fate. A null doc_id is kept only
    if its whole group has none. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("text"))
    identified = F.transform(
        F.split("text", CHUNK_END), lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest"))
    )
    recipes = staged(texts.select("doc_id", identified.alias("chunks"), F.sha2("text", 256).alias("text_sha256")), "chunk-recipes")

    # An identifier is verified when all chunks that carry it have the same digest.
    chunks = recipes.select("text_sha256", F.explode("chunks").alias("chunk")).select("text_sha256", "chunk.*")
    clashes = chunks.select("id", "digest").distinct().groupBy("id").count().where("count > 1").select("id")
    unverified = (
        chunks.join(staged(clashes, "chunk-clashes"), "id", "left_semi")
        .select("text_sha256", F.col("text_sha256").alias("told_apart_by"))
        .distinct()
    )
    recipes = (
        recipes.withColumn("recipe", F.col("chunks.id"))
        .drop("chunks")
        .join(unverified, "text_sha256", "left")
        .withColumn("told_apart_by", F.coalesce("told_apart_by", F.lit("")))
    )

    key = ["recipe", "told_apart_by"]
    groups = staged(recipes.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "recipe-groups")
    return recipes.join(groups, key).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = exact_duplicates(docs.select("doc_id", "text")).where("kept").select("doc_id")
    return docs.alias("all").join(kept.alias("kept"), F.col("all.doc_id").eqNullSafe(F.col("kept.doc_id")), "left_semi")
