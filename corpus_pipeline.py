"""Turn raw documents into token ids for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, which are
stored before the next stage reads them. The last one returns the encoded texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.byte_bpe import encode_texts
from almanac.llm.chunk_recipes import drop_exact_duplicates
from almanac.llm.languages import UNDETERMINED, detect_languages, train_languages
from almanac.llm.near_duplicates import drop_near_duplicates
from almanac.llm.queries import SOURCE_WEIGHTS, documents, held_out, vocabulary
from almanac.llm.source_mix import repeat_by_mix
from almanac.llm.staging import staged

# A document goes if no language holds this share of its letters.
MAIN_LANGUAGE_SHARE = 0.4


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents mainly in one known language; null, empty and letterless texts go."""
    found = detect_languages(F.col("text"), train_languages(docs.where(~held_out())))
    judged = docs.select(F.struct("*").alias("row"), found.alias("found"))
    kept = (F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= MAIN_LANGUAGE_SHARE)
    return judged.where(kept).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return repeat_by_mix(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each distinct text, with a doc_id that has it and how often it occurs."""
    return encode_texts(docs, vocabulary("byte_bpe_50k.tiktoken"))[1].select("doc_id", "copies", "ids")


STAGES = [
    ("language", keep_languages),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
