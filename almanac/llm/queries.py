"""Each operator over the stored tables, with production parameters.

Every function takes (spark, tables_dir) and returns one row per document or query.
Models are fitted on four fifths of the documents, told apart by a checksum of doc_id;
``held_out`` marks the other fifth, on which they can be judged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.balanced_shards import balanced_shards
from almanac.llm.byte_bpe import decode_ids, encode_texts
from almanac.llm.chunk_recipes import exact_duplicates
from almanac.llm.collocations import collocations, top_collocations
from almanac.llm.languages import detect_languages, train_languages
from almanac.llm.licenses import license_findings
from almanac.llm.near_duplicates import near_duplicates
from almanac.llm.nearest_vectors import nearest_vectors
from almanac.llm.repeated_passages import repeated_passages
from almanac.llm.source_mix import mix_sources
from almanac.llm.token_files import ids_checksum, read_token_files, write_token_files
from almanac.llm.toxicity import text_key, toxicity_scores, train_toxicity
from almanac.llm.vector_codes import codebooks_sha256, compress_vectors
from almanac.session import job_folder

SOURCE_WEIGHTS = [1, 2, 3]
SHARDS = 40
END_OF_DOCUMENT = 2


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document when the sources are mixed to their targets."""
    mixed = mix_sources(documents(spark, tables_dir), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document from a classifier fitted on the labelled ones."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity(docs.where(~held_out()).withColumn("text_key", text_key()).join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_scores(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document in contiguous shards of near-equal size."""
    placed = balanced_shards(documents(spark, tables_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, with the spans of one language within it."""
    docs = documents(spark, tables_dir)
    model = train_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), detect_languages(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return exact_duplicates(documents(spark, tables_dir))


def passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages of 50 words that an earlier one holds."""
    return repeated_passages(documents(spark, tables_dir), window=50)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of near duplicates of each document."""
    return near_duplicates(documents(spark, tables_dir), words=5, similarity=0.8)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and checksum of each document's token ids, read back from the files written."""
    path = job_folder(spark, "token-files")
    write_token_files(documents(spark, tables_dir), vocabulary("word_bpe_49k.json"), path, END_OF_DOCUMENT)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_checksum(F.col("tokens")).alias("ids_crc32"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of what they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    rows, texts = encode_texts(documents(spark, tables_dir), ranks)
    digests = texts.select(
        "text_key",
        F.size("ids").cast("long").alias("n_tokens"),
        F.unhex(F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)).alias("ids_sha256"),
        F.unhex(F.sha2(decode_ids(F.col("ids"), ranks), 256)).alias("decoded_sha256"),
    )
    hexed = [F.lower(F.hex(c)).alias(c) for c in ("ids_sha256", "decoded_sha256")]
    return rows.join(digests, "text_key").select("doc_id", "n_tokens", *hexed)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0, k=5)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of four bytes for each vector, its error and that of all vectors with its label."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    coded, codebooks = compress_vectors(vectors)
    of_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks_sha256(codebooks)).alias("codebooks_sha256")
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    best = top_collocations(collocations(documents(spark, tables_dir), longest=3, least=10), 2000)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = documents(spark, tables_dir).select("doc_id", license_findings(F.col("text")).alias("of")).select("doc_id", "of.*")
    base = F.filter("found", lambda x: x["kind"] == "phrase")
    labels = lambda x: F.array_join(F.array_sort(F.array_distinct(x["label"])), ",")
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["word"]).alias("first_word"),
        F.array_max(F.col("base")["word"]).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.col("found")["score"]), F.lit(0.0)).alias("score"),
    )
