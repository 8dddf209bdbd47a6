"""Near-duplicate documents: a similarity join on word shingles with a MinHash forest.

Each text has one signature per tree of the forest. A tree is its signatures in sorted
order, so texts that share a prefix stand together. The prefix is the longest one at which
a pair at the wanted similarity meets in some tree with the target recall; from 0.8 on,
that is the whole signature. Texts that meet, directly or through others, form a group of
candidates, and the exact similarity of all pairs within a group decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks
from almanac.llm.components import connected_components
from almanac.llm.staging import staged
from almanac.llm.words import compressed, decompressed, shingles, slices, split_words

ship_with_tasks(__name__)

TREES, DEPTH = 40, 8

# Candidate groups larger than this are compared block by block. A document counts as many
# shingles more than it has, so that blocks of short documents stay small as well.
BLOCK_SHINGLES, EACH = 200_000, 200

_rng = np.random.default_rng(20240611)
MULTIPLY = _rng.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1)
FLIP = _rng.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix at which two texts of this similarity meet with this recall."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def _signatures(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit signature per text and tree: the minima's own bits, one byte for each."""
    out = np.zeros((len(first), TREES), np.uint64)
    if not len(first):
        return out
    low = (grams >> np.uint64(32)).astype(np.uint32)
    for k in range(TREES * DEPTH):
        least = np.minimum.reduceat((low ^ FLIP[k]) * MULTIPLY[k], first)
        byte = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
        out[:, k // DEPTH] = (out[:, k // DEPTH] << np.uint64(8)) | byte
    return out


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of rows in sorted order to the first row with the same tree and prefix.

    The first and last prefix of a partition may go on in another one; their rows are
    returned without partner, to be matched with each other.
    """
    edge = None  # tree, prefix and first document of the run that goes on

    def rows(tree, prefix, a, b):
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (tree, prefix, a, b)], ["tree", "prefix", "a", "b"])

    for batch in batches:
        if not len(batch):
            continue
        tree, prefix, doc = (batch[name].to_numpy() for name in ("tree", "prefix", "doc_id"))
        opens = np.ones(len(doc), bool)
        opens[1:] = (tree[1:] != tree[:-1]) | (prefix[1:] != prefix[:-1])
        head = doc[np.maximum.accumulate(np.where(opens, np.arange(len(doc)), 0))]
        if edge is None:
            yield rows(tree[:1], prefix[:1], doc[:1], pa.nulls(1, pa.int64()))
        elif edge[:2] == (tree[0], prefix[0]):
            run = slice(0, int(np.append(np.flatnonzero(opens)[1:], len(doc))[0]))
            head[run] = edge[2]
        linked = head != doc
        yield rows(tree[linked], prefix[linked], doc[linked], head[linked])
        edge = (tree[-1], prefix[-1], head[-1])
    if edge:
        yield rows(*([x] for x in edge), pa.nulls(1, pa.int64()))


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by ``keys``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        values = np.stack([table[k].to_numpy() for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1
        for a, b in zip([0, *cuts[:-1]], cuts, strict=False):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None and len(rest):
        yield rest


def _without_repeats(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of sorted ``batches`` but those with the same ``keys`` as the row before."""
    last = None
    for batch in batches:
        if len(batch):
            values = np.stack([batch[k].to_numpy() for k in keys])
            new = np.append(last is None or (values[:, 0] != last).any(), (values[:, 1:] != values[:, :-1]).any(0))
            last = values[:, -1]
            yield batch if new.all() else batch.filter(pa.array(new))


def _compare(sets: list[np.ndarray], parts: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of shingle sets are similar; of two different parts, only pairs across."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    common = uses[column] > 1
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((n, n), np.float32)
    width = max(256, (4 << 20) // n)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        block = np.zeros((n, width), np.float32)
        block[row[a:b], column[a:b] - at] = 1
        shared += block @ block.T
    similar = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(similar, False)
    if parts.min() < parts.max():
        similar &= parts[:, None] != parts[None, :]
    return similar


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Join the rows of ``docs`` (doc_id, text) whose sets of ``words``-word shingles have a
    Jaccard similarity of ``similarity`` or more.

    Returns one row per input row: doc_id, class_id (smallest doc_id of all that are linked
    to it, directly or through others), n_links (documents it is similar to, copies
    included) and n_shingles. A text with fewer words counts as one shingle; a null text or
    one without words is similar to none and has a class of its own. Rows that repeat a
    doc_id are linked to each other if their texts are similar, and each has its own n_links;
    their links join one class. An empty table gives an empty result.
    """

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, first = shingles(split_words(part["text"]), words)
                sizes, keys = [], []
                for own in np.split(grams, first[1:-1]):
                    own = np.unique(own)
                    sizes.append(len(own))
                    keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                filled = np.diff(first) > 0
                trees = np.zeros((len(part), TREES), np.uint64)
                trees[filled] = _signatures(grams, first[:-1][filled])
                lists = pa.FixedSizeListArray.from_arrays(pa.array(trees.ravel().view(np.int64)), TREES).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists],
                    ["doc_id", "text_id", "n_shingles", "shingle_key", "trees"],
                )

    # Tells apart the texts of rows that share a doc_id.
    text_id = F.xxhash64("text").alias("text_id")
    outlines = staged(
        docs.select("doc_id", text_id, "text").mapInArrow(outline, "doc_id bigint, text_id bigint, n_shingles bigint, shingle_key binary, trees array<bigint>"),
        "shingle-outlines",
    )
    # Texts with the same shingles are compared once, as the document with the smallest id.
    copies = staged(
        outlines.where("shingle_key is not null")
        .groupBy("shingle_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min_by("text_id", "doc_id").alias("text_id"),
            F.count("*").alias("copies"),
            F.max("n_shingles").alias("size"),
            F.first("trees").alias("trees"),
        ),
        "shingle-copies",
    )

    bits = 8 * (DEPTH - prefix_length(similarity, recall))
    forest = copies.where("first_id is not null").select(F.col("first_id").alias("doc_id"), F.posexplode("trees").alias("tree", "signature")).select(
        "tree", F.shiftright("signature", bits).alias("prefix"), "doc_id"
    )
    order = ["tree", "prefix", "doc_id"]
    met = staged(
        forest.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, "tree int, prefix bigint, a bigint, b bigint"),
        "forest-neighbours",
    )
    open_ends = met.where("b is null").drop("b")
    across = open_ends.join(open_ends.groupBy("tree", "prefix").agg(F.min("a").alias("b")), ["tree", "prefix"])
    candidates = staged(connected_components(met.where("b is not null").select("a", "b").union(across.select("a", "b"))), "candidate-groups")

    sized = candidates.join(copies.drop("trees", "shingle_key"), F.col("node") == F.col("first_id"))
    blocks = staged(
        candidates.join(copies.select("first_id", "size"), F.col("node") == F.col("first_id"))
        .groupBy("component")
        .agg(F.ceil(F.sum(F.col("size") + EACH) / BLOCK_SHINGLES).cast("int").alias("blocks")),
        "candidate-blocks",
    )
    # In a group of several blocks, each document meets every block once.
    placed = sized.join(blocks, "component").withColumn("part", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select(
        F.col("node").alias("doc_id"), "text_id", "copies", "component", "part", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(_without_repeats(batches, [*keys, "doc_id", "text_id"]), keys):
            parts = group["part"].to_numpy()
            # Beside a block without documents, the other one has no pairs but its own, which count at x = y.
            if group["x"][0].as_py() < group["y"][0].as_py() and parts.min() == parts.max():
                continue
            sets = []
            for _, texts in decompressed(group.combine_chunks().to_batches()[0], "packed"):
                grams, first = shingles(split_words(texts), words)
                sets += [np.unique(own) for own in np.split(grams, first[1:-1])]
            similar = _compare(sets, parts, similarity)
            doc, copies_of = group["doc_id"].to_numpy(), group["copies"].to_numpy()
            label = doc.copy()
            while True:
                nearest = np.minimum(label, np.where(similar, label[None, :], np.iinfo(np.int64).max).min(1))
                if (nearest == label).all():
                    break
                label = nearest
            linked = similar.any(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[linked]) for x in (doc, group["text_id"].to_numpy(), label, similar @ copies_of)], ["doc_id", "text_id", "label", "links"]
            )

    packed = docs.select("doc_id", text_id, compressed(F.col("text")).alias("packed"))
    keys = ["component", "x", "y"]
    pairs = packed.join(placed, ["doc_id", "text_id"]).repartition(*keys).sortWithinPartitions(*keys, "doc_id", "text_id")
    links = staged(pairs.mapInArrow(verify, "doc_id bigint, text_id bigint, label bigint, links bigint"), "verified-links")
    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("label").alias("b")))
    found = staged(
        links.groupBy("doc_id", "text_id").agg(F.sum("links").alias("links")).join(classes, F.col("doc_id") == F.col("node")).select("node", "text_id", "component", "links"),
        "near-duplicate-classes",
    )
    return (
        outlines.drop("trees", "text_id")
        .join(copies.drop("trees", "size").withColumnRenamed("first_id", "node"), "shingle_key", "left")
        .join(found, ["node", "text_id"], "left")
        .select(
            "doc_id",
            F.coalesce("component", "node", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
            "n_shingles",
        )
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with all their columns, one of each class of near duplicates:
    the one whose doc_id names the class. Rows that repeat a doc_id stay or go together, and
    rows without one stay."""
    classes = near_duplicates(docs.select("doc_id", "text"))
    dropped = classes.where("doc_id <> class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
