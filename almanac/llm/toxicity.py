"""Toxicity scores from a classifier regularised with counterfactuals.

The classifier is a logistic regression over the words and word beginnings that best tell
the labels apart. For every training text that names a group of people, a counterfactual
names another group of the same kind instead; a difference between the two scores is
penalised, so a neutral mention of a group doesn't raise the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks
from almanac.llm.words import mixed, range_hashes, slices, split_words

ship_with_tasks(__name__)

# Terms of one line name groups of the same kind and stand in for each other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("immigrants", "refugees", "citizens", "locals"),
    ("deaf", "blind", "disabled", "elderly", "young"),
)

# Every ASCII character that is neither a letter nor a digit ends a word.
BREAKS = tuple(c for c in range(128) if not chr(c).isalnum())

BEGINNING = 4  # bytes of a word that count as its beginning
BUCKETS = 1 << 20


class ToxicityModel(NamedTuple):
    place: np.ndarray  # weight index by feature bucket, 0 for features without weight
    weights: np.ndarray  # weights[0] is 0
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of each text's words and their beginnings, and the text of each."""
    import pyarrow.compute as pc

    words = split_words(pc.utf8_lower(texts.cast(pa.string())), BREAKS)
    ends = np.minimum(words.ends, words.starts + BEGINNING)
    beginnings = mixed(range_hashes(words.data, words.starts, ends) + np.uint64(1))
    of_text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    buckets = np.concatenate([words.hashes, beginnings]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([of_text, of_text])


def _counterfactual(text: str, terms: tuple[tuple[str, ...], ...]) -> str | None:
    """``text`` with each identity term replaced by the next of its line; None without any."""
    following = {term: line[(i + 1) % len(line)] for line in terms for i, term in enumerate(line)}
    if not following:
        return None
    swapped, n = re.subn(rf"(?i)\b({'|'.join(map(re.escape, following))})\b", lambda m: following[m[0].lower()], text)
    return swapped if n else None


def text_key() -> Column:
    """The hash of ``text`` by which training texts are counted and chosen."""
    return F.xxhash64("text", F.lit(11))


def train_toxicity(
    labelled: DataFrame,
    max_texts: int = 10_000,
    max_features: int = 8_192,
    fairness: float = 50.0,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit the classifier on ``labelled`` (text, toxic: 0 or 1).

    About ``max_texts`` different texts at most are used, chosen by their hash, each with the
    weight of all rows that have it; rows without text or label teach nothing, and without
    any usable row every score is 0.5. A table made by a join can bring ``text_key()`` as the
    column text_key from before it, so that counting moves no texts. ``fairness``
    weighs the penalty for score changes between a text and its counterfactual.
    """
    key = F.col("text_key") if "text_key" in labelled.columns else text_key().alias("text_key")
    labelled = labelled.where("text is not null and toxic in (0, 1)").select("text", key, F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_texts / max(1, labelled.select("text_key").distinct().count()))
    chosen = labelled.where(F.pmod("text_key", F.lit(1_000_000)) < int(share * 1_000_000)).groupBy("text", "toxic").agg(F.count("*").alias("copies"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def distinct(texts: pa.Array) -> list[np.ndarray]:
            buckets, of_text = _features(texts)
            pairs = np.unique(of_text * BUCKETS + buckets)
            return np.split((pairs % BUCKETS).astype(np.int32), np.searchsorted(pairs, np.arange(1, len(texts)) * BUCKETS))

        for batch in batches:
            for part in slices(batch, "text"):
                swapped = [_counterfactual(t, terms) for t in part["text"].to_pylist()]
                other = distinct(pa.array([t or "" for t in swapped], pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["toxic"],
                        part["copies"],
                        pa.array(distinct(part["text"]), pa.list_(pa.int32())),
                        pa.array([x if t else None for t, x in zip(swapped, other, strict=True)], pa.list_(pa.int32())),
                    ],
                    ["toxic", "copies", "features", "swapped"],
                )

    rows = chosen.mapInArrow(features, "toxic int, copies bigint, features array<int>, swapped array<int>").toArrow()
    return _fit(rows, max_features, fairness)


def _fit(rows: pa.Table, max_features: int, fairness: float) -> ToxicityModel:
    y, copies = (rows[name].to_numpy().astype(float) for name in ("toxic", "copies"))
    untrained = ToxicityModel(np.zeros(BUCKETS, np.int16), np.zeros(1, np.float32), 0.0)
    if not len(y):
        return untrained

    def flat(name: str) -> tuple[np.ndarray, np.ndarray]:
        column = rows[name].combine_chunks()
        lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        return np.repeat(np.arange(len(y)), lengths), column.flatten().to_numpy()

    doc, feature = flat("features")
    toxic = np.bincount(feature, (copies * y)[doc], BUCKETS)
    clean = np.bincount(feature, (copies * (1 - y))[doc], BUCKETS)
    ratio = np.log((toxic + 0.5) / (copies @ y + 1)) - np.log((clean + 0.5) / (copies @ (1 - y) + 1))
    seen = toxic + clean
    strength = np.where(seen >= 3, np.abs(ratio) * np.sqrt(seen), 0)
    best = np.argsort(-strength, kind="stable")[:max_features]
    best = best[strength[best] > 0]
    place = np.zeros(BUCKETS, np.int16)
    place[best] = np.arange(1, len(best) + 1)
    scale = np.concatenate([[0.0], ratio[best]])

    def kept(doc: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = place[feature].astype(np.int64)
        return doc[at > 0], at[at > 0]

    d, f = kept(doc, feature)
    swapped_doc, g = kept(*flat("swapped"))
    has_other = np.asarray(rows["swapped"].combine_chunks().is_valid())
    total = lambda v, docs, features: np.bincount(docs, (v * scale)[features], len(y))
    v, bias, step_v, step_b = np.full(len(scale), 0.05), 0.0, np.full(len(scale), 1e-3), 1e-3
    weight = copies / copies.sum()
    logistic = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for _ in range(300):
        z = bias + total(v, d, f)
        p = logistic(z)
        error = (p - y) * weight
        q = np.where(has_other, logistic(bias + total(v, swapped_doc, g)), p)
        gap = 2 * fairness * (p - q) * weight
        own = error + gap * p * (1 - p)
        other = -gap * q * (1 - q)
        slope = scale * (np.bincount(f, own[d], len(scale)) + np.bincount(g, other[swapped_doc], len(scale))) + 1e-5 * v
        slope_b = own.sum() + other.sum()
        step_v, step_b = step_v + slope**2, step_b + slope_b**2
        v, bias = v - 0.2 * slope / np.sqrt(step_v), bias - 0.2 * slope_b / np.sqrt(step_b)
    return ToxicityModel(place, (v * scale).astype(np.float32), float(bias))


def toxicity_scores(text: Column, model: ToxicityModel) -> Column:
    """Probability, from 0 to 1, that each text is toxic; from the whole text.

    Each feature counts once, however often it occurs. Null and empty texts get the score
    of a text without any known word.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [np.zeros(0)]
            for part in slices(pa.RecordBatch.from_arrays([batch], ["text"]), "text"):
                buckets, of_text = _features(part["text"])
                at = model.place[buckets].astype(np.int64)
                pairs = np.unique(of_text[at > 0] * len(model.weights) + at[at > 0])
                z = np.bincount(pairs // len(model.weights), model.weights[pairs % len(model.weights)], len(part))
                scores.append(1 / (1 + np.exp(-np.clip(model.bias + z, -30, 30))))
            yield pa.array(np.concatenate(scores))

    return score(text)
