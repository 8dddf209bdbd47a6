"""The whole pipeline over the smallest tables."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, keep_languages, run


def test_pipeline_encodes_what_the_stages_keep(spark, data_dir):
    found = run(spark, f"{data_dir}/odd").collect()
    assert len(STAGES) == 5 and len(found) > 500
    assert all(r["copies"] >= 1 and r["ids"] for r in found)
    assert len({r["doc_id"] for r in found}) == len(found)


def test_texts_in_unknown_scripts_are_dropped(spark, documents):
    rows = [(i, "everyone went outside with their friends", "en", None) for i in range(20)]
    rows += [(20, "καλημέρα σε όλους", None, None), (21, "12 - 3", None, None)]
    kept = keep_languages(spark, documents(rows), "").collect()
    assert {r["doc_id"] for r in kept} == set(range(20))


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES[:4]])
def test_stages_keep_columns_whatever_their_names(spark, documents, stage):
    words = "everyone went outside with their friends to see the river".split()
    rows = [(i, " ".join(words[i:] + words[:i]), "en", "web") for i in range(8)]
    names = ["kept_id", "mixed_id", "mix_copies", "found", "found_language", "row", "class_id", "kept", "text_key"]
    docs = documents(rows).select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names])
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    assert {r["doc_id"] for r in found.collect()} == set(range(8))
    assert all(r[name] == f"{name} {r['doc_id']}" for r in found.collect() for name in names)
    assert stage(spark, docs.where("doc_id < 0"), "").collect() == []
