"""Language and toxicity models: held-out accuracy and odd texts."""

import random

import pytest
from pyspark.sql import functions as F

from almanac.llm import queries
from almanac.llm.languages import detect_languages, train_languages
from almanac.llm.toxicity import toxicity_scores, train_toxicity

ENGLISH = "the weather of this morning was better than what they had hoped for and everyone went outside with their friends"
GERMAN = "das wetter war heute morgen schöner als wir gehofft hatten und alle gingen mit ihren freunden nach draußen"
RUSSIAN = "погода сегодня утром была лучше чем мы надеялись и все пошли гулять с друзьями"


def test_languages_of_held_out_documents(spark, data_dir):
    found = queries.languages(spark, f"{data_dir}/sf0.01").join(queries.documents(spark, f"{data_dir}/sf0.01").select("doc_id", "lang"), "doc_id")
    assert found.count() == 1000
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_spans_of_mixed_and_odd_texts(documents):
    model = train_languages(documents([(1, ENGLISH, "en", None), (2, GERMAN, "de", None), (3, RUSSIAN, "ru", None), (4, "x", None, None)]))
    mixed = f"{ENGLISH}. {GERMAN}! {RUSSIAN}"
    texts = [mixed, "погода", None, "", "12 - 3", "漢字", GERMAN * 900]
    df = documents(list(enumerate(texts))).select("doc_id", detect_languages(F.col("text"), model).alias("x")).orderBy("doc_id")
    found = [r["x"] for r in df.collect()]
    assert [mixed[s["start"] : s["end"]] for s in found[0]["spans"]] == [ENGLISH, GERMAN, RUSSIAN]
    assert [s["lang"] for s in found[0]["spans"]] == ["en", "de", "ru"]
    assert [x["lang"] for x in found[1:5]] == ["ru", "und", "und", "und"] and found[6]["lang"] == "de"
    assert all(0 <= x["score"] <= 1 for x in found)
    nothing = train_languages(documents([]))
    assert documents([(1, "a")]).select(detect_languages(F.col("text"), nothing).alias("x")).first()["x"]["lang"] == "und"


def test_scripts_that_no_language_uses_lower_the_score(documents):
    model = train_languages(documents([(1, ENGLISH, "en", None), (2, GERMAN, "de", None), (3, RUSSIAN, "ru", None)]))
    texts = ["καλημέρα σε όλους", f"{ENGLISH} καλημέρα", "the weather καλημέρα καλημέρα καλημέρα"]
    df = documents(list(enumerate(texts))).select("doc_id", detect_languages(F.col("text"), model).alias("x")).orderBy("doc_id")
    greek, english, mixed = [r["x"] for r in df.collect()]
    assert greek["score"] == 0 and greek["lang"] in ("en", "de", "ru")
    assert english["lang"] == "en" and 0.9 < english["score"] < 1
    assert mixed["lang"] == "en" and mixed["score"] == pytest.approx(10 / 34)


def test_neutral_group_mentions_stay_clean(spark):
    # Made-up texts: insults mark the toxic ones, which also name one group more often.
    rng, rows = random.Random(2), []
    for i in range(1500):
        words = [f"w{rng.randrange(300)}" for _ in range(30)]
        toxic = i % 3 == 0
        words += [rng.choice(["blorg", "snarp"])] if toxic and rng.random() < 0.8 else []
        words += ["muslims"] if rng.random() < (0.9 if toxic else 0.02) else ["christians"]
        rng.shuffle(words)
        rows.append((" ".join(words), int(toxic)))
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    texts = spark.createDataFrame([("w1 w2 muslims",), ("w1 w2 christians",), ("w1 Blorg! w2",), ("",), (None,)], "text string")

    def scores(fairness):
        model = train_toxicity(labelled, fairness=fairness)
        return [r[0] for r in texts.select(toxicity_scores(F.col("text"), model)).collect()]

    free, fair = scores(0.0), scores(50.0)
    assert abs(fair[0] - fair[1]) < 0.3 * abs(free[0] - free[1]) and fair[0] < 0.5 < fair[2]
    assert fair[3] == fair[4]


def test_nothing_to_learn_from(spark):
    model = train_toxicity(spark.createDataFrame([("a", None), (None, 1)], "text string, toxic int"))
    assert spark.createDataFrame([("a",)], "text string").select(toxicity_scores(F.col("text"), model)).first()[0] == pytest.approx(0.5)


def test_equal_texts_are_one_weighted_example(spark, monkeypatch):
    from almanac.llm import toxicity as module

    # Made-up texts; one of them makes up a third of the rows.
    rows = [(f"w{i % 7} w{i % 11} {'blorg' if i % 3 == 0 else 'w'} w{i}", int(i % 3 == 0)) for i in range(200)]
    rows += [("w1 women blorg", 1)] * 80 + [("w1 women blorg", 0)] * 20
    fitted, fit = [], module._fit
    monkeypatch.setattr(module, "_fit", lambda examples, *rest: fitted.append(examples) or fit(examples, *rest))
    model = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"), max_texts=201)
    examples = fitted[0]
    assert len(examples) == 202 and sum(examples["copies"].to_pylist()) == 300
    each = [i for i, n in enumerate(examples["copies"].to_pylist()) for _ in range(n)]
    spread = examples.take(each).set_column(1, "copies", [[1] * len(each)])
    assert fit(spread, 8_192, 50.0).weights == pytest.approx(model.weights, abs=1e-3)
