"""JSON texts are read strictly and stored as written; large values don't stop a report."""

import json

import pytest
from pyspark.sql import functions as F

from almanac.functions import json as J
from almanac.functions.text import from_thousandths, thousandths
from almanac.operators.reports import pick_best_year, sum_rows
from almanac.sinks.documents import envelope, payload_of


def test_only_whole_json_texts_are_valid(spark):
    # Made up for the test: broken and odd documents.
    valid = ['{"a":1}', ' [1, 2] \n', "null", '"x"', "7", '{"a":1,"a":2}', "[]"]
    broken = ['{"a":1} x', "{}{}", "{},{}", "1],[2", "", "]", "{", None]
    rows = spark.createDataFrame([(t,) for t in valid + broken], "body string")
    found = {r.body: r.ok for r in rows.select("body", J.parse("body").isNotNull().alias("ok")).collect()}
    assert found == {**dict.fromkeys(valid, True), **dict.fromkeys(broken, False)}


def test_last_repeated_member_counts(spark):
    rows = spark.createDataFrame([('{"a":1,"a":2}',)], "body string")
    assert rows.select(J.get(J.parse("body"), "$.a", "int")).first()[0] == 2


@pytest.mark.parametrize("payload", ['{"data": [1.50, 1e3, 0.12345678901234567890123], "b": "\\u00e9"}', "[]", "null"])
def test_envelope_keeps_the_payload_text(payload):
    text = envelope(payload, "api", "2024-01-01T00:00:00Z", 3)
    assert json.loads(text) == {
        "metadata": {"source": "api", "fetched_at": "2024-01-01T00:00:00Z", "record_count": 3},
        "data": json.loads(payload),
    }
    assert payload_of(text) == payload
    assert payload_of(payload) == payload


def test_large_values_add_up(spark):
    rows = spark.createDataFrame([(12345678901234567890.0,), (12345678901234567890.0,), (None,)], "value double")
    assert rows.select(from_thousandths(F.sum(thousandths("value")))).first()[0] == 2 * 12345678901234567890.0


def test_values_too_long_for_exact_sums_still_count(spark):
    rows = spark.createDataFrame(
        [("a", 2001, 1e30), ("a", 2001, 1.5), ("a", 2002, 3e30), ("a", 2003, 0.1), ("a", 2003, 0.2), ("a", 2004, None), ("b", 2001, -1e30), ("b", 2002, None)],
        "series_id string, year int, value double",
    )
    sums = sum_rows(rows)
    assert {(r.series_id, r.year): r.total for r in sums.collect()} == {
        **{("a", 2001): 1e30, ("a", 2002): 3e30, ("a", 2003): 0.3, ("a", 2004): None},
        **{("b", 2001): -1e30, ("b", 2002): None},
    }
    assert {tuple(r) for r in pick_best_year(sums).collect()} == {("a", 2002, 3e30), ("b", 2001, -1e30)}
    assert {tuple(r) for r in pick_best_year(sums, empty_as_zero=True).collect()} == {("a", 2002, 3e30), ("b", 2002, 0.0)}
