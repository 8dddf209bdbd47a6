"""Small hand-made inputs with known results: best year, joined report, statistics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from almanac.operators import population as P
from almanac.operators import reports as R
from almanac.operators.series import line_rejects, series_rows

OBS_SCHEMA = "series_id string, year string, period string, value string, footnote_codes string, file_name string, line_no bigint"


def obs(spark, rows):
    return spark.createDataFrame([r + (f"f{i % 3}", i) if len(r) == 5 else r for i, r in enumerate(rows)], OBS_SCHEMA)


def test_best_year_worked_example(spark):
    rows = [
        ("PRS30006011", "1995", "Q01", "1", ""), ("PRS30006011", "1995", "Q02", "2", ""),
        ("PRS30006011", "1996", "Q01", "3", ""), ("PRS30006011", "1996", "Q02", "4", ""),
        ("PRS30006012", "2000", "Q01", "0", ""), ("PRS30006012", "2000", "Q02", "8", ""),
        ("PRS30006012", "2001", "Q01", "2", ""), ("PRS30006012", "2001", "Q02", "3", ""),
    ]
    got = sorted(tuple(r) for r in R.best_year_per_series(obs(spark, rows)).collect())
    assert got == [("PRS30006011", 1996, 7.0), ("PRS30006012", 2000, 8.0)]


def dirty_rows():
    pad = "  "
    return [
        ("TIE" + pad, "2001", "Q01", "  5.0", None),
        ("TIE" + pad, "2000", "Q01", "  2.0", None),
        ("TIE" + pad, "2000", "Q02 ", "  3.0", "R"),
        ("NEG" + pad, "2000", "Q01", " -1.5", None),
        ("NEG" + pad, "2001", "Q01", "    -", None),
        ("PFX" + pad, "2000", "Q01", "  4.0", None),
        ("PFX" + pad, "2000", "M01", " 99.0", None),
        ("PFX" + pad, "2001", "Q01", "  3.0", None),
        ("PFX" + pad, "2001", "Q05", "  3.0", None),
        ("NUL" + pad, "2000", "Q01", "", None),
        ("MON" + pad, "2000", "M01", "  1.0", None),
    ]


@pytest.mark.parametrize(
    "kwargs,expected",
    [
        ({}, {"NEG": (2000, -1.5), "NUL": (2000, None), "PFX": (2001, 6.0), "TIE": (2000, 5.0)}),
        ({"empty_as_zero": True}, {"NEG": (2001, 0.0), "NUL": (2000, 0.0), "PFX": (2001, 6.0), "TIE": (2000, 5.0)}),
        ({"periods": R.QUARTERS}, {"NEG": (2000, -1.5), "NUL": (2000, None), "PFX": (2000, 4.0), "TIE": (2000, 5.0)}),
    ],
)
def test_best_year_decisions(spark, kwargs, expected):
    got = {r.series_id: (r.year, r.value) for r in R.best_year_per_series(obs(spark, dirty_rows()), **kwargs).collect()}
    assert got == expected


def test_exact_decimal_ties_go_to_earliest_year(spark):
    # 0.1 + 0.2 is not 0.3 in floating point; as decimals the two years tie.
    rows = [("S", "2001", "Q01", "0.1", ""), ("S", "2001", "Q02", "0.2", ""), ("S", "2000", "Q01", "0.3", "")]
    got = R.best_year_per_series(obs(spark, rows)).collect()
    assert [(r.year, r.value) for r in got] == [(2000, 0.3)]
    tied = R.tied_best_years(obs(spark, rows)).collect()
    assert [(r.series_id, r.years) for r in tied] == [("S", [2000, 2001])]


def test_repeated_lines_and_row_order_do_not_change_result(spark):
    rows = [r + ("f", i) for i, r in enumerate(dirty_rows())]
    once = obs(spark, rows)
    twice = obs(spark, rows + rows[::-1]).repartition(5)
    a = sorted(tuple(r) for r in R.best_year_per_series(once).collect())
    b = sorted(tuple(r) for r in R.best_year_per_series(twice).collect())
    assert a == b


def test_series_table_cleaning(spark):
    rows = [
        (" A1 ", " 2014", "Q01", "  1.250", "", "f", 1),
        ("series_id", "year", "period", "value", "footnote_codes", "f", 2),
        ("A1", "", "Q01", "1.0", "", "f", 3),
        ("A1", "2015", "q01", "NaN", None, "f", 4),
        ("A1", "+2016", "Q02", "-", "R", "f", 5),
        ("A1", "2017", "Q03", None, None, "f", 6),
        ("A1", "2017", "Q03", None, None, "f", 6),
    ]
    df = spark.createDataFrame(rows, OBS_SCHEMA)
    got = sorted(tuple(r) for r in series_rows(df).collect())
    assert got == [
        ("A1", 2014, "Q01", 1.25, None, "f", 1),
        ("A1", 2015, "q01", None, None, "f", 4),
        ("A1", 2016, "Q02", None, "R", "f", 5),
        ("A1", 2017, "Q03", None, None, "f", 6),
    ]
    reasons = {r.line_no: r.reason for r in line_rejects(df).collect()}
    assert reasons == {2: "header", 3: "bad_year", 4: "bad_period", 5: "bad_value", 6: "short_line"}


def snapshot_rows(spark, bodies, dataset="population_data"):
    base = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    rows = [
        (i + 1, dataset, f"api-data/{dataset}_{i}.json", base + dt.timedelta(days=i), base + dt.timedelta(days=i), b)
        for i, b in enumerate(bodies)
    ]
    schema = "snapshot_id bigint, dataset string, object_key string, fetched_at timestamp, arrived_at timestamp, body string"
    return spark.createDataFrame(rows, schema)


ENVELOPE = """{
  "metadata": {"source": "https://api.example/data", "fetched_at": "2024-01-02T03:04:05", "record_count": 8},
  "data": {"data": [
    {"Year": 2012, "Population": 1},
    {"Year": 2013, "Population": 100},
    {"Year": "2014", "Population": 110.0},
    {"Year": 2015, "Population": "n/a"},
    {"Year": 2016, "Population": "130"},
    {"Year": 2017, "Population": 140},
    {"Year": 2018, "Population": 170},
    {"Year": 2019, "Population": 999}
  ]}
}"""


@pytest.mark.parametrize("shape", ["envelope", "payload", "array"])
def test_range_statistics_from_each_document_shape(spark, shape):
    import json

    doc = json.loads(ENVELOPE)
    body = {"envelope": ENVELOPE, "payload": json.dumps(doc["data"]), "array": json.dumps(doc["data"]["data"])}[shape]
    stats = R.range_stats(P.latest_national_records(snapshot_rows(spark, [body]))).first()
    assert stats.mean_population == pytest.approx(130.0)
    assert stats.std_population == pytest.approx(27.386128, rel=1e-7)
    assert stats.years_analyzed == [2013, 2014, 2015, 2016, 2017, 2018]
    assert stats.n_records == 6


def test_latest_readable_snapshot_skips_unreadable_newer_ones(spark):
    snaps = snapshot_rows(spark, [ENVELOPE, '{"data": {"data": []}}', "{ truncated"])
    assert [r.snapshot_id for r in P.latest_readable(snaps).collect()] == [1]
    rejects = {r.snapshot_id: r.reason for r in P.snapshot_document_rejects(snaps).collect()}
    assert rejects == {2: "empty_records", 3: "not_json"}


def test_single_year_range_has_null_deviation(spark):
    stats = R.range_stats(P.latest_national_records(snapshot_rows(spark, [ENVELOPE])), 2013, 2013).first()
    assert stats.mean_population == 100.0 and stats.std_population is None


def test_joined_report_fans_out_and_keeps_unmatched(spark):
    series = spark.createDataFrame(
        [("PRS30006032", 2018, "Q01", 1.9), ("PRS30006032", 2019, "Q01", 0.5), ("PRS30006032", 2018, "Q02", 2.0), ("PRS30006011", 2018, "Q01", 3.0)],
        "series_id string, year int, period string, value double",
    )
    pop = spark.createDataFrame([(2018, 327167439)], "year int, population bigint")
    got = sorted(tuple(r) for r in R.series_population(series, pop).collect())
    assert got == [("PRS30006032", 2018, "Q01", 1.9, 327167439), ("PRS30006032", 2019, "Q01", 0.5, None)]
    pop2 = pop.unionByName(spark.createDataFrame([(2018, 1)], "year int, population bigint"))
    joined = R.series_population(series, pop2)
    assert joined.count() == 3 and joined.where(F.col("Population").isNotNull()).count() == 2


def test_formatted_statistics_round_half_to_even(spark):
    stats = spark.createDataFrame([(2.5, 1234567.5), (None, None)][:1], "mean_population double, std_population double")
    row = R.formatted_stats(stats).first()
    assert (row.mean_text, row.std_text) == ("2", "1,234,568")


def test_yearly_change_skips_missing_years_and_keeps_null_totals(spark):
    rows = [
        ("GAP", "2001", "Q01", "1.5", "f", 1), ("GAP", "2001", "Q02", "1.0", "f", 2),
        ("GAP", "2003", "Q01", "4.0", "f", 3),
        ("GAP", "2004", "Q01", "-", "f", 4),
        ("GAP", "2005", "Q01", "0.1", "f", 5), ("GAP", "2005", "Q02", "0.2", "f", 6),
        ("GAP", "2005", "Q02", "0.2", "f", 6),  # the same line delivered twice
        ("ONE ", "2010", "Q03", " 7.25", "f", 7),
    ]
    df = spark.createDataFrame([(s, y, p, v, None, f, n) for s, y, p, v, f, n in rows], OBS_SCHEMA)
    got = {(r["series_id"], r["year"]): r for r in R.series_yearly_change(df).collect()}
    assert (got[("GAP", 2001)]["previous_year"], got[("GAP", 2001)]["change"]) == (None, None)
    assert (got[("GAP", 2003)]["previous_year"], got[("GAP", 2003)]["change"]) == (2001, 1.5)
    assert (got[("GAP", 2004)]["total"], got[("GAP", 2004)]["change"]) == (None, None)
    assert (got[("GAP", 2005)]["previous_total"], got[("GAP", 2005)]["change"]) == (None, None)
    assert got[("GAP", 2005)]["total"] == 0.3
    assert (got[("ONE", 2010)]["total"], got[("ONE", 2010)]["previous_year"]) == (7.25, None)
