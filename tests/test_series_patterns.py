"""Gaps, seasons and editions over a few rows made up for the tests."""

import datetime as dt

from almanac.operators.releases import file_release_history
from almanac.operators.series_patterns import seasonal_pattern, series_gaps, series_population_correlation
from almanac.sources.tables import SCHEMAS


def lines(spark, *rows):
    values = [(series, str(year), period, value, "", "f", i) for i, (series, year, period, value) in enumerate(rows)]
    return spark.createDataFrame(values, SCHEMAS["observations"])


def test_gaps_run_over_year_ends_and_stay_within_a_cycle(spark):
    rows = lines(
        spark, ("S", 2000, "Q02", "1"), ("S", 2001, "Q02", "1"), ("S", 2001, "Q02", "2"), ("S", 2001, "Q03", "-"), ("S", 2001, "Q04", "1"),
        ("S", 2000, "M11", "1"), ("S", 2001, "M01", "1"), ("S", 2003, "Q05", "1"), ("T", 2000, "A01", "1"), ("T", 2003, "A01", "1"),
    )
    assert sorted(tuple(r) for r in series_gaps(rows).collect()) == [
        ("S", 2000, "M12", 2000, "M12", 1), ("S", 2000, "Q03", 2001, "Q01", 3), ("S", 2001, "Q03", 2001, "Q03", 1), ("T", 2001, "A01", 2002, "A01", 2),
    ]


def test_a_steady_season_is_found_beside_a_trend(spark):
    season = [3.0, -1.0, -4.0, 2.0]
    rows = [("S", 2000 + i // 4, f"Q0{i % 4 + 1}", str(10 * i + season[i % 4])) for i in range(16)]
    found = {r["period"]: (r["quarters"], round(r["effect"], 9)) for r in seasonal_pattern(lines(spark, *rows)).collect()}
    assert found == {f"Q0{i + 1}": (3, s) for i, s in enumerate(season)}
    assert seasonal_pattern(lines(spark, *rows[:7])).count() == 0


def test_correlation_needs_three_years_and_some_change(spark):
    rows = [(s, 2000 + i, "Q01", v) for s, values in {"up": "123", "down": "321", "flat": "111", "short": "12"}.items() for i, v in enumerate(values)]
    population = spark.createDataFrame([(2000, 10), (2001, 20), (2001, 5), (2002, 30), (2003, None)], "year int, population bigint")
    found = {r["series_id"]: (r["years"], r["correlation"]) for r in series_population_correlation(lines(spark, *rows), population).collect()}
    assert found == {"up": (3, 1.0), "down": (3, -1.0), "flat": (3, None)}


def test_editions_survive_failures_and_returning_content_is_marked(spark):
    day = [dt.datetime(2024, 1, i + 1, tzinfo=dt.timezone.utc) for i in range(6)]
    empty = "d41d8cd98f00b204e9800998ecf8427e"
    past = [(0, "u", day[0], 200, empty, 0, None), (1, "u", day[1], 403, None, None, "x"), (2, "u", day[2], 200, empty, 0, None), (3, "u", day[3], 200, "other", 9, None)]
    past = spark.createDataFrame(past, "fetch_id long, url string, fetched_at timestamp, status int, content_md5 string, size_bytes long, error string")
    now = spark.createDataFrame([(4, "u", day[4], 200, b"", None), (5, "u", day[5], 0, None, "x")], SCHEMAS["file_fetches"])
    found = file_release_history(past, now).orderBy("edition").select("edition", "content_md5", "size_bytes", "downloads", "returned").collect()
    assert [tuple(r) for r in found] == [(1, empty, 0, 2, False), (2, "other", 9, 1, False), (3, empty, 0, 1, True)]
