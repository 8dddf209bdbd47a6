"""Request URLs agree with Python's form encoding of the same parameters."""

from urllib.parse import urlencode

from pyspark.sql import functions as F

from almanac.functions.urls import request_url

CASES = [
    ("https://api.example.org/data", {"drilldowns": "Nation", "measures": "Population"}),
    ("https://api.example.org/data", {"cube": "acs yg total population 1", "locale": "en"}),
    ("https://api.example.org/data?x=1", {"q": "a&b=c/d", "empty": ""}),
    ("https://api.example.org/data", {}),
]


def test_request_url_matches_urlencode(spark):
    rows = [(i, base, params) for i, (base, params) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, base string, params map<string,string>")
    got = {r["i"]: r["url"] for r in df.select("i", request_url(F.col("base"), F.col("params")).alias("url")).collect()}
    for i, (base, params) in enumerate(CASES):
        if not params:
            assert got[i] == base
            continue
        joiner = "&" if "?" in base else "?"
        assert got[i] == base + joiner + urlencode(sorted(params.items()))
