"""Field cleaning agrees with Python's string handling on awkward input."""

from almanac.functions.text import UNICODE_WHITESPACE, clean_text, strip

# Padding of every kind, mixed and alone, around values with inner white space.
SAMPLES = [
    None,
    "",
    " ",
    "   ",
    "PRS30006032      ",
    " PRS30006032",
    "\tx\t",
    "   x 　 ",
    "  ",
    "x\u0085",
    "\u001cy\u001f",
    "a b",
    " a b ",
    " ",
    "é ",
    "  2019",
    "Q01 ",
] + [f"{ch}v{ch}" for ch in UNICODE_WHITESPACE] + [f" {ch} v {ch} " for ch in UNICODE_WHITESPACE]


def test_strip_matches_python(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(SAMPLES)], "i int, s string")
    got = {r["i"]: (r["stripped"], r["cleaned"]) for r in df.select("i", strip("s").alias("stripped"), clean_text("s").alias("cleaned")).collect()}
    for i, s in enumerate(SAMPLES):
        expected = None if s is None else s.strip()
        assert got[i][0] == expected, repr(s)
        assert got[i][1] == (expected or None), repr(s)


def test_whitespace_set_is_python_whitespace():
    python_ws = {chr(c) for c in range(0x110000) if chr(c).isspace()}
    assert set(UNICODE_WHITESPACE) == python_ws
