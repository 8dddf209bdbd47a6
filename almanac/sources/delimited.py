"""Tab-separated data files held as bytes (downloaded or mirrored) read into rows.

Each file's first line names the columns; later non-blank lines are split on tabs,
missing trailing fields are null and extra fields are ignored. Splitting, naming
and typing are Spark expressions over the content column, so files are read in
parallel, one task per partition of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.text import clean_text, parse_decimal_double, parse_int, strip
from almanac.sources.lines import read_lines

DATA_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes"]


def parse_data_files(files: DataFrame, key_col: str = "url", content_col: str = "content") -> DataFrame:
    """Rows of every file: key, line_no (1-based), series_id, year, period, value, footnote_codes."""
    text = F.col(content_col).cast("string")
    lines = files.select(F.col(key_col), F.split(text, r"\r?\n").alias("lines"))
    header = F.transform(F.split(F.col("lines")[0], "\t"), lambda h: strip(h))
    with_header = lines.select(key_col, header.alias("header"), "lines")
    exploded = with_header.select(key_col, "header", F.posexplode("lines").alias("pos", "line")).where(
        (F.col("pos") > 0) & (strip("line") != F.lit(""))
    )
    return _typed_rows(exploded.withColumn("line_no", (F.col("pos") + 1).cast("long")), key_col)


def _typed_rows(lines: DataFrame, key_col: str) -> DataFrame:
    """Named and typed fields of ``lines`` (key, line_no, header as an array, line).

    Fields are cut, cleaned and typed one step after the other, so that no step is repeated
    for each use of its result.
    """
    cut = lines.withColumn("fields", F.split("line", "\t"))
    named = cut.select(key_col, "line_no", *[F.get("fields", F.array_position("header", F.lit(c)).cast("int") - 1).alias(c) for c in DATA_COLUMNS])
    clean = named.select(key_col, "line_no", *[clean_text(c).alias(c) for c in DATA_COLUMNS])
    return clean.withColumns({"year": parse_int("year"), "value": parse_decimal_double("value")})


def stored_data_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the data files stored below ``root`` (names with ``.data.``): object_key and
    the columns of ``parse_data_files``. A large file is read by many tasks."""
    lines = read_lines(spark, root, "*.data.*", lambda line: F.transform(F.split(line, "\t"), lambda h: strip(h)))
    rows = lines.where((F.col("line_no") > 1) & (strip("line") != F.lit("")))
    return _typed_rows(rows.withColumnRenamed("heading", "header"), "object_key")


def is_code_list(text: "F.Column") -> "F.Column":
    """A text whose first line has two or more tab-separated names."""
    header = F.split(F.regexp_extract(text, r"\A([^\n]*)", 1), "\t")
    return F.size(F.filter(header, lambda name: strip(name) != "")) >= 2


def code_list_entries(files: DataFrame) -> DataFrame:
    """One row per line after the header of each code list in ``files`` (url, text).

    Returns url, line_no, list_name (the end of the file's name), code, label and the further
    fields as ``more``. Fields lose white space at both ends, and empty ones become null.
    """
    lines = files.select("url", F.posexplode(F.split("text", r"\r?\n")).alias("at", "line")).where((F.col("at") > 0) & (strip("line") != ""))
    fields = F.transform(F.split("line", "\t"), lambda x: F.nullif(strip(x), F.lit("")))
    return lines.withColumn("fields", fields).select(
        "url",
        (F.col("at") + 1).cast("long").alias("line_no"),
        F.regexp_extract("url", r"([^./]*)$", 1).alias("list_name"),
        F.get("fields", F.lit(0)).alias("code"),
        F.get("fields", F.lit(1)).alias("label"),
        F.slice("fields", F.lit(3), F.greatest(F.size("fields") - 2, F.lit(0))).alias("more"),
    )
