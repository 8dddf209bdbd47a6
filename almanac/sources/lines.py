"""Numbered lines of stored text files that are read by many tasks each.

Spark cuts a large file into splits and reads them apart, so no task knows how many lines
come before its own. Lines are therefore counted per split first; the sums of the counts
before a split give the number of its first line.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks

ship_with_tasks(__name__)

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:/*"


def stored_key(root: str, path: Column) -> Column:
    """The key below ``root`` of a file path as Spark reports it, with escapes undone."""
    base = re.sub(_SCHEME, "", root.rstrip("/")).lstrip("/")
    plain = F.url_decode(F.replace(F.regexp_replace(path, _SCHEME, ""), F.lit("+"), F.lit("%2B")))
    return F.substring(F.regexp_replace(plain, "^/+", ""), len(base) + 2, 1 << 30)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's position within its split; the lines of a split follow each other."""
    last, count = None, 0
    for batch in batches:
        if not len(batch):
            continue
        split = batch["split"].to_numpy()
        opens = np.flatnonzero(np.append(True, split[1:] != split[:-1]))
        lengths = np.diff(np.append(opens, len(split)))
        before = np.zeros(len(opens), np.int64)
        before[0] = count if split[0] == last else 0
        at = np.arange(len(split)) - np.repeat(opens - before, lengths)
        last, count = split[-1], at[-1] + 1
        yield pa.RecordBatch.from_arrays([batch["split"], pa.array(at), batch["line"]], ["split", "at", "line"])


def read_lines(spark: SparkSession, root: str, glob: str = "*", heading: Callable[[Column], Column] = lambda line: line) -> DataFrame:
    """Every line of the files below ``root`` whose name matches ``glob``: object_key (the
    path below ``root``), line_no (from 1), line (without its LF or CRLF) and heading, what
    the function of that name makes of the file's first line, once per file.

    Only one row per split is shuffled, never the lines. Files without a byte have no lines,
    and names that start with a dot or an underscore are skipped, as in all scans of Spark.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(root, lineSep="\n")
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))
        .withColumn("split", F.xxhash64("path", "start"))
    )
    bare = F.regexp_replace("line", r"\r\z", "")

    def numbered(part: DataFrame) -> DataFrame:
        return part.select("split", "line").mapInArrow(_number, "split bigint, at bigint, line string")

    firsts = numbered(lines.where("start = 0")).where("at = 0").select("split", heading(bare).alias("heading"))
    counts = lines.groupBy("path", "start", "split").agg(F.count("*").alias("lines"))
    by_start = Window.partitionBy("path").orderBy("start")
    splits = counts.join(firsts, "split", "left").select(
        "split",
        stored_key(root, F.col("path")).alias("object_key"),
        (F.sum("lines").over(by_start) - F.col("lines")).alias("before"),
        F.first("heading").over(by_start).alias("heading"),
    )
    return numbered(lines).join(splits, "split").select("object_key", (F.col("before") + F.col("at") + 1).alias("line_no"), bare.alias("line"), "heading")
