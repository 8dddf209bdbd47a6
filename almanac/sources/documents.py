"""Stored JSON documents read back whole, one row per file."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:/*"


def read_documents(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Every file under ``root`` (searched recursively) whose name matches ``glob``,
    as ``object_key`` (its path below ``root``) and ``body`` (the whole text).

    Each file is read as one value (``wholetext``), so a document is never split;
    files are spread over tasks like any other scan.
    """
    base = re.sub(_SCHEME, "", root.rstrip("/")).lstrip("/")
    path = F.regexp_replace(F.regexp_replace(F.col("_metadata.file_path"), _SCHEME, ""), "^/+", "")
    key = F.when(path.startswith(base + "/"), F.substring(path, len(base) + 2, 1 << 30))
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(root, wholetext=True)
        .select(key.alias("object_key"), F.col("value").alias("body"))
    )
