"""Snapshot envelope documents.

An envelope wraps an API response unchanged:
``{"metadata": {"source", "fetched_at", "record_count"}, "data": <payload>}``.
The payload's own text is put into the envelope, so numbers keep their spelling
(``1.50``, ``1e3``, decimals of any length) and members their order.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from almanac._shipping import ship_with_tasks

ship_with_tasks(__name__)

# Documents wrapped at once, so that a batch of large ones is never held several times over.
WRAPPED_AT_ONCE = 50

SPACE = re.compile(r"[ \t\r\n]*")


def envelope(payload_text: str, source: str | None, fetched_at: str, record_count: int) -> str:
    metadata = {"source": source, "fetched_at": fetched_at, "record_count": int(record_count)}
    return f'{{"metadata": {json.dumps(metadata)},\n"data": {payload_text}}}'


def members(text: str) -> dict[str, str]:
    """The text of each member's value in a JSON object; no members for any other value."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    skip = lambda at: SPACE.match(text, at).end()
    found, at = {}, skip(0)
    if text[at : at + 1] != "{":
        return found
    at = skip(at + 1)
    while text[at] != "}":
        name, at = decoder.raw_decode(text, at)
        start = skip(skip(at) + 1)
        _, at = decoder.raw_decode(text, start)
        found[name] = text[start:at]
        at = skip(at)
        if text[at] == ",":
            at = skip(at + 1)
    return found


def payload_of(body: str) -> str:
    """The API response held by a stored body: ``data`` of an envelope, else the body."""
    found = members(body)
    return found.get("data", "null") if "metadata" in found else body


@F.pandas_udf(StringType())
def envelope_text(payload: pd.Series, source: pd.Series, fetched_at: pd.Series, record_count: pd.Series) -> pd.Series:
    return pd.Series([envelope(p, s, f, c) for p, s, f, c in zip(payload, source, fetched_at, record_count)])


@F.pandas_udf(StringType())
def payload_text(body: pd.Series) -> pd.Series:
    return pd.Series([payload_of(b) for b in body])


def wrap_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Envelopes (object_key, content) of responses: object_key, body, source, fetched_at as
    text and record_count. For use with ``mapInArrow``."""
    for batch in batches:
        for row in range(0, len(batch), WRAPPED_AT_ONCE):
            part = batch.slice(row, WRAPPED_AT_ONCE)
            texts = [envelope(payload_of(r["body"]), r["source"], r["fetched_at"], r["record_count"]).encode() for r in part.to_pylist()]
            yield pa.RecordBatch.from_arrays([part["object_key"], pa.array(texts, pa.binary())], ["object_key", "content"])
