"""Request URLs built from parameter maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def query_string(params: Column) -> Column:
    """``key=value`` pairs of a ``map<string,string>`` joined with ``&``, each part
    form-encoded (a space becomes ``+``), in ascending key order so equal maps give
    equal strings. A null value leaves the key with an empty value."""
    entries = F.array_sort(F.map_entries(params))
    pairs = F.transform(
        entries,
        lambda e: F.concat(F.url_encode(e["key"]), F.lit("="), F.coalesce(F.url_encode(e["value"]), F.lit(""))),
    )
    return F.array_join(pairs, "&")


def request_url(base_url: Column, params: Column) -> Column:
    """``base_url`` with the query string of ``params`` appended (``?`` or ``&``
    depending on whether the base already has a query); the base alone when the
    map is empty or null."""
    query = query_string(params)
    joiner = F.when(base_url.contains("?"), F.lit("&")).otherwise(F.lit("?"))
    return F.when(F.coalesce(F.size(params), F.lit(0)) > 0, F.concat(base_url, joiner, query)).otherwise(base_url)
