"""Run the DuckDB reference SQL over the same parquet tables, and compare frames."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return str(Path(data_root()) / scale)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict(recursive=True).items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalized(rows, cols=None) -> list:
    out = []
    for r in rows:
        if hasattr(r, "asDict"):
            d = r.asDict(recursive=True)
            vals = tuple(_norm(d[c]) for c in (cols or list(d)))
        else:
            vals = tuple(_norm(x) for x in r)
        out.append(vals)
    return sorted(out, key=repr)


def _same(a, b) -> bool:
    """Equal, or doubles that rounding to six places left one step apart."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_same, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=1.5e-6)
    return a == b


def assert_same(spark_df, folder: str, sql: str):
    cols, drows = duck_rows(folder, sql)
    assert [c for c in spark_df.columns] == cols, (spark_df.columns, cols)
    srows = normalized(spark_df.collect(), cols)
    drows = normalized(drows)
    assert len(srows) == len(drows), (len(srows), len(drows))
    diff = [(a, b) for a, b in zip(srows, drows) if a != b and not _same(a, b)][:5]
    assert not diff, f"rows differ, first: {diff}"
