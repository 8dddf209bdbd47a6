"""Mirrored objects: content written under a key below a root, and deleted by key.

Both run on the executors (``mapInArrow``) so file contents never pass through
the driver. Each returns one status row per object; callers store the status
table once and use that, because Spark may run a task more than once. Writes go
to a temporary name and are then renamed, and deleting a missing object
succeeds, so a repeated task changes nothing.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks

ship_with_tasks(__name__)

STATUS_SCHEMA = "object_key string, ok boolean, error string, bytes bigint"


def is_safe_key(key: str | None) -> bool:
    """A key stays inside its root: relative, no '.' or '..' segments, no empty segment."""
    if not key or key.startswith("/") or "\\" in key:
        return False
    parts = key.split("/")
    return all(p not in ("", ".", "..") for p in parts)


def _filesystem(root: str):
    from pyarrow import fs

    if root.startswith("file:") and not root.startswith("file://"):
        root = root[len("file:"):]
    if "://" not in root:
        root = "file://" + posixpath.abspath(root)
    filesystem, base = fs.FileSystem.from_uri(root)
    return filesystem, base.rstrip("/")


def _status(keys, oks, errors, sizes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.string()), pa.array(oks, pa.bool_()), pa.array(errors, pa.string()), pa.array(sizes, pa.int64())],
        names=["object_key", "ok", "error", "bytes"],
    )


def write_batch(root: str, keys: list[str | None], contents: pa.Array) -> pa.RecordBatch:
    """Write each of ``contents`` to ``root/<key>`` straight from the batch's memory, without copies."""
    from pyarrow import fs as pafs

    filesystem, base = _filesystem(root)
    oks, errors, sizes = [], [], []
    for key, value in zip(keys, contents):
        if not is_safe_key(key):
            oks.append(False), errors.append("unsafe object key"), sizes.append(None)
            continue
        if not value.is_valid:
            oks.append(False), errors.append("no content"), sizes.append(None)
            continue
        content = value.as_buffer()
        path = f"{base}/{key}"
        tmp = f"{path}.tmp-{uuid.uuid4().hex}"
        try:
            if isinstance(filesystem, pafs.LocalFileSystem):
                filesystem.create_dir(posixpath.dirname(path), recursive=True)
            with filesystem.open_output_stream(tmp) as out:
                out.write(content)
            filesystem.move(tmp, path)
            oks.append(True), errors.append(None), sizes.append(content.size)
        except Exception as exc:
            oks.append(False), errors.append(f"{type(exc).__name__}: {exc}"), sizes.append(None)
    return _status(keys, oks, errors, sizes)


def write_objects(df: DataFrame, root: str, key_col: str = "object_key", content_col: str = "content") -> DataFrame:
    """Write each row's bytes to ``root/<key>``; returns object_key, ok, error, bytes."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield write_batch(root, batch.column(key_col).to_pylist(), batch.column(content_col))

    return df.select(F.col(key_col), F.col(content_col)).mapInArrow(write, STATUS_SCHEMA)


def delete_objects(df: DataFrame, root: str, key_col: str = "object_key") -> DataFrame:
    """Delete ``root/<key>`` for each row; a missing object counts as deleted."""

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, base = _filesystem(root)
        for batch in batches:
            keys, oks, errors, sizes = [], [], [], []
            for key in batch.column(key_col).to_pylist():
                keys.append(key)
                if not is_safe_key(key):
                    oks.append(False), errors.append("unsafe object key"), sizes.append(None)
                    continue
                path = f"{base}/{key}"
                try:
                    if filesystem.get_file_info(path).type != pafs.FileType.NotFound:
                        filesystem.delete_file(path)
                    oks.append(True), errors.append(None), sizes.append(0)
                except Exception as exc:
                    oks.append(False), errors.append(f"{type(exc).__name__}: {exc}"), sizes.append(None)
            yield _status(keys, oks, errors, sizes)

    return df.select(F.col(key_col)).mapInArrow(delete, STATUS_SCHEMA)


def read_object_text(spark, root: str, key: str) -> str | None:
    """Small helper for checks: the text of one stored object, or None."""
    filesystem, base = _filesystem(root)
    from pyarrow import fs as pafs

    path = f"{base}/{key}"
    if filesystem.get_file_info(path).type == pafs.FileType.NotFound:
        return None
    with filesystem.open_input_stream(path) as f:
        return f.read().decode("utf-8")
