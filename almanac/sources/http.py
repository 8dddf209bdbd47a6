"""Downloading a table of URLs on the executors.

Each task fetches its share of the URLs with ``mapInPandas`` and returns one row
per URL: when it was fetched, the HTTP status (0 when no response came back), the
bytes on success and the error otherwise. Requests carry identifying headers, a
timeout, an optional size limit and a few retries with back-off for transient failures.

Only ``http`` and ``https`` URLs are fetched, so a link taken from a remote page
can never make an executor read a local path. Fetching is a side effect that a
retried task repeats; callers store the result table once and work from that.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks

ship_with_tasks(__name__)

FETCH_SCHEMA = "url string, fetched_at timestamp, status int, content binary, error string"

# Statuses worth another attempt: throttling and server-side failures.
RETRY_STATUSES = (429, 500, 502, 503, 504)


@dataclass(frozen=True)
class FetchSettings:
    """How each URL is requested.

    ``user_agent`` and ``contact`` identify the client to the server (sent as the
    ``User-Agent`` and ``From`` headers); ``referer`` is sent when given.
    ``concurrency`` requests run at once within each task, since fetching waits
    on the network rather than the CPU. Files of any size are fetched unless
    ``max_bytes`` sets a limit.
    """

    user_agent: str = "almanac-mirror/0.1"
    contact: str | None = None
    referer: str | None = None
    timeout_s: float = 30.0
    max_bytes: int | None = None
    retries: int = 2
    backoff_s: float = 0.5
    concurrency: int = 8

    def headers(self) -> dict[str, str]:
        headers = {"User-Agent": self.user_agent}
        if self.contact:
            headers["From"] = self.contact
        if self.referer:
            headers["Referer"] = self.referer
        return headers


# An opener takes (url, headers, timeout_s, max_bytes) and returns (status, content, error).
Opener = Callable[[str, dict, float, "int | None"], tuple[int, bytes | None, str | None]]


def urllib_opener(url: str, headers: dict, timeout_s: float, max_bytes: int | None) -> tuple[int, bytes | None, str | None]:
    """GET ``url``; statuses 400-599 are failures without content."""
    request = urllib.request.Request(url, headers=headers, method="GET")
    try:
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            body = response.read() if max_bytes is None else response.read(max_bytes + 1)
            if max_bytes is not None and len(body) > max_bytes:
                return response.status, None, f"larger than {max_bytes} bytes"
            return response.status, body, None
    except urllib.error.HTTPError as exc:
        return exc.code, None, f"HTTP {exc.code}: {exc.reason}"
    except Exception as exc:
        return 0, None, f"{type(exc).__name__}: {exc}"


Outcome = tuple[dt.datetime, int, "bytes | None", "str | None"]


def fetch_all(urls: list[str], settings: FetchSettings, opener: Opener, run: Callable = map) -> list[Outcome]:
    """Fetch with retries; returns (fetched_at, status, content, error) of each url's last attempt.

    ``run`` maps a function over urls, maybe several at once. Urls that failed for now wait
    together and are then tried again, so the waits don't add up however many fail.
    """
    headers = settings.headers()

    def attempt(url: str) -> Outcome:
        return dt.datetime.now(dt.timezone.utc), *opener(url, headers, settings.timeout_s, settings.max_bytes)

    refused = (dt.datetime.now(dt.timezone.utc), 0, None, "refused: not an http(s) url")
    found = [refused] * len(urls)
    due = [i for i, url in enumerate(urls) if url.lower().startswith(("http://", "https://"))]
    for retry in range(settings.retries + 1):
        if retry:
            time.sleep(settings.backoff_s * 2 ** (retry - 1))
        for i, outcome in zip(due, run(attempt, [urls[i] for i in due])):
            found[i] = outcome
        due = [i for i in due if found[i][2] is None and (found[i][1] == 0 or found[i][1] in RETRY_STATUSES)]
        if not due:
            break
    return found


def fetch_one(url: str, settings: FetchSettings, opener: Opener) -> Outcome:
    """``fetch_all`` for a single url."""
    return fetch_all([url], settings, opener)[0]


def _fetcher(settings: FetchSettings, opener: Opener):
    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=settings.concurrency) as pool:
            for batch in batches:
                rows = fetch_all(batch["url"].tolist(), settings, opener, pool.map)
                yield pd.DataFrame(
                    {
                        "url": batch["url"].to_numpy(),
                        "fetched_at": pd.to_datetime([r[0] for r in rows], utc=True),
                        "status": pd.array([r[1] for r in rows], dtype="int32"),
                        "content": [r[2] for r in rows],
                        "error": [r[3] for r in rows],
                    }
                )

    return fetch_batches


def download(urls: DataFrame, settings: FetchSettings | None = None, opener: Opener | None = None, tasks: int | None = None) -> DataFrame:
    """One fetch row per distinct URL of ``urls`` (column ``url``).

    URLs are hash-partitioned into ``tasks`` tasks (default: the session's shuffle
    partitions) so the downloads spread evenly over the executors. The count is
    fixed before the de-duplication, so adaptive execution cannot merge the
    (small) URL table into one task and serialise the network waits.
    """
    settings = settings or FetchSettings()
    opener = opener or urllib_opener
    spark = urls.sparkSession
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = urls.select("url").where(F.col("url").isNotNull()).repartition(n, "url").dropDuplicates(["url"])
    return distinct.mapInPandas(_fetcher(settings, opener), FETCH_SCHEMA)


def with_fetch_ids(fetches: DataFrame) -> DataFrame:
    """Add ``fetch_id``: a stable hash of url and fetch time, in the stored fetch-table layout."""
    return fetches.select(
        F.xxhash64("url", "fetched_at").alias("fetch_id"), "url", "fetched_at", "status", "content", "error"
    )
