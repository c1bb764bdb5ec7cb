"""Downloading URLs on the executors.

``fetch_urls`` spreads a table of URLs over tasks; each task opens one client and fetches its
URLs with a timeout and a bounded number of retries, recording status, content and error per URL.
Spark may run a task again (after an executor loss, or speculatively), so the result of a fetch
should be written once and read from storage afterwards rather than recomputed.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "url string, status int, content binary, error string, attempts int"


@dataclass(frozen=True)
class HttpTransport:
    """GET over HTTP(S) with certificate verification, a per-request timeout and bounded retries.

    Retries (with exponential backoff from ``backoff`` seconds) follow connection errors, timeouts,
    429 and 5xx answers; other answers are final.
    """

    timeout: float = 30.0
    retries: int = 2
    backoff: float = 0.5
    max_bytes: int = 1 << 31

    def get(self, url: str) -> tuple[int | None, bytes | None, str | None, int]:
        import urllib.error
        import urllib.request

        if not url.lower().startswith(("http://", "https://")):
            return None, None, "not an http or https URL", 0
        attempt = 0
        while True:
            attempt += 1
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    body = resp.read(self.max_bytes + 1)
                    if len(body) > self.max_bytes:
                        return resp.status, None, f"body larger than {self.max_bytes} bytes", attempt
                    return resp.status, body, None, attempt
            except urllib.error.HTTPError as err:
                status, error = err.code, f"HTTP {err.code}"
                retry = err.code == 429 or err.code >= 500
            except Exception as err:  # connection errors, timeouts, bad URLs
                status, error = None, f"{type(err).__name__}: {err}"
                retry = True
            if not retry or attempt > self.retries:
                return status, None, error, attempt
            time.sleep(self.backoff * (2 ** (attempt - 1)))


@dataclass(frozen=True)
class DirectoryTransport:
    """Serves URLs from a mirror folder: ``<root>/<host>/<path>``; for offline runs and tests."""

    root: str

    def get(self, url: str) -> tuple[int | None, bytes | None, str | None, int]:
        import os
        from urllib.parse import unquote, urlsplit

        parts = urlsplit(url)
        path = os.path.join(self.root, parts.netloc, unquote(parts.path).lstrip("/"))
        if not os.path.isfile(path):
            return 404, None, "HTTP 404", 1
        with open(path, "rb") as f:
            return 200, f.read(), None, 1


def _fetch_batches(transport, batch_size: int):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        schema = pa.schema([("url", pa.string()), ("status", pa.int32()), ("content", pa.binary()), ("error", pa.string()), ("attempts", pa.int32())])
        for batch in batches:
            urls = batch.column(0).to_pylist()
            for start in range(0, len(urls), batch_size):
                out = {"url": [], "status": [], "content": [], "error": [], "attempts": []}
                for url in urls[start : start + batch_size]:
                    if url is None:
                        status, body, error, attempts = None, None, "no URL", 0
                    else:
                        status, body, error, attempts = transport.get(url)
                    for k, v in zip(out, (url, status, body, error, attempts)):
                        out[k].append(v)
                yield pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def fetch_urls(df: DataFrame, url_col: str = "url", transport=None, partitions: int | None = None, batch_size: int = 16) -> DataFrame:
    """Fetch every distinct URL of ``df[url_col]``: ``url, status, content, error, attempts``.

    URLs are hashed over ``partitions`` tasks (default: the cluster's parallelism) so downloads run
    side by side, in Arrow batches of ``batch_size`` URLs so a batch of large bodies stays small.
    """
    transport = transport or HttpTransport()
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    urls = df.select(F.col(url_col).alias("url")).distinct().repartition(n, "url")
    return urls.mapInArrow(_fetch_batches(transport, batch_size), FETCH_SCHEMA)
