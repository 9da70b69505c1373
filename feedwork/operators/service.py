"""Enrichment from an external HTTP service.

Requests run on the executors with ``mapInPandas``: each task keeps one bounded
thread pool and sends its rows' requests concurrently, so the job's request
rate grows with the number of tasks, not with the driver. ``fetch`` is the
function that performs one request; it is injectable so jobs can be tested
without a network.

Outcome per request: any HTTP status yields its body (errors included); a
connection failure drops the row; a timeout fails the task (and so the job
after Spark's retries).
"""

from __future__ import annotations

import socket
import urllib.error
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Fetch = Callable[[str, float], tuple[int, str]]


class ServiceTimeout(RuntimeError):
    """A request took longer than the timeout."""


def http_fetch(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``: ``(status, body)`` for any HTTP status; ConnectionError when unreachable."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (TimeoutError, socket.timeout) as err:
        raise ServiceTimeout(f"{url}: no answer in {timeout}s") from err
    except urllib.error.URLError as err:
        if isinstance(err.reason, (TimeoutError, socket.timeout)):
            raise ServiceTimeout(f"{url}: no answer in {timeout}s") from err
        raise ConnectionError(str(err.reason)) from err


def enrich_from_service(df: DataFrame, key: str, url: str, timeout: float = 5.0, ordered: bool = False,
                        fetch: Fetch | None = None, concurrency: int = 16) -> DataFrame:
    """Add ``status`` and ``body`` from a GET of ``url.format(key=<row key>)`` for every row.

    ``ordered=True`` keeps the input order within each partition; otherwise rows
    are emitted as their answers arrive.
    """
    call = fetch or http_fetch
    out_schema = T.StructType(list(df.schema.fields) + [T.StructField("status", T.IntegerType()),
                                                        T.StructField("body", T.StringType())])

    def one(k):
        try:
            return call(url.format(key=k), timeout)
        except ConnectionError:
            return None

    def run(batches):
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                futures = [pool.submit(one, k) for k in pdf[key].tolist()]
                if ordered:
                    results = [f.result() for f in futures]
                    idx = list(range(len(futures)))
                else:
                    from concurrent.futures import as_completed
                    pos = {f: i for i, f in enumerate(futures)}
                    done = [(pos[f], f.result()) for f in as_completed(futures)]
                    idx = [i for i, _ in done]
                    results = [r for _, r in done]
                keep = [(i, r) for i, r in zip(idx, results) if r is not None]
                if not keep:
                    continue
                rows = pdf.iloc[[i for i, _ in keep]].reset_index(drop=True)
                rows["status"] = pd.array([r[0] for _, r in keep], dtype="Int32")
                rows["body"] = [r[1] for _, r in keep]
                yield rows

    return df.mapInPandas(run, out_schema)
