"""Delivering documents to a search service as bulk index requests.

Requests are rows of ``(_index, _id, _source, batch)``; a batch is one bulk
request of at most 10,000 documents (see :func:`docfill.operators.with_batches`).

* :func:`write_bulk_files` writes each batch as newline-delimited action and
  source lines, one folder per batch, for loading by other tools.
* :func:`deliver_all` sends the batches from the executors. Each task sends its
  own batches through a transport, checks every item of every response,
  retries only transient failures (HTTP 429 and 5xx) with backoff, and
  returns what became of each document; :func:`deliver` returns only those
  that did not arrive. Document ids are
  stable, so a task retried after an executor loss re-sends the same
  documents and changes nothing.

The transport is injected: :class:`HttpTransport` talks to a real service
over HTTP(S) with basic authentication; tests pass an in-process fake.
Credentials are taken from the caller and never logged.
"""

from __future__ import annotations

import base64
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfill.functions import json_body, json_object
from docfill.operators.positions import with_batches
from docfill.schemas import BATCH_SIZE

TRANSIENT = frozenset({429, 500, 502, 503, 504})

OUTCOME_SCHEMA = "_id STRING, batch INT, outcome STRING, attempts INT, status INT, error STRING"


def to_documents(df: DataFrame, index: str, id_col: str = "doc_id",
                 fields: Sequence[str] | None = None, sort_fields: bool = True) -> DataFrame:
    """Wrap each record as ``(_index, _id, _source)``: the collection, the
    document id and a JSON body of ``fields`` (all but the id by default),
    alphabetical unless ``sort_fields`` is False; NULL fields are left out."""
    names = list(fields) if fields is not None else [c for c in df.columns if c != id_col]
    body = json_body(names) if sort_fields else json_object(names)
    return df.select(F.lit(index).alias("_index"), F.col(id_col).cast("string").alias("_id"),
                     body.alias("_source"))


def bulk_write(documents: DataFrame, transport_factory: Callable[[], "Transport"],
               batch_size: int = BATCH_SIZE, retries: int = 3, backoff: float = 1.0,
               indices: Sequence[str] | None = None) -> DataFrame:
    """Number ``documents`` (from :func:`to_documents`) into batches of at
    most ``batch_size`` and deliver them; returns the refused documents."""
    return deliver(with_batches(documents, batch_size), transport_factory, retries, backoff, indices)


def action_line(index_col: str = "_index", id_col: str = "_id"):
    """The bulk action line ``{"index":{"_index":...,"_id":...}}``."""
    return F.to_json(F.struct(F.struct(F.col(index_col).alias("_index"),
                                       F.col(id_col).alias("_id")).alias("index")))


def bulk_lines(requests: DataFrame) -> DataFrame:
    """Each request as its two NDJSON lines (action, then source)."""
    return requests.select("batch", F.concat_ws("\n", action_line(), F.col("_source")).alias("value"))


def write_bulk_files(requests: DataFrame, path: str) -> None:
    """Write the requests as NDJSON under ``path/batch=<n>/``; empty batches
    produce nothing."""
    bulk_lines(requests).write.mode("errorifexists").partitionBy("batch").text(path)


class Transport(Protocol):
    def ensure_index(self, index: str) -> None: ...

    def bulk(self, body: str) -> dict: ...


class HttpTransport:
    """Bulk requests over HTTP to one of several ``host:port`` addresses."""

    def __init__(self, hosts: Sequence[str], user: str | None = None,
                 password: str | None = None, scheme: str = "http", timeout: float = 60.0):
        self.hosts = list(hosts)
        self.scheme = scheme
        self.timeout = timeout
        self._auth = None
        if user is not None:
            token = base64.b64encode(f"{user}:{password or ''}".encode()).decode()
            self._auth = f"Basic {token}"
        self._next = 0

    def __repr__(self) -> str:
        return f"HttpTransport(hosts={self.hosts!r}, scheme={self.scheme!r})"

    def _request(self, method: str, path: str, body: bytes | None = None,
                 content_type: str = "application/json") -> tuple[int, bytes]:
        host = self.hosts[self._next % len(self.hosts)]
        self._next += 1
        req = urllib.request.Request(f"{self.scheme}://{host}{path}", data=body, method=method)
        req.add_header("Content-Type", content_type)
        if self._auth:
            req.add_header("Authorization", self._auth)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read()
        except urllib.error.HTTPError as err:
            return err.code, err.read()

    def ensure_index(self, index: str) -> None:
        status, _ = self._request("HEAD", f"/{index}")
        if status == 404:
            status, payload = self._request("PUT", f"/{index}")
            if status >= 300 and b"resource_already_exists" not in payload:
                raise RuntimeError(f"creating index {index} failed with HTTP {status}")
        elif status >= 300:
            raise RuntimeError(f"checking index {index} failed with HTTP {status}")

    def bulk(self, body: str) -> dict:
        try:
            status, payload = self._request("POST", "/_bulk", body.encode("utf-8"), "application/x-ndjson")
        except (urllib.error.URLError, TimeoutError, ConnectionError):
            # network trouble (refused, reset, timed out) is retried like a 503
            return {"errors": True, "status": 503}
        if status in TRANSIENT:
            return {"errors": True, "status": status}
        if status >= 300:
            raise RuntimeError(f"bulk request failed with HTTP {status}")
        return json.loads(payload)


def _is_transient(status: int | None) -> bool:
    return status is not None and (status == 429 or 500 <= status <= 599)


def _send_batch(transport: Transport, rows: pd.DataFrame, retries: int | None, backoff: float) -> pd.DataFrame:
    """Send one batch, and again what had a transient failure; a row per document."""
    if hasattr(transport, "begin"):
        transport.begin(rows)
    lines = [json.dumps({"index": {"_index": index, "_id": i}}, ensure_ascii=False) + "\n" + source + "\n"
             for index, i, source in zip(rows["_index"], rows["_id"], rows["_source"], strict=True)]
    found = [["failed", 0, None, None] for _ in lines]
    pending, attempt = list(range(len(lines))), 0
    while pending:
        response = transport.bulk("".join([lines[i] for i in pending]))
        items = response.get("items")
        if items is None:
            items = [{"index": {"status": int(response.get("status", 503)), "error": "request failed"}}] * len(pending)
        if len(items) != len(pending):
            raise RuntimeError("bulk response does not match the request")
        again = []
        for i, item in zip(pending, items, strict=True):
            if item is None:
                found[i][0] = "failed"
                continue
            answer = next(iter(item.values()))
            status, error = answer.get("status"), answer.get("error")
            if error is not None and not isinstance(error, str):
                error = json.dumps(error, ensure_ascii=False)
            outcome = "refused"
            if _is_transient(status):
                outcome = "failed"
                again.append(i)
            elif status is not None and 200 <= status < 300:
                outcome = "delivered"
            found[i] = [outcome, found[i][1] + 1, status, error]
        if again and attempt == retries:
            break
        if again:
            time.sleep(backoff * 2 ** min(attempt, 10))
        pending, attempt = again, attempt + 1
    outcomes = pd.DataFrame(found, columns=["outcome", "attempts", "status", "error"], dtype=object)
    return outcomes.assign(_id=rows["_id"].to_numpy(), batch=rows["batch"].to_numpy())


def deliver_all(requests: DataFrame, transport_factory: Callable[[], Transport],
                retries: int | None = 3, backoff: float = 1.0,
                indices: Sequence[str] | None = None) -> DataFrame:
    """Send every batch and return what became of each document (lazy; sends
    whenever the result is computed, so write it once and read that).

    ``outcome`` is ``delivered``, ``refused`` for good, or ``failed`` if there was
    no answer or still a transient failure after ``retries`` more attempts (None:
    as many as it takes). ``attempts`` counts the answers; ``status`` and ``error``
    are the last one's. The ``indices`` the requests target (found by a pass over
    them when not given) are created first, once, by the Spark driver; the factory
    runs on the executors. A transport with a method ``begin`` is given the rows
    of each batch, with any further columns, before they are sent.
    """
    if indices is None:
        indices = [r["_index"] for r in requests.select("_index").distinct().collect()]
    setup = transport_factory()
    for index in indices:
        setup.ensure_index(index)

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows of a batch arrive together, so at most one batch is held in
        # memory; a batch split across frames is sent once it is complete.
        transport = transport_factory()
        current, pieces = None, []
        for frame in frames:
            for batch, group in frame.groupby("batch", sort=False):
                if current is not None and batch != current:
                    yield _send_batch(transport, pd.concat(pieces, ignore_index=True), retries, backoff)
                    pieces = []
                current = batch
                pieces.append(group)
        if pieces:
            yield _send_batch(transport, pd.concat(pieces, ignore_index=True), retries, backoff)

    return requests.mapInPandas(send, OUTCOME_SCHEMA)


def deliver(requests: DataFrame, transport_factory: Callable[[], Transport],
            retries: int | None = 3, backoff: float = 1.0,
            indices: Sequence[str] | None = None) -> DataFrame:
    """Send every batch as :func:`deliver_all` does and return only the
    documents that did not arrive."""
    return (deliver_all(requests, transport_factory, retries, backoff, indices)
            .where("outcome != 'delivered'").select("_id", "batch", "status", "error"))
