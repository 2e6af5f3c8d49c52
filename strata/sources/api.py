"""Fetching pages from the flights REST endpoint on the executors.

Two ways in, both answered by a *transport*, a small picklable object with
``get(request: dict) -> (http_status, body)``:

* :func:`fetch` answers each row of a request table (request_id, ingest_date,
  page_offset, page_limit);
* :func:`api_format` makes the endpoint itself a source for ``spark.read``,
  which finds out how many records there are and reads page ranges in parallel.

A request is a dict with ``page_offset``, ``page_limit`` and ``params``, the
caller's own query parameters. The number of concurrent connections is bounded
by the partition count and no response passes through the driver. Credentials
live in the transport object, never in a column.

Fetching has side effects on a remote service, so callers should persist or
write the responses before using them twice; a retried task re-sends its
requests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RESPONSE_SCHEMA = (
    "request_id bigint, ingest_date date, page_offset int, page_limit int, "
    "http_status int, body string, fetched_at timestamp, page_id bigint"
)
PAGE_SCHEMA = "page_offset int, page_limit int, http_status int, body string, fetched_at timestamp"
# Options of the endpoint source that become query parameters start with this.
PARAMETER = "param."


@dataclass(frozen=True)
class HttpTransport:
    """GET ``base_url`` with the caller's parameters, offset/limit paging and the access key.

    Retries 429 and 5xx answers up to ``retries`` times with exponential
    back-off; every attempt has a timeout.
    """

    base_url: str
    access_key: str
    timeout: float = 30.0
    retries: int = 3
    backoff: float = 1.0

    def get(self, request: dict) -> tuple[int, str]:
        paging = {"access_key": self.access_key, "offset": request["page_offset"], "limit": request["page_limit"]}
        query = urllib.parse.urlencode({**request.get("params", {}), **paging})
        url = f"{self.base_url}?{query}"
        status, body = 0, ""
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", errors="replace")
                if status != 429 and status < 500:
                    return status, body
            except (urllib.error.URLError, TimeoutError) as err:
                status, body = 0, str(err)
            time.sleep(self.backoff * (2 ** attempt))
        return status, body


@dataclass(frozen=True)
class FileTransport:
    """Replays recorded responses from a folder reachable by every executor.

    Layout: ``<root>/request_id=<id>/*.json``, JSON Lines holding
    ``{"http_status": ..., "body": ...}``; the first line answers the request
    and a request without a folder gets 404.
    """

    root: str

    def get(self, request: dict) -> tuple[int, str]:
        folder = os.path.join(self.root, f"request_id={request['request_id']}")
        if not os.path.isdir(folder):
            return 404, ""
        for name in sorted(os.listdir(folder)):
            if name.endswith(".json"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    line = fh.readline()
                if line:
                    rec = json.loads(line)
                    return int(rec.get("http_status", 200)), rec.get("body", "")
        return 404, ""


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def fetch(requests: DataFrame, transport, parallelism: int = 8, params: Mapping[str, str] | None = None) -> DataFrame:
    """One response row per request: its ids and paging, http_status, body, fetched_at and a new ``page_id``.

    ``params`` go out with every request. Responses are passed on one by one.
    Page ids grow with time, so a later answer to the same request has a greater one.
    """
    given, names = dict(params or {}), [c.split()[0] for c in RESPONSE_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        for batch in batches:
            for request in batch.to_dict("records"):
                status, body = transport.get(request | {"params": given})
                at = pd.Timestamp(_now())
                page_id = at.value // 1000 * 1024 + task % 1024
                yield pd.DataFrame([(*request.values(), status, body, at, page_id)], columns=names)

    cols = requests.select("request_id", "ingest_date", "page_offset", "page_limit")
    return cols.repartition(parallelism, "request_id").mapInPandas(run, RESPONSE_SCHEMA)


@dataclass
class PageRange(InputPartition):
    """Pages from ``start`` up to ``end``; an open range goes on for as long as the API reports more records."""

    start: int
    end: int | None


def api_format(transport, name: str = "flights_api") -> type[DataSource]:
    """A source format over ``transport``: register it, then read the endpoint as a table of pages.

    ``spark.dataSource.register(api_format(transport))`` and
    ``spark.read.format("flights_api").option("param.flight_status", "landed").load()``.

    Options: ``limit`` (records a page, default 100), ``pages`` (pages a task,
    default 50), and ``param.<name>`` for query parameters, sent with every
    request (option names arrive in lower case). One small request tells how
    many records there are; the pages are then read in ranges, a task each, and
    the last task follows the total should it grow meanwhile.
    """

    class FlightsApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return PAGE_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Reader(dict(self.options))

    class Reader(DataSourceReader):
        def __init__(self, options: dict[str, str]):
            self.limit, self.pages = int(options.get("limit", 100)), int(options.get("pages", 50))
            self.params = {k[len(PARAMETER) :]: v for k, v in options.items() if k.startswith(PARAMETER)}

        def _get(self, offset: int, limit: int) -> tuple[int, str]:
            return transport.get({"page_offset": offset, "page_limit": limit, "params": self.params})

        def partitions(self) -> list[PageRange]:
            total = reported_total(self._get(0, 1)[1]) or 0
            starts = list(range(0, max(total, 1), self.limit * self.pages))
            return [PageRange(start, end) for start, end in zip(starts, [*starts[1:], None])]

        def read(self, part: PageRange) -> Iterator[tuple]:
            offset, total = part.start, None
            while offset == part.start or offset < (part.end if part.end is not None else total or 0):
                status, body = self._get(offset, self.limit)
                total = reported_total(body) or total
                yield offset, self.limit, status, body, _now()
                offset += self.limit

    return FlightsApi


def reported_total(body: str) -> int | None:
    """The number of records a response says there are, if it says so."""
    try:
        total = json.loads(body)["pagination"]["total"]
    except (ValueError, KeyError, TypeError):
        return None
    return total if isinstance(total, int) else None
