"""Collection from the paged contracts API as a stream of pages.

The API answers, per month (dataInicial, dataFinal as yyyyMMdd) and page
(pagina, tamanhoPagina), an envelope {"data": [...], "totalPaginas",
"totalRegistros"}. The `contracts_api` source reads months as a stream reads
the partitions of a log: an offset says how many pages of each month have been
read, and grows while the source reports more. Each micro-batch takes so many
pages and deals them out to a few tasks, so the service never gets more
requests at once. A task asks for one page after the other with a pause
between them; requests that fail or are cut off are repeated with growing
pauses. A page that still fails is passed on with its status.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

PAGE_SIZE = 500
ATTEMPTS = 5
#: Tasks, and so requests, at once; seconds between two pages of a task and before the first repetition.
PARALLEL, PAUSE, BACKOFF = 5, 0.15, 2.0
#: Pages that land, and are fetched again after a failure, together.
BLOCK = 50
#: Stand for a request without an answer, and for an answer that holds no envelope.
NO_ANSWER, BROKEN = 0, 599
RETRY_STATUS = {NO_ANSWER, BROKEN, 429, 500, 502, 503, 504}

PAGE_SCHEMA = StructType(
    [
        StructField("mes_coleta", StringType()),
        StructField("pagina", IntegerType()),
        StructField("http_status", IntegerType()),
        StructField("total_paginas", IntegerType()),
        StructField("total_registros", LongType()),
        StructField("conteudo", StringType()),
        StructField("gravado_em", TimestampNTZType()),
    ]
)


class HttpTransport:
    """GET requests to the contracts service."""

    def __init__(self, options: dict):
        self.url, self.timeout = options["url"], float(options.get("timeout", 180))

    def get(self, params: dict) -> tuple[int, str]:
        """Status and body of the answer."""
        try:
            with urllib.request.urlopen(f"{self.url}?{urllib.parse.urlencode(params)}", timeout=self.timeout) as answer:
                return answer.status, answer.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, ""
        except (OSError, http.client.HTTPException):  # no connection, a timeout, or an answer that broke off
            return NO_ANSWER, ""


def month_params(month: str, page: int, page_size: int) -> dict:
    first = dt.date(int(month[:4]), int(month[5:7]), 1)
    nxt = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
    last = nxt - dt.timedelta(days=1)
    return {
        "dataInicial": first.strftime("%Y%m%d"),
        "dataFinal": last.strftime("%Y%m%d"),
        "pagina": page,
        "tamanhoPagina": page_size,
    }


def _opened(status: int, body: str) -> tuple:
    """(status, total_pages, total_records, data array text or None) of an answer; an empty body is an empty page."""
    if status == 204 or (status == 200 and not body.strip()):
        return 200, None, 0, "[]"
    if status != 200:
        return status, None, None, None
    try:
        envelope = json.loads(body)
    except ValueError:
        envelope = None
    if not isinstance(envelope, dict) or not isinstance(envelope.get("data"), list):
        return BROKEN, None, None, None
    return 200, envelope.get("totalPaginas"), envelope.get("totalRegistros"), json.dumps(envelope["data"], ensure_ascii=False)


def fetch(transport, month: str, page: int, page_size: int = PAGE_SIZE, attempts: int = ATTEMPTS, backoff: float = BACKOFF) -> tuple:
    """One page as _opened gives it, after up to so many requests."""
    for attempt in range(attempts):
        if attempt:
            time.sleep(backoff * 2 ** (attempt - 1))
        found = _opened(*transport.get(month_params(month, page, page_size)))
        if found[0] not in RETRY_STATUS:
            break
    return found


class Share(InputPartition):
    """Every `parallel`-th page, from place `place` on, of ranges of pages (month, first, last)."""

    def __init__(self, place: int, parallel: int, ranges: list[tuple[str, int, int]]):
        self.place, self.parallel, self.ranges = place, parallel, ranges

    def pages(self) -> Iterator[tuple[str, int]]:
        before = 0
        for month, first, last in self.ranges:
            for page in range(first + (self.place - before) % self.parallel, last + 1, self.parallel):
                yield month, page
            before += last - first + 1


class PageStream(DataSourceStreamReader):
    """Offsets are {month: pages read}; option `months` has the months to read and the pages already landed."""

    def __init__(self, transport, options: dict):
        self.transport = transport
        self.reached: dict[str, int] = dict(sorted(json.loads(options["months"]).items()))
        self.page_size, self.parallel = int(options.get("page_size", PAGE_SIZE)), int(options.get("parallel", PARALLEL))
        self.pause, self.backoff = float(options.get("pause", PAUSE)), float(options.get("backoff", BACKOFF))
        self.blocks = int(options.get("blocks_per_batch", 10))
        self.totals: dict[str, int] = {}

    def initialOffset(self) -> dict:
        return self.reached

    def latestOffset(self) -> dict:
        """The end of the next batch: the next blocks of pages that the source reports, month by month."""
        offset, left = dict(self.reached), self.blocks
        for month, reached in self.reached.items():
            if left <= 0:
                break
            if month not in self.totals:
                # Months without data and months that can't be reached have a first page that says so.
                self.totals[month] = fetch(self.transport, month, 1, self.page_size, backoff=self.backoff)[1] or 1
            if self.totals[month] > reached:
                block = reached // BLOCK
                offset[month] = min(self.totals[month], (block + left) * BLOCK)
                left -= -(-offset[month] // BLOCK) - block
        return offset

    def partitions(self, start: dict, end: dict) -> list[Share]:
        self.reached = end
        # The last block may have landed in part, or have changed since; it is read whole.
        ranges = [(m, start.get(m, 0) // BLOCK * BLOCK + 1, n) for m, n in end.items() if n > start.get(m, 0)]
        return [Share(k, self.parallel, ranges) for k in range(self.parallel)] if ranges else []

    def read(self, partition: Share) -> Iterator[tuple]:
        for k, (month, page) in enumerate(partition.pages()):
            if k:
                time.sleep(self.pause)
            found = fetch(self.transport, month, page, self.page_size, backoff=self.backoff)
            yield (month, page, *found, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


class ContractsApiSource(DataSource):
    """`spark.readStream.format("contracts_api")` with the options of PageStream and of its transport."""

    transport = HttpTransport

    @classmethod
    def name(cls) -> str:
        return "contracts_api"

    def schema(self):
        return PAGE_SCHEMA

    def streamReader(self, schema):
        return PageStream(self.transport(self.options), self.options)
