"""Paged JSON service as a partitioned Spark source.

The CRM service answers ``GET <endpoint>?page=N&<size_param>=S`` with a JSON
object holding ``totalCount`` and one page of records under a records key.
``PagedRecordsSource`` turns that into a DataFrame: planning fetches page 1
once to learn ``totalCount``, the pages are split into ranges of
``pagesPerTask`` pages, and each range becomes one input partition, so
executors fetch the pages in parallel and a lost task re-fetches only its own
range. Each record is yielded as its JSON text; Spark's JSON reader then
parses it with the declared schema, so no per-field Python runs.

A page that cannot be fetched fails its task (and, after Spark's retries, the
job) instead of yielding partial data. The page count is fixed when the read
is planned; records the service adds or removes while the pages are fetched
can shift between pages, so a landed table may repeat or miss such a record
until the next run (repeated deal versions are folded by the deal upsert).

Fetchers:

* ``http``: the live service (``endpoint`` option, optional ``headerName`` /
  ``headerValue`` for an API key passed in by the caller).
* ``archive``: service responses archived one folder or file per page under
  ``pathTemplate`` (``{page}`` is replaced by the page number); used to
  replay a fetch or to land pages from storage mounted on every executor.
"""

from __future__ import annotations

import json
import math
import os
import sys
import time
import urllib.parse
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SOURCE_NAME = "paged_records"
RECORD_SCHEMA = "page int, record string"


class PageFetchError(RuntimeError):
    """A page could not be fetched or did not hold the expected fields."""


class HttpPageFetcher:
    def __init__(self, endpoint: str, size_param: str = "limit", header_name: str | None = None,
                 header_value: str | None = None, timeout: float = 60.0, retries: int = 3):
        self.endpoint = endpoint
        self.size_param = size_param
        self.headers = {header_name: header_value} if header_name else {}
        self.timeout = timeout
        self.retries = retries

    def fetch(self, page: int, page_size: int) -> dict:
        query = urllib.parse.urlencode({"page": page, self.size_param: page_size})
        sep = "&" if "?" in self.endpoint else "?"
        request = urllib.request.Request(f"{self.endpoint}{sep}{query}", headers=self.headers)
        last_error = None
        for attempt in range(self.retries):
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    return json.loads(response.read().decode("utf-8"))
            except (OSError, ValueError) as exc:
                last_error = exc
                if attempt + 1 < self.retries:
                    time.sleep(2 ** attempt)
        raise PageFetchError(f"page {page} of {self.endpoint} failed: {last_error}")


class ArchivePageFetcher:
    def __init__(self, path_template: str):
        self.path_template = path_template

    def _page_file(self, page: int) -> str:
        path = self.path_template.replace("{page}", str(page))
        if os.path.isdir(path):
            files = sorted(f for f in os.listdir(path) if not f.startswith(("_", ".")) and not f.endswith(".crc"))
            if len(files) != 1:
                raise PageFetchError(f"page {page}: expected one response file in {path}, found {len(files)}")
            path = os.path.join(path, files[0])
        if not os.path.exists(path):
            raise PageFetchError(f"page {page}: no archived response at {path}")
        return path

    def fetch(self, page: int, page_size: int) -> dict:
        with open(self._page_file(page), encoding="utf-8") as handle:
            return json.loads(handle.read())


def make_fetcher(options: dict):
    """A fetcher from source options (keys compared in lower case, as Spark passes them)."""
    kind = options.get("fetcher", "http")
    if kind == "http":
        return HttpPageFetcher(options["endpoint"], options.get("sizeparam", "limit"), options.get("headername"),
                               options.get("headervalue"), float(options.get("timeout", "60")))
    if kind == "archive":
        return ArchivePageFetcher(options["pathtemplate"])
    raise ValueError(f"unknown fetcher {kind!r}")


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


def page_ranges(total_count: int, page_size: int, pages_per_task: int) -> list[PageRange]:
    """Ranges of 1-based pages covering ``total_count`` records (at least page 1)."""
    pages = max(1, math.ceil(total_count / page_size))
    return [PageRange(first, min(first + pages_per_task - 1, pages))
            for first in range(1, pages + 1, pages_per_task)]


class PagedRecordsReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = {str(k).lower(): v for k, v in dict(options).items()}
        self.page_size = int(self.options.get("pagesize", "100"))
        self.pages_per_task = int(self.options.get("pagespertask", "10"))
        self.records_key = self.options.get("recordskey", "data")

    def _records(self, body: dict, page: int) -> list:
        if self.records_key not in body:
            raise PageFetchError(f"page {page}: no {self.records_key!r} in the response")
        return body[self.records_key] or []

    def partitions(self):
        first = make_fetcher(self.options).fetch(1, self.page_size)
        if "totalCount" not in first:
            raise PageFetchError("page 1: no 'totalCount' in the response")
        return page_ranges(int(first["totalCount"]), self.page_size, self.pages_per_task)

    def read(self, partition: PageRange):
        fetcher = make_fetcher(self.options)
        for page in range(partition.first, partition.last + 1):
            for record in self._records(fetcher.fetch(page, self.page_size), page):
                yield page, json.dumps(record, ensure_ascii=False)


class PagedRecordsSource(DataSource):
    """``spark.read.format("paged_records")``: one row per fetched record
    (``page``, ``record`` JSON text)."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedRecordsReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source. This module needs only the standard library and
    pyspark, so it is shipped to the Python workers by value and works even
    where the package is not installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedRecordsSource)


def read_paged_records(spark: SparkSession, schema: str, **options: str) -> DataFrame:
    """Fetched records parsed with ``schema`` (DDL), plus the ``page`` they came from.

    A record that does not parse as a JSON object fails the read."""
    register(spark)
    raw = spark.read.format(SOURCE_NAME).options(**{k: str(v) for k, v in options.items()}).load()
    parsed = raw.select("page", F.from_json("record", schema, {"mode": "FAILFAST"}).alias("r"))
    return parsed.select("page", "r.*")
