"""A paged market API as a Spark data source: one input partition per ingest run.

``spark.read.format("market_pages")`` reads pages 1, 2, ... of ``url_template`` for every
run, each run in a task of its own. ``{run_id}``, ``{page}``, ``{per_page}`` and
``{vs_currency}`` are filled in. A run ends with the first page that is empty, shorter
than ``per_page`` or failed, or after ``max_pages`` pages where that is set. Every page
yields its records as written (one row each) or, when it has none or failed, one row with
``pos`` NULL, so its status stays visible.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tidewater.functions.json_raw import array_element_texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = "run_id BIGINT, page INT, status INT, elapsed_ms INT, records INT, pos INT, record STRING"
CHUNK = 1 << 16


class IngestFailedError(RuntimeError):
    """A run's page failed, or the run returned no records."""


class _Run(InputPartition):
    def __init__(self, run_id: int):
        self.run_id = run_id


def fetch(url: str, timeout: float) -> tuple[int | None, str | None, int]:
    """(status, body, elapsed ms); status is NULL on a time-out or a failed connection.

    ``timeout`` seconds are for the whole page, however it trickles in.
    """
    start = time.monotonic()
    status, body = None, None
    try:
        with urllib.request.urlopen(url, timeout=timeout) as answer:
            received = []
            while chunk := answer.read1(CHUNK) if hasattr(answer, "read1") else answer.read(CHUNK):
                received.append(chunk)
                if time.monotonic() - start > timeout:
                    raise TimeoutError(url)
            status, body = getattr(answer, "status", None) or 200, b"".join(received).decode("utf-8")
    except urllib.error.HTTPError as err:
        status = err.code
    except UnicodeDecodeError:
        status = 200
    except OSError:  # time-outs and failed connections
        pass
    return status, body, int((time.monotonic() - start) * 1000)


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.template = options["url_template"]
        self.runs = [int(run) for run in options.get("runs", "1").split(",")]
        self.per_page = int(options.get("per_page", "250"))
        self.max_pages = int(options.get("max_pages", "0"))
        self.vs_currency = options.get("vs_currency", "usd")
        self.timeout = float(options.get("timeout", "10"))

    def partitions(self):
        return [_Run(run) for run in self.runs]

    def read(self, partition: _Run):
        run, page, read = partition.run_id, 0, self.per_page
        while read == self.per_page and (page < self.max_pages or not self.max_pages):
            page += 1
            url = self.template.format(run_id=run, page=page, per_page=self.per_page, vs_currency=self.vs_currency)
            status, body, elapsed = fetch(url, self.timeout)
            items = array_element_texts(body) if status == 200 else None
            # A failed page has NULL records; like an empty one it is one row without a position.
            read = None if items is None else len(items)
            for pos, text in enumerate(items or [None]):
                yield (run, page, status, elapsed, read, pos if items else None, text)


class MarketPagesDataSource(DataSource):
    """Spark data source ``market_pages`` over a paged JSON-array API."""

    @classmethod
    def name(cls) -> str:
        return "market_pages"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)


def read_pages(
    spark: SparkSession, url_template: str, runs: list[int], per_page: int = 250, max_pages: int | None = None,
    timeout: float = 10.0, vs_currency: str = "usd",
) -> DataFrame:
    """The pages of ``runs``, with ``PAGE_SCHEMA``; every read asks the API again."""
    spark.dataSource.register(MarketPagesDataSource)
    options = {"url_template": url_template, "runs": ",".join(map(str, runs)), "per_page": per_page, "timeout": timeout, "vs_currency": vs_currency}
    return spark.read.format("market_pages").options(**options, max_pages=max_pages or 0).load()


def read_market_run(
    spark: SparkSession, url_template: str, per_page: int = 250, max_pages: int | None = None, timeout: float = 10.0,
    vs_currency: str = "usd",
) -> DataFrame:
    """Records of one ingest run in page order: page, pos, id, last_updated, record; a failed page raises."""
    rows = read_pages(spark, url_template, [1], per_page, max_pages, timeout, vs_currency).persist()
    failed = rows.where("records IS NULL").select("page", "status").collect()
    if failed:
        raise IngestFailedError(f"pages failed: {[(r['page'], r['status']) for r in failed]}")
    return rows.where("pos IS NOT NULL").select(
        "page",
        "pos",
        F.get_json_object("record", "$.id").alias("id"),
        F.get_json_object("record", "$.last_updated").alias("last_updated"),
        "record",
    ).orderBy("page", "pos")
