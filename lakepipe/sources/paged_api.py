"""A Spark data source that fetches numbered pages of a JSON API on the executors.

``spark.read.format("paged_api")`` reads pages ``firstPage`` to ``lastPage``
of an endpoint, one input partition per ``pagesPerPartition`` pages, and
returns ``(page_no, status_code, attempts, body)``.  HTTP errors and
timeouts are retried with exponential backoff; a page that keeps failing
is returned with its last status and a null body, so the caller decides
(only failures before the feed's stop page matter).

The API key is passed as an option and appended to the request inside the
fetch: it never appears in a row, in the plan's URL columns or in a
message.  ``transport=file`` reads ``<url>/<page>.json`` instead of making
a request, which is how the source is tested without a network.

Because every action on the scan fetches again, ``fetch_pages`` saves each
wave of pages before looking at it, and stops at the first empty page.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "page_no int, status_code int, attempts int, body string"


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


def redact(text: str, secret: str | None) -> str:
    """``text`` with every occurrence of ``secret`` replaced by REDACTED."""
    return text.replace(secret, "REDACTED") if secret else text


def page_url(base: str, page_size: str | None, page: int, filter_expr: str | None = None,
             fields: str | None = None) -> str:
    """The request URL of one page (without the API key).

    ``filter_expr`` and ``fields`` push a row filter and a field list down
    to the API, as ``(filter)`` after the resource path and ``show=`` fields.
    """
    path, _, query = base.partition("?")
    if filter_expr:
        path = f"{path}({filter_expr})"
    params = [p for p in query.split("&") if p] if query else []
    if fields:
        params = [p for p in params if not p.startswith("show=")] + [f"show={fields}"]
    if page_size is not None:
        params.append(f"pageSize={page_size}")
    params.append(f"page={page}")
    return f"https://{path}?" + "&".join(params)


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.first = int(options.get("firstPage", 1))
        self.last = int(options["lastPage"])
        self.per_partition = max(1, int(options.get("pagesPerPartition", 1)))

    def partitions(self):
        return [PageRange(p, min(p + self.per_partition - 1, self.last))
                for p in range(self.first, self.last + 1, self.per_partition)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            yield fetch_page(self.options, page)


def fetch_page(options: dict, page: int) -> tuple:
    """Fetch one page with retries; (page_no, status_code, attempts, body)."""
    import http.client
    import socket
    import urllib.error
    import urllib.request

    key = options.get("apiKey")
    attempts = max(1, int(options.get("maxAttempts", 3)))
    backoff = float(options.get("backoffSeconds", 2.0))
    timeout = float(options.get("timeoutSeconds", 60))
    status, body = 0, None
    for attempt in range(1, attempts + 1):
        try:
            if options.get("transport", "https") == "file":
                with open(f"{options['url'].rstrip('/')}/{page}.json", encoding="utf-8") as fh:
                    return page, 200, attempt, fh.read()
            url = page_url(options["url"], options.get("pageSize"), page, options.get("filter"), options.get("fields"))
            if key:
                url += f"&apiKey={key}"
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return page, resp.status, attempt, resp.read().decode("utf-8")
        except http.client.InvalidURL as exc:
            raise ValueError(redact(str(exc), key)) from None
        except FileNotFoundError:
            return page, 404, attempt, None
        except urllib.error.HTTPError as exc:
            status = exc.code
        except (urllib.error.URLError, socket.timeout, TimeoutError, ConnectionError):
            status = 504
        if attempt < attempts:
            time.sleep(backoff * (2 ** (attempt - 1)))
    return page, status, attempts, body


class PagedApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("paged_api")`` available in this session."""
    from .. import workspace

    workspace.ship_package(spark)
    spark.dataSource.register(PagedApiDataSource)


def fetch_pages(
    spark: SparkSession,
    options: dict,
    data_key: str,
    staging_path: str,
    first_page: int = 1,
    wave_pages: int = 64,
    max_pages: int = 100_000,
) -> DataFrame:
    """Fetch waves of pages in parallel until a wave holds an empty page.

    Each wave is written to ``staging_path`` before it is inspected (a second
    action would fetch again).  Only the stop page (a number) reaches the
    driver.  Raises when ``max_pages`` pages were fetched without an empty one.
    """
    from .api import record_array

    register(spark)
    start = first_page
    while True:
        if start - first_page >= max_pages:
            raise RuntimeError(f"no empty page within {max_pages} pages")
        wave_opts = {**options, "firstPage": str(start), "lastPage": str(start + wave_pages - 1)}
        wave = spark.read.format("paged_api").options(**wave_opts).load()
        wave.write.mode("append").parquet(staging_path)
        fetched = spark.read.parquet(staging_path).where(F.col("page_no").between(start, start + wave_pages - 1))
        arr = record_array(F.col("body"), F.lit(data_key), [data_key])
        stop = fetched.where((F.col("status_code") == 200) & (F.size(arr) == 0)).agg(F.min("page_no")).first()[0]
        if stop is not None:
            return spark.read.parquet(staging_path).where(F.col("page_no") <= stop)
        start += wave_pages
