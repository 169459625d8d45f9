"""Fetching the pages of many feeds at once, each up to the empty page that ends it.

Pages are requested in waves, spread over the executors, and every wave is
saved before it is looked at.  Each wave is twice as long as the one before, so
a feed of any length takes few waves.  A feed ends where a reader that takes one
page after the other would stop: pages past its end, and their faults, don't
count.  What is saved under ``staging`` is never requested again, so a fetch that
was stopped goes on where it was.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..operators.joins import join_small
from . import api

log = logging.getLogger(__name__)

FIRST_WAVE = 16
LONGEST_WAVE = 1024
#: Successive pages of a feed that one request after the other fetches.
TASK_PAGES = 8
#: A feed that goes on for so many pages without an empty one is taken to be endless.
MOST_PAGES = 1_000_000
SAVED = "run_id long, page_no int, url string, status_code int, attempts int, body string, n_records int, call string"


class PageRequest(NamedTuple):
    run_id: int
    page_no: int
    url: str


class PageFault(Exception):
    """A request that was answered with an error, or not at all."""

    def __init__(self, status_code: int, again: bool = True):
        super().__init__(f"status {status_code}")
        self.status_code, self.again = status_code, again


def https_sender(api_key: str | None = None, timeout: float = 60) -> Callable[[PageRequest], str]:
    """Sends requests over HTTPS.  The key is added only here, so no column, plan or message holds it."""

    def send(request: PageRequest) -> str:
        import http.client
        import urllib.error
        import urllib.request

        url = request.url + (f"&apiKey={api_key}" if api_key else "")
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            # Other client errors stay what they are however often one asks.
            raise PageFault(error.code, error.code >= 500 or error.code in (408, 429)) from None
        except (http.client.InvalidURL, ValueError):
            raise PageFault(400, False) from None
        except (OSError, http.client.HTTPException):
            raise PageFault(504) from None

    return send


def _fetch(request: PageRequest, send: Callable[[PageRequest], str], attempts: int, wait: float) -> tuple[int, int, str | None]:
    """(status, attempts made, body) of one page."""
    for attempt in range(1, attempts + 1):
        try:
            return 200, attempt, send(request)
        except PageFault as fault:
            if attempt == attempts or not fault.again:
                return fault.status_code, attempt, None
        time.sleep(wait * 2 ** (attempt - 1))
    raise ValueError("a page needs at least one attempt")


def _wave(requests: DataFrame, send: Callable[[PageRequest], str], attempts: int, wait: float) -> DataFrame:
    """Responses to ``requests`` (run_id, data_key, pages with page_no and url), each row's pages in order up to an error."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                answers = []
                for page in row.pages:
                    status, made, body = _fetch(PageRequest(row.run_id, page["page_no"], page["url"]), send, attempts, wait)
                    answers.append((row.run_id, page["page_no"], page["url"], status, made, body, row.data_key))
                    if body is None:
                        break
                yield pd.DataFrame(answers, columns=["run_id", "page_no", "url", "status_code", "attempts", "body", "data_key"])

    schema = "run_id long, page_no int, url string, status_code int, attempts int, body string, data_key string"
    return requests.mapInPandas(fetch, schema)


def _progress(feeds: DataFrame, saved: DataFrame, call: str) -> DataFrame:
    """For each feed: ``next_page``, the first that is not saved, and ``end`` or ``fault`` once they are certain.

    ``end`` is the first empty page and ``fault`` the page at which a reader
    of one page after the other would fail.
    """
    first = api.first_page()
    pages = saved.select("run_id", "page_no", "status_code", "n_records", "call")
    pages = join_small(pages, feeds.select("run_id", first.alias("first")), "run_id", bound=feeds).where("page_no >= first")
    good = pages.where("status_code = 200").select("run_id", "page_no", "n_records", "first").dropDuplicates(["run_id", "page_no"])
    # The page behind a saved one is missing if it is not saved itself.
    behind = good.select("run_id", (F.col("page_no") + 1).alias("page_no"))
    gaps = behind.join(good, ["run_id", "page_no"], "left_anti").groupBy("run_id").agg(F.min("page_no").alias("gap"))
    facts = good.groupBy("run_id").agg(
        F.min("page_no").alias("lowest"),
        F.min(F.when(F.col("n_records") == 0, F.col("page_no"))).alias("empty"),
        F.min(F.when(F.col("n_records").isNull(), F.col("page_no"))).alias("unusable"),
    )
    failed = pages.where((F.col("status_code") != 200) & (F.col("call") == call)).groupBy("run_id").agg(F.collect_set("page_no").alias("failed"))
    found = feeds.select("run_id", first.alias("first")).join(facts, "run_id", "left").join(gaps, "run_id", "left").join(failed, "run_id", "left")
    found = found.withColumn("next_page", F.when(F.col("lowest") == F.col("first"), F.col("gap")).otherwise(F.col("first")))
    at_fault = F.when(F.col("unusable") < F.col("next_page"), F.col("unusable")).when(F.array_contains("failed", F.col("next_page")), F.col("next_page"))
    end = F.when(F.col("empty") < F.col("next_page"), F.col("empty"))
    ends_first = end.isNotNull() & (at_fault.isNull() | (end < at_fault))
    return found.select("run_id", F.col("next_page").cast("int").alias("next_page"), F.when(ends_first, end).alias("end"), F.when(~ends_first, at_fault).alias("fault"))


def fetch_feeds(
    spark: SparkSession,
    feeds: DataFrame,
    staging: str,
    send: Callable[[PageRequest], str],
    attempts: int = 3,
    wait: float = 2.0,
    first_wave: int = FIRST_WAVE,
) -> tuple[DataFrame, DataFrame]:
    """Fetch all pages of ``feeds`` (run_id, base_url, data_key, page_size, first_page).

    Returns the pages (run_id, page_no, url, status_code, attempts, body,
    n_records) of every feed that reached its end, the empty page included, and
    the failed feeds (run_id, page_no) with their first page at fault: one that
    could not be fetched after ``attempts``, or that is not a JSON object with an
    array under the feed's key.  A later call asks again only for pages that are
    not saved under ``staging``.
    """
    workspace.ship_package(spark)
    call, keys, length = uuid.uuid4().hex, api.data_keys(feeds), first_wave
    waves = f"{staging.rstrip('/')}/waves"
    feeds = workspace.materialize(spark, feeds.select("run_id", "base_url", "data_key", "page_size", "first_page"), "feeds")

    def saved() -> DataFrame:
        if not workspace.exists(spark, waves):
            return spark.createDataFrame([], SAVED)
        return spark.read.schema(SAVED).parquet(waves)

    while True:
        progress = workspace.materialize(spark, _progress(feeds, saved(), call), "feed_progress")
        going = progress.where("end is null and fault is null")
        left = going.agg(F.count("*"), F.max("next_page")).first()
        if not left[0]:
            break
        if left[1] >= MOST_PAGES:
            raise RuntimeError(f"a feed has no empty page within {MOST_PAGES} pages")
        open_feeds = join_small(feeds, going.select("run_id", "next_page"), "run_id")
        pages = open_feeds.withColumn("page_no", F.explode(F.sequence("next_page", F.col("next_page") + length - 1)))
        pages = pages.join(saved().where("status_code = 200").select("run_id", "page_no"), ["run_id", "page_no"], "left_anti")
        page = F.struct("page_no", api.request_url(F.col("base_url"), F.col("page_size"), F.col("page_no")).alias("url"))
        block = F.floor((F.col("page_no") - F.col("next_page")) / TASK_PAGES)
        requests = pages.groupBy("run_id", "data_key", block.alias("block")).agg(F.sort_array(F.collect_list(page)).alias("pages")).drop("block")
        tasks = min(left[0] * -(-length // TASK_PAGES), 4 * spark.sparkContext.defaultParallelism)
        answers = _wave(requests.repartition(tasks), send, attempts, wait)
        n_records = F.size(api.record_array(F.col("body"), F.col("data_key"), keys))
        answers = answers.withColumn("n_records", F.when(n_records >= 0, n_records)).withColumn("call", F.lit(call))
        answers.drop("data_key").write.mode("append").parquet(waves)
        length = min(2 * length, LONGEST_WAVE)

    for row in progress.where("fault is not null").toLocalIterator():
        log.warning("run %s failed at page %s", row["run_id"], row["fault"])
    ended = join_small(saved().where("status_code = 200").drop("call"), progress.where("end is not null").select("run_id", "end"), "run_id", bound=feeds)
    ended = join_small(ended, feeds.select("run_id", api.first_page().alias("first")), "run_id", bound=feeds)
    pages = ended.where(F.col("page_no").between(F.col("first"), F.col("end"))).drop("first", "end")
    return pages, progress.where("fault is not null").select("run_id", F.col("fault").cast("int").alias("page_no"))
