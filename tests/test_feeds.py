"""Fetching many feeds at once against a reader that takes one page after the other."""

from __future__ import annotations

import json
import os
import random

import pytest

from lakepipe.sources.feeds import PageFault, PageRequest, _fetch, fetch_feeds

FEEDS = "run_id long, base_url string, data_key string, page_size int, first_page int"


def write_feeds(root: str, seed: int, n: int) -> tuple[list[tuple], dict]:
    """Made-up feeds as files, some with faulty or missing pages before or after their end."""
    draw, rows, pages = random.Random(seed), [], {}
    for run in range(n):
        first, length = draw.choice((None, 0, 1, 3)), draw.choice((1, 2, 7, 40, 100))
        start = 1 if first is None else first
        rows.append((run, f"feed.example/{run}" + draw.choice(("", "?a=b")), "items", draw.choice((None, 5)), first))
        end = start + length - 1 if draw.random() < 0.85 else None
        for page in range(start, start + length + 5):
            body = json.dumps({"items": [] if page == end else [{"sku": page}], "Items": []})
            fault = draw.random()
            if fault < 0.01 or (end is not None and page > end and fault < 0.5):
                body = draw.choice((None, "{", "[]", '{"items": 5}', '{"Items": []}'))
            pages[run, page] = body
            if body is not None:
                os.makedirs(f"{root}/{run}", exist_ok=True)
                with open(f"{root}/{run}/{page}", "w", encoding="utf-8") as file:
                    file.write(body)
    return rows, pages


def serial(rows, pages):
    """What one request after the other gives: pages of whole feeds, and failed feeds."""
    whole, failed = {}, set()
    for run, _, key, _, first in rows:
        page, seen = 1 if first is None else first, {}
        while True:
            body = pages.get((run, page))
            try:
                records = json.loads(body)[key] if body is not None else None
            except (ValueError, KeyError, TypeError):
                records = None
            if not isinstance(records, list):
                failed.add((run, page))
                break
            seen[run, page] = body
            if not records:
                whole |= seen
                break
            page += 1
    return whole, failed


def sender(root: str, log: str):
    def send(request):
        from lakepipe.sources.feeds import PageFault

        with open(log, "a", encoding="utf-8") as file:
            file.write(f"{request.run_id} {request.page_no}\n")
        try:
            with open(f"{root}/{request.run_id}/{request.page_no}", encoding="utf-8") as file:
                return file.read()
        except FileNotFoundError:
            raise PageFault(404, again=False) from None

    return send


def test_waves_end_as_a_serial_reader_would(spark, scratch):
    rows, pages = write_feeds(f"{scratch}/pages", 3, 40)
    feeds = spark.createDataFrame(rows, FEEDS)
    whole, failed = serial(rows, pages)
    assert len(failed) > 3 and len(whole) > 100
    first_log, second_log = f"{scratch}/first", f"{scratch}/second"
    for log in (first_log, second_log):
        found, faults = fetch_feeds(spark, feeds, f"{scratch}/staging", sender(f"{scratch}/pages", log), wait=0, first_wave=4)
        assert {(r.run_id, r.page_no): r.body for r in found.collect()} == whole
        assert {tuple(r) for r in faults.collect()} == failed
        assert found.count() == len(whole)
    # The second call asks only for pages that no file answers.
    with open(second_log, encoding="utf-8") as file:
        again = {tuple(map(int, line.split())) for line in file}
    assert all(pages.get(page) is None for page in again)


def test_a_feed_mended_later_is_taken_up_where_it_failed(spark, scratch):
    root = f"{scratch}/pages"
    os.makedirs(f"{root}/1")
    for page, body in {1: '{"k": [1]}', 2: '{"k": [2]}', 4: '{"k": []}'}.items():
        with open(f"{root}/1/{page}", "w", encoding="utf-8") as file:
            file.write(body)
    feeds = spark.createDataFrame([(1, "feed.example", "k", None, None)], FEEDS)
    found, faults = fetch_feeds(spark, feeds, f"{scratch}/staging", sender(root, f"{scratch}/log"), wait=0)
    assert found.count() == 0 and [tuple(r) for r in faults.collect()] == [(1, 3)]
    with open(f"{root}/1/3", "w", encoding="utf-8") as file:
        file.write('{"k": [3]}')
    found, faults = fetch_feeds(spark, feeds, f"{scratch}/staging", sender(root, f"{scratch}/log2"), wait=0)
    assert sorted(r.page_no for r in found.collect()) == [1, 2, 3, 4] and faults.count() == 0
    assert found.first().url.startswith("https://feed.example?page=")


@pytest.mark.parametrize("faults, expected", [(0, (200, 1, "ok")), (2, (200, 3, "ok")), (3, (503, 3, None))])
def test_requests_are_repeated(faults, expected):
    asked = []

    def send(request):
        asked.append(request)
        if len(asked) <= faults:
            raise PageFault(503)
        return "ok"

    assert _fetch(PageRequest(1, 1, "u"), send, 3, 0) == expected
