"""The paged API data source, through its file transport."""

from __future__ import annotations

import json

from lakepipe.sources.paged_api import fetch_page, fetch_pages, page_url, redact


def _write_pages(folder, counts):
    for page, n in counts.items():
        with open(f"{folder}/{page}.json", "w", encoding="utf-8") as fh:
            json.dump({"products": [{"sku": page * 100 + i} for i in range(n)]}, fh)


def test_waves_stop_at_first_empty_page(spark, scratch):
    pages = f"{scratch}/pages"
    import os

    os.makedirs(pages)
    _write_pages(pages, {1: 3, 2: 1, 3: 2, 4: 0, 5: 2})
    opts = {"url": pages, "transport": "file", "pagesPerPartition": "2"}
    got = fetch_pages(spark, opts, "products", f"{scratch}/staged", first_page=1, wave_pages=3)
    rows = sorted((r["page_no"], r["status_code"]) for r in got.collect())
    assert rows == [(1, 200), (2, 200), (3, 200), (4, 200)]


def test_missing_page_is_a_status_not_an_error(scratch):
    assert fetch_page({"url": scratch, "transport": "file"}, 9) == (9, 404, 1, None)


def test_urls_push_filter_and_fields_and_omit_the_key():
    url = page_url("api.example/v1/products?format=json", "100", 0, filter_expr="new=true", fields="sku,name")
    assert url == "https://api.example/v1/products(new=true)?format=json&show=sku,name&pageSize=100&page=0"
    # A made-up key, for the test only.
    assert redact(f"failed {url}&apiKey=abc123", "abc123").endswith("apiKey=REDACTED")
