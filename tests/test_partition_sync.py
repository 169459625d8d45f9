"""Registered partitions after random listings, against a replay of one listing after the other."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from lakepipe.plans import partition_sync

FILES = "file_id long, crawl_id long, zone string, path string, size_bytes long, modified_at timestamp, listed_at timestamp"
NAMES = ["p.parquet", "q.parquet", "_SUCCESS", "x.crc", "_temporary/p.parquet"]


def listings(seed: int, n: int) -> list[tuple]:
    """Made-up listings; folders come, go, come back or stay as they are."""
    draw, rows = random.Random(seed), []
    folders = ["type=A", "type=it's", "day=2026-01-01", "type=__HIVE_DEFAULT_PARTITION__", "plain", "type=A/day=1"]
    for crawl in range(n):
        at = datetime(2026, 1, 1) + timedelta(hours=crawl // 2)
        zone = draw.choice(("trusted", "landing"))
        rows.append((0, crawl, zone, f"{zone}/products/_SUCCESS", 0, at, at))
        for folder in folders:
            if draw.random() < 0.7:
                rows += [(0, crawl, zone, f"{zone}/products/{folder}/{name}", draw.choice((5, 5, 7)), at, at + timedelta(minutes=k)) for k, name in enumerate(NAMES) if draw.random() < 0.7]
    return rows


def replay(rows: list[tuple]) -> dict:
    state: dict = {}
    first = {}
    for _, crawl, zone, _, _, _, at in rows:
        first[crawl, zone] = min(first.get((crawl, zone), at), at)
    for crawl, zone in sorted(first, key=lambda key: (first[key], key[0])):
        found: dict = {}
        for _, c, z, path, size, _, _ in rows:
            parts = path.split("/")
            if (c, z) == (crawl, zone) and len(parts) == 4 and "=" in parts[2] and not path.endswith(("_SUCCESS", "crc")):
                n, total = found.get(parts[2], (0, 0))
                found[parts[2]] = (n + 1, total + size)
        for folder in {f for z, f in state if z == zone} | found.keys():
            old = state.get((zone, folder))
            new = ("active", *found[folder]) if folder in found else ("deprecated", *old[1:3])
            if old is None or old[:3] != new:
                state[zone, folder] = (*new, crawl)
    return state


def catalog(spark) -> dict:
    found = {}
    for zone in ("trusted", "landing"):
        for folder, text in partition_sync.registered_partitions(spark, zone).items():
            status, n, total, crawl = text.split(" ")
            found[zone, folder] = (status, int(n), int(total), int(crawl))
    return found


def test_listings_applied_bit_by_bit_equal_a_replay(spark, scratch, monkeypatch):
    monkeypatch.setattr(partition_sync, "BATCH", 2)
    rows = listings(4, 14)
    for upto in (3, 9, 14):
        known = catalog(spark)
        given = [row for row in rows if row[1] < upto]
        expected = replay(given)
        altered = partition_sync.sync_partitions(spark, spark.createDataFrame(given, FILES), scratch)
        assert catalog(spark) == expected
        assert altered == sum(known.get(key) != state for key, state in expected.items())
        for zone in {key[0] for key in expected}:
            listed = {r[0].removeprefix("folder=") for r in spark.sql(f"SHOW PARTITIONS retail_{zone}.{partition_sync.TABLE}").collect()}
            active = {folder for (z, folder), state in expected.items() if z == zone and state[0] == "active"}
            assert len(listed) == len(active)
        assert partition_sync.sync_partitions(spark, spark.createDataFrame(given, FILES), scratch) == 0
    assert {state[0] for state in catalog(spark).values()} == {"active", "deprecated"}
