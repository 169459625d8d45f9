"""Web archives, the URL filter and chat repair on small made-up inputs."""

from __future__ import annotations

import itertools
import re
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

from lakepipe.llm import warc
from lakepipe.llm.chat import ROLES, Costs, format_chats, missing_end, repair
from lakepipe.llm.url_filter import Rule, judge_urls


@pytest.fixture(scope="module")
def pages(spark):
    big = "<p>" + "shared text " * 200
    rows = [(k, f"http://h{k}.example/é x", f"<html>{k}" + "body " * k) for k in range(60)]
    rows += [(100, "http://a", big), (101, None, big), (102, "b\r\nX: y", big), (103, "c", None), (104, "c", ""), (105, "c", None), (None, "d", "漢"), (102, "b", big)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(1)).repartition(3)


def test_archives_round_trip(spark, pages, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path, "page_id", "url", "html")
    found = warc.read_archives(spark, path).collect()
    assert len(found) == pages.count() and not any(r.problem for r in found)
    given = {r.page_id: r.html or "" for r in pages.collect()}
    for r in found:
        page = int(r.id) if r.id else None
        text = given[page].encode()
        assert r.payload_bytes == len(text)
        revisit = page in (100, 101)
        assert (r.record_type, r.refers_to) == (("revisit", "102") if revisit else ("response", None))
        assert r.payload == (b"" if revisit else text)
    warc.write_archives(pages.limit(0), path + "-none", "page_id", "url", "html")
    assert warc.read_archives(spark, path + "-none").count() == 0


def test_damaged_records_are_reported(spark, tmp_path):
    row = {"id": "1", "url": "u", "payload": b"hello", "payload_bytes": 5, "digest": "aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d", "refers_to": None}
    record = warc._record(row, "2026-01-01T00:00:00Z")
    assert warc.parse_record(record)["problem"] is None
    assert warc.parse_record(record.replace(b"hello", b"jello"))["problem"] == "payload digest"
    assert warc.parse_record(record[:-5])["problem"] == "record length"
    assert warc.parse_record(record.replace(b"WARC-Date", b"Date"))["problem"] == "headers"
    # A compressed dictionary in the leading frame, a foreign skippable frame, and an archive that ends early.
    words = zstandard.ZstdCompressionDict(b"hello WARC-Type response " * 20)
    frame = zstandard.ZstdCompressor(dict_data=words).compress(record)
    packed = zstandard.compress(words.as_bytes())
    archive = struct.pack("<II", warc.DICTIONARY_FRAME, len(packed)) + packed + frame + struct.pack("<II", warc.SKIPPABLE + 3, 2) + b"ab" + frame
    assert list(warc.read_frames(archive)) == [record, record]
    (tmp_path / "cut.warc.zst").write_bytes(archive[:-9])
    assert sorted(str(r.problem) for r in warc.read_archives(spark, str(tmp_path)).collect()) == ["None", "frame"]


RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("com", "/de/", "block")]


def test_url_rules(spark):
    urls = ["http://A.Example.ORG/es/1?x", "https://example.org/ES/", "http://forexample.org", "x", None, "http://b.com/de/#/x", "http://org/", "ftp://É.com?://y/de/"]
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()}
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1] == ("example.org", "/ES/", "org/", "allow")
    assert found[2][:3] == ("forexample.org", "", None)
    assert found[3][:3] == found[4][:3] == ("", "", None)
    assert found[5][2:] == ("com/de/", "block") and found[6][2:] == ("org/", "allow")
    assert found[7][:3] == ("É.com", "", None)
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_learned_verdicts_hold_on_unseen_urls(spark):
    """Labels that follow the number of parameters are learned from half of the URLs."""
    urls = [(k, f"http://site{k % 17}.net/p{k}" + "?a=1&b=2&c=3" * (k % 2), k % 2 == 1) for k in range(600)]
    table = spark.createDataFrame(urls, "page_id long, url string, blocked boolean")
    judged = judge_urls(table.where("page_id >= 300"), [], labelled=table.where("page_id < 300")).collect()
    assert sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in judged) > 0.95 * len(judged)


def cheapest(given: list[int | None], costs: Costs) -> int:
    """Least cost over all role assignments."""
    from lakepipe.llm.chat import step

    best = 1 << 50
    for roles in itertools.product((1, 2, 3), repeat=len(given)):
        state, total = 0, 0
        for role, own in zip(roles, given):
            total += step(state, role, costs).cost + costs.relabel * (role != own)
            state = role
        best = min(best, total + costs.insert * len(missing_end(state)))
    return best


def test_repair_is_cheapest():
    costs = Costs()
    for given in itertools.product((None, 1, 2, 3), repeat=4):
        reached = repair(list(given), 0, costs)[0]
        assert min(reached[s] + costs.insert * len(missing_end(s)) for s in (1, 2, 3)) == cheapest(list(given), costs)


def test_chats_become_legal_whatever_the_segments(spark):
    # Made-up turns: repeated roles, an unknown role, nulls, a repeated row and a missing end.
    turns = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (1, 2, "assistant", "c"), (2, 0, "assistant", "d"), (2, 1, "tool", None)]
    turns += [(None, None, None, "e"), (None, 5, "user", "f"), (3, 0, "system", "s")]
    turns += [(4, k, "user" if k % 2 else "system", f"t{k}") for k in range(9)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("segment", F.lit("x"))
    texts = []
    for size in (1, 2, 256):
        rows = sorted(format_chats(table, segment_turns=size).collect(), key=lambda r: (r.turn is not None, r.turn, r.part))
        whole = {c: "".join(r.rendered for r in rows if r.conv_id == c) for c in (1, 2, 3, 4, None)}
        for text in whole.values():
            roles = re.findall(r"<\|im_start\|>(\w+)\n.*?<\|im_end\|>\n", text, re.DOTALL)
            assert re.fullmatch("s?(ua)+", "".join(r[0] for r in roles)) and set(roles) <= set(ROLES)
        texts.append([len(rows), sum(r.merged for r in rows), sum(r.role != r.given_role for r in rows), sum(len(r.inserted) for r in rows)])
        assert whole[1] == "<|im_start|>user\na\nb<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert texts[0][0] == len(turns) - 1 and texts[0] == texts[1] == texts[2]
    assert format_chats(table.limit(0)).count() == 0
