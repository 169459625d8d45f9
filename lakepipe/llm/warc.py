"""Web archives (WARC 1.1) compressed with Zstandard: one frame for each record, and a dictionary.

Each archive starts with a skippable frame that holds the dictionary its
records were compressed with.  Records are compressed in tasks and written by
Spark's text writer, whose separator is itself an empty skippable frame, so
archives reach every file system that Spark writes to and any Zstandard
reader skips the separators.  Equal payloads are stored once: other records
of the same payload are revisits that name the one that holds it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from .text_batches import slices

SKIPPABLE = 0x184D2A50
DICTIONARY_FRAME = 0x184D2A5D
SEPARATOR = struct.pack("<II", SKIPPABLE, 0)
DICTIONARY_BYTES = 32 << 10
#: Payload bytes at the start of an archive that its dictionary is made from.
SAMPLE_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_AT_ONCE = 64 << 10


def _record(row: dict, date: str) -> bytes:
    kept = row["refers_to"] is None
    payload = row["payload"]
    name = lambda value: f"<urn:x-record:{quote(value, safe='')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http + (payload if kept else b"")
    head = {
        "WARC-Type": "response" if kept else "revisit",
        "WARC-Record-ID": name(row["id"] or ""),
        "WARC-Date": date,
        "WARC-Target-URI": row["url"] and re.sub(r"[^\x21-\x7e]", lambda m: quote(m[0]), row["url"]),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "WARC-Refers-To": None if kept else name(row["refers_to"]),
        "WARC-Profile": None if kept else REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items() if v is not None), "\r\n"]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, id_col: str, url_col: str, payload_col: str, least_shared: int = 1000) -> None:
    """Write a record for every row of ``pages`` into a new folder ``path``.

    Of rows whose payloads are equal and of at least ``least_shared`` bytes,
    that with the largest id is the response and the others revisit it; if
    rows share that id, each of them is a response.  Rows without id are
    always responses.  A null payload is empty.  A null URL leaves its header
    out.  Other columns are ignored.
    """
    workspace.ship_package(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload"), "digest": F.sha1("payload"), "content": F.sha2("payload", 256)}
    )
    holders = rows.where(F.col("payload_bytes") >= least_shared).groupBy("content").agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    known = rows.join(holders.drop("n"), "content", "left")
    refers = F.when(F.col("id") != F.col("holder"), F.col("holder"))
    known = known.select(
        F.col("id").cast("string").alias("id"),
        "url",
        F.when(refers.isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
        "payload_bytes",
        "digest",
        refers.cast("string").alias("refers_to"),
    )

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = slices(batches, "payload", SAMPLE_BYTES)
        first = next(parts, None)
        if first is None:
            return
        sample = [p for p in first.column("payload").to_pylist() if p]
        options = {}
        out = []
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, sample)
            options = {"dict_data": trained}
            out = [struct.pack("<II", DICTIONARY_FRAME, len(trained.as_bytes())) + trained.as_bytes()]
        except zstandard.ZstdError:
            pass  # Too few or too small payloads to find common parts; such an archive has no dictionary.
        packer = zstandard.ZstdCompressor(level=3, write_checksum=True, **options)
        for part in chain([first], parts):
            out += [packer.compress(_record(row, date)) for row in part.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])
            out = []

    known.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR.decode()).text(path)


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The content of each frame, decoded with the dictionary of the leading skippable frame, if there is one."""
    view, place, options = memoryview(archive), 0, {}
    while place < len(view):
        if len(view) - place >= 8:
            magic, size = struct.unpack_from("<II", view, place)
            if magic & ~0xF == SKIPPABLE:
                if magic == DICTIONARY_FRAME and place == 0:
                    data = bytes(view[8 : 8 + size])
                    if data[:4] == zstandard.FRAME_HEADER:
                        data = zstandard.ZstdDecompressor().decompress(data)
                    options = {"dict_data": zstandard.ZstdCompressionDict(data)}
                place += 8 + size
                continue
        frame, parts = zstandard.ZstdDecompressor(**options).decompressobj(), []
        while not frame.eof:
            if place >= len(view):
                raise zstandard.ZstdError("the archive ends within a frame")
            parts.append(frame.decompress(view[place : place + _READ_AT_ONCE]))
            place += _READ_AT_ONCE
        # What was read past the frame's end belongs to the next one.
        place = min(place, len(view)) - len(frame.unused_data)
        yield b"".join(parts)


def _headers(text: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = text.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """Fields of one record; ``problem`` says what is wrong with it, or is null."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, warc = _headers(head)
    name = lambda key: unquote(warc[key].removeprefix("<urn:x-record:").removesuffix(">")) or None if key in warc else None
    found = {
        "record_type": warc.get("warc-type"),
        "id": name("warc-record-id"),
        "url": warc.get("warc-target-uri"),
        "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha1:"),
        "refers_to": name("warc-refers-to"),
        "problem": None,
    }
    size = warc.get("content-length", "")
    if version not in ("WARC/1.0", "WARC/1.1") or not {"warc-type", "warc-record-id", "warc-date"} <= warc.keys():
        return found | {"problem": "headers"}
    if not size.isdecimal() or len(rest) != int(size) + 4 or not rest.endswith(b"\r\n\r\n"):
        return found | {"problem": "record length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    declared = _headers(http)[1].get("content-length", "")
    found |= {"payload": payload, "payload_bytes": int(declared) if declared.isdecimal() else None}
    if found["record_type"] == "response":
        if found["payload_bytes"] != len(payload):
            return found | {"problem": "payload length"}
        if hashlib.sha1(payload).hexdigest() != found["payload_digest"]:
            return found | {"problem": "payload digest"}
    return found


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: record_type, id, url, payload, payload_bytes, payload_digest, refers_to, problem.

    A revisit has an empty payload and the size of the one it names.  Records
    with wrong headers, lengths or digests are returned with ``problem``
    set.  Where a frame is damaged, the rest of its archive cannot be read:
    one row with the problem "frame" stands for it.
    """
    workspace.ship_package(spark)
    schema = "record_type string, id string, url string, payload binary, payload_bytes long, payload_digest string, refers_to string, problem string"
    fields = ["record_type", "id", "url", "payload", "payload_bytes", "payload_digest", "refers_to", "problem"]
    types = pa.schema([(f, pa.binary() if f == "payload" else pa.int64() if f == "payload_bytes" else pa.string()) for f in fields])

    def records(archive: bytes) -> Iterator[dict]:
        try:
            yield from map(parse_record, read_frames(archive))
        except zstandard.ZstdError:
            yield {"problem": "frame"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for record in records(archive.as_py()):
                    rows.append(record)
                    size += len(record.get("payload") or b"")
                    if size > SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, types)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)
