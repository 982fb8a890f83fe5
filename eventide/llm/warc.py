"""Write web pages to Zstandard WARC archives, and read such archives.

An archive begins with a skippable frame that holds a compression dictionary;
after it, each record is a frame of its own. Of pages with the same payload,
the one with the smallest id is stored and the others refer to it. Archives are
written to a folder that all executors share. A task that runs again writes new
files, and only those that a finished task reports are read.

Defined results for odd input: a null html is an empty payload; a null url is
replaced by the record's id; repeated rows are separate records; an empty table
gives no records; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import checkpoint_root
from eventide.sources.tables import table_path

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
#: What a task looks at to make a dictionary: its first pages, up to this size.
SAMPLE_BYTES = 2 << 20
#: A task begins a new archive beyond this size.
ARCHIVE_BYTES = 256 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP headers of the page, but not its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or f"urn:page:{page_id}")
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
               ("WARC-Date", date), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{digest}"),
               ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        headers += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, found, value in pairs if found}


def _page(record_id: str | None) -> int | None:
    """The page's number, if the record id is one that ``record`` gives."""
    number = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(number[1]) if number else None


def parse(data: bytes) -> dict:
    """Check one record and return what it says; a record that contradicts itself is an error.

    Records of other tools may have any id and type, and no digest. The payload
    is what follows the HTTP headers, or the whole block where there are none.
    """
    head, found, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not found or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ValueError("not a WARC record")
    headers = _headers(lines)
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    if len(rest) != int(headers["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"{headers['warc-record-id']}: the block's length isn't {headers['content-length']}")
    http, payload = b"", rest[:-4]
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    length = int(_headers(http).get("content-length", len(payload)))
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    said = headers.get("warc-payload-digest", "")
    if headers["warc-type"] == "revisit":
        digest, payload = said.removeprefix("sha1:") or None, None
    elif "warc-truncated" not in headers and (len(payload) != length or said.startswith("sha1:") and said != f"sha1:{digest}"):
        raise ValueError(f"{headers['warc-record-id']}: the payload isn't the one described")
    refers_to = headers.get("warc-refers-to")
    return {"page_id": _page(headers["warc-record-id"]), "url": headers.get("warc-target-uri"), "payload_bytes": length,
            "payload_digest": digest, "record_type": headers["warc-type"], "refers_to": _page(refers_to), "payload": payload,
            "record_id": headers["warc-record-id"], "refers_to_record": refers_to}


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few samples, or too much alike
        return None


def _write(records: Iterable[bytes], folder: str) -> Iterator[tuple[str, int]]:
    """Write records to archives of limited size; yield each one's path and number of records."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    records = iter(records)
    first: list[bytes] = []
    while sum(map(len, first)) < SAMPLE_BYTES and (data := next(records, None)) is not None:
        first.append(data)
    if not first:
        return
    dictionary = _dictionary(first)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    waiting = iter(first)
    data = next(waiting, None)
    while data is not None:
        name, written, count = f"{uuid.uuid4().hex}.warc.zst", 0, 0
        with store.open_output_stream(f"{path}/{name}") as out:
            if dictionary is not None:
                content = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            while data is not None and written < ARCHIVE_BYTES:
                written += out.write(frame := compressor.compress(data)) or len(frame)
                count += 1
                data = next(waiting, None)
                if data is None:
                    data = next(records, None)
        yield f"{folder}/{name}", count


def frames(stream) -> Iterator[bytes]:
    """The content of each frame of an archive, using the dictionary that it begins with."""
    data = stream.read(READ_BYTES)
    dictionary = None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_FRAME:
        size = struct.unpack_from("<I", data, 4)[0]
        while len(data) < 8 + size and (more := stream.read(READ_BYTES)):
            data += more
        content, data = data[8:8 + size], data[8 + size:]
        if content[:4] == zstandard.FRAME_HEADER:  # the dictionary may itself be compressed
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := stream.read(READ_BYTES)):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := stream.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
        data = frame.unused_data
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` and return the archives: ``path, records``.

    Payloads under ``min_revisit_bytes`` are always stored.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    repeated = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first != last").drop("last"))
    rows = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("first") != F.col("page_id"), F.col("first")).cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (record(int(page_id), url, html.encode("utf-8"), None if refers_to is None else int(refers_to), date)
                   for batch in batches
                   for page_id, url, html, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))))
        for path, count in _write(records, folder):
            yield pd.DataFrame({"path": [path], "records": [count]})

    return rows.mapInPandas(write, "path string, records bigint").checkpoint()


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives in the column ``path``, checked; with its payload if asked for."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id", "refers_to_record"] + ["payload"] * payloads
    kinds = {"page_id": "bigint", "payload_bytes": "bigint", "refers_to": "bigint", "payload": "binary"}

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def table(rows: list[dict]) -> pd.DataFrame:
            return pd.DataFrame({name: pd.Series([row[name] for row in rows], dtype=object) for name in names})

        for batch in batches:
            for location in batch["path"]:
                store, path = fs.FileSystem.from_uri(location)
                with store.open_input_stream(path) as stream:
                    rows, size = [], 0
                    for data in frames(stream):
                        rows.append(parse(data))
                        size += len(data) if payloads else 300
                        if size > 8 * READ_BYTES:
                            yield table(rows)
                            rows, size = [], 0
                    yield table(rows)

    return archives.select("path").mapInPandas(read, ", ".join(f"{name} {kinds.get(name, 'string')}" for name in names))


def warc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page in the shared folder, and return what the archives' records say."""
    folder = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    archives = write_archives(spark.read.parquet(table_path(base_dir, "pages")), folder)
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
