"""WARC archives of web pages, and a two-level index into them.

Every page becomes one record in a file of gzip members, so a record can be
read by its offset and length alone. Of equal payloads only one is stored;
the others are revisit records that refer to it.

The index sorts captures by their URL with the host reversed, so a site's
pages lie together. Its lines are compressed in blocks, and a sparse directory
holds the first key of each block: finding a URL takes a binary search in the
directory, one in a block, and a range read of the archive.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.llm.storage import Workspace
from rivulet.sources.tables import read_table

LINES = 1000  # index lines in a block
LEAST_SHARED = 1000  # bytes from which a repeated payload is stored once


def capture_key(url: str | None) -> str:
    """``http://www.example.org/a`` as ``org,example,www)/a``, without the
    scheme, so that subdomains sort after their domain."""
    url = re.sub(r"[\x00-\x20\x7f]", "", url or "")
    _, found, rest = url.partition("://")
    host, path = re.match(r"([^/?#]*)(.*)", rest if found else url, re.DOTALL).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + (path or "/")


def record(page: str | None, url: str | None, payload: bytes, length: int, digest: str, original: str | None, date: str) -> bytes:
    """One WARC record. A revisit (``original`` is not null) has the HTTP
    header of the full payload but no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    fields = [
        ("WARC-Type", "response" if original is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
    ]
    if original is None:
        block += payload
    else:
        fields.append(("WARC-Refers-To", f"<urn:page:{original}>"))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, HTTP fields and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])


def write_archives(pages: DataFrame, folder: str, date: str, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for every row of ``pages`` to files in ``folder``, which
    all executors must reach, and return where each one lies: ``key, page,
    file, offset, length``.

    Null pages have an empty payload. Of equal payloads of at least
    ``LEAST_SHARED`` bytes the row with the largest id is stored and the others
    revisit it; smaller ones are always stored. A task that is run again writes
    another file, and only files named in the result count. Rows that repeat an
    id and its payload are stored alike, one id with several payloads keeps them
    all, and rows without an id are always stored. Other columns are ignored.
    """
    own = pages.select(F.col(id).cast("long").alias("page"), F.col(url).alias("url"), F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
    named = own.select("page", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes"))
    shared = named.where(f"bytes >= {LEAST_SHARED}").groupBy("digest").agg(F.max("page").alias("original"), F.count("*").alias("n"))
    revisits = (
        named.join(shared.where("n > 1").drop("n"), "digest").where("page <> original").select("page", "digest", "original").distinct()
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        out = None
        for frame in frames:
            places = []
            for row in frame.itertuples(index=False):
                data = record(row.page, row.url, row.payload or b"", row.bytes, row.digest, row.original, date)
                member = gzip.compress(data, 6, mtime=0)
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(member)
                places.append((capture_key(row.url), row.page, name, at, len(member)))
                at += len(member)
            yield pd.DataFrame(places, columns=["key", "page", "file", "offset", "length"])
        if out is not None:
            out.close()

    # Ids go to Python as text, which a null among them does not change
    whole = own.withColumn("digest", F.sha1("payload")).join(revisits, ["page", "digest"], "left").select(
        F.col("page").cast("string"), "url", "digest", F.octet_length("payload").alias("bytes"), F.col("original").cast("string"),
        F.when(F.col("original").isNull(), F.col("payload")).alias("payload"),
    )
    places = whole.mapInPandas(write, "key string, page string, file string, offset long, length long")
    return places.withColumn("page", F.col("page").cast("long"))


def build_index(places: DataFrame) -> DataFrame:
    """The capture index: sorted blocks of compressed lines with their
    ``first`` and ``last`` key and number of ``lines``. The first two columns
    are the sparse directory."""

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), LINES):
                part = frame.iloc[start : start + LINES]
                rows = zip(part["key"], part["page"], part["file"], part["offset"], part["length"], strict=True)
                lines = "\n".join("\t".join(map(str, row)) for row in rows)
                keys = part["key"].iloc[[0, -1]]
                data = zlib.compress(lines.encode("utf-8", "surrogatepass"))
                yield pd.DataFrame({"first": keys.iloc[:1].to_list(), "last": keys.iloc[1:].to_list(), "lines": len(part), "block": [data]})

    ordered = places.repartitionByRange("key", "page").sortWithinPartitions("key", "page")
    return ordered.withColumn("page", F.coalesce(F.col("page").cast("string"), F.lit(""))).mapInPandas(
        blocks, "first string, last string, lines int, block binary"
    )


def _captures(block: bytes) -> list[list[str]]:
    return [line.split("\t") for line in zlib.decompress(block).decode("utf-8", "surrogatepass").split("\n")]


def find_captures(index: DataFrame, url: str) -> list[tuple[int, str, int, int]]:
    """Page, file, offset and length of each capture of one URL."""
    key = capture_key(url)
    found = []
    for row in index.where((F.col("first") <= key) & (F.col("last") >= key)).select("block").collect():
        lines = _captures(row["block"])
        at = bisect_left(lines, key, key=lambda line: line[0])
        while at < len(lines) and lines[at][0] == key:
            _, page, file, offset, length = lines[at]
            found.append((int(page) if page else None, file, int(offset), int(length)))
            at += 1
    return found


def read_captures(index: DataFrame, folder: str) -> DataFrame:
    """Read every capture in the index back from its archive: ``page_id``,
    ``url``, ``payload`` (null for revisits), ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``."""

    def lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in frame["block"]:
                rows = [(file, int(offset), int(length)) for _, _, file, offset, length in _captures(block)]
                yield pd.DataFrame(rows, columns=["file", "offset", "length"])

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for frame in frames:
            for start in range(0, len(frame), 500):
                rows = []
                for row in frame.iloc[start : start + 500].itertuples(index=False):
                    if row.file != name:
                        if source is not None:
                            source.close()
                        name, source = row.file, store.open_input_file(f"{root}/{row.file}")
                    warc, http, payload = parse_record(gzip.decompress(source.read_at(row.length, row.offset)))
                    refers = warc.get("WARC-Refers-To")
                    rows.append((
                        _page(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], None if refers else payload,
                        int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                        warc["WARC-Type"], _page(refers) if refers else None,
                    ))
                names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    spots = index.select("block").mapInPandas(lines, "file string, offset long, length long")
    spots = spots.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return spots.mapInPandas(
        read,
        "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def archived_pages(spark: SparkSession, tables_dir: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Archive every page, index the archives and read all records back. The
    digest and size of stored payloads are taken from what was read."""
    space = Workspace(spark, "archives")
    folder = f"{space.path}/warc"
    places = space.keep(write_archives(read_table(spark, tables_dir, "pages"), folder, date))
    read = read_captures(space.keep(build_index(places)), folder)
    stored = F.col("payload").isNotNull()
    return read.select(
        "page_id",
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
