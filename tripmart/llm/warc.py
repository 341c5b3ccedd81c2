"""Web archives: writing pages as WARC records and reading archives in parallel byte ranges.

Every record is a gzip member of its own. A reading task looks for gzip members in its byte
range, accepts one when its first bytes decode to a WARC header, and owns the records that start
inside the range, reading past its end to finish the last. So a large archive is read by many
tasks without an index, and each record by exactly one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import stored
from tripmart.operators.joins import sized_broadcast

MAGIC = b"\x1f\x8b\x08"
#: Bytes of an archive after which a task begins another.
ARCHIVE_BYTES = 1 << 30
#: Ids of repeated pages that may be broadcast (about 40 MB); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
_READ = 1 << 17


def payload_digest(payload: bytes) -> str:
    """The base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; with ``refers_to`` a revisit, which has no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:record:{record_id}>"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, root: str, revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (unique ``page_id``, ``url``, ``html``) as WARC archives below ``root``.

    Of pages with equal payloads of at least ``revisit_bytes`` the one with the smallest id is
    stored whole and the others as revisits of it. A null html is an empty payload. Returns the
    archives as (path, bytes). A task that is tried again writes a file of its own, and only
    files of completed tasks are returned. No pages give no archives.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            payloads = [(h or "").encode() for h in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "size": map(len, payloads), "digest": map(payload_digest, payloads)})

    pages = pages.select("page_id", "url", "html")
    keys = stored(pages.mapInPandas(digests, "page_id long, size long, digest string"), "digests").where(F.col("size") >= revisit_bytes)
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = stored(keys.join(firsts, "digest").where("page_id != refers_to").select("page_id", "refers_to"), "revisits")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(root)
        store.create_dir(folder, recursive=True)
        out, done, size = None, [], 0
        for batch in batches:
            for page_id, url, html, refers_to in batch.itertuples(index=False):
                if out is None or size >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                        done.append((name, size))
                    name, size = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz", 0
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                payload = (html or "").encode()
                member = record(page_id, url, payload, payload_digest(payload), None if pd.isna(refers_to) else int(refers_to), date)
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            done.append((name, size))
        yield pd.DataFrame([(f"{root}/{n}", s) for n, s in done], columns=["path", "bytes"])

    joined = pages.join(sized_broadcast(revisits, BROADCAST_IDS), "page_id", "left").select("page_id", "url", "html", F.col("refers_to").cast("string"))
    return stored(joined.mapInPandas(write, "path string, bytes long"), "archives")


def members(file, start: int, end: int) -> Iterator[bytes]:
    """The uncompressed WARC records that start in bytes ``start`` to ``end`` of an open file."""
    at, data = start, b""  # data: the bytes from ``at`` on that are read but not used

    def more() -> bool:
        nonlocal data
        file.seek(at + len(data))
        read = file.read(_READ)
        data += read
        return bool(read)

    def skip(count: int) -> None:
        nonlocal at, data
        at, data = at + count, data[count:]

    while at < end:
        if len(data) < len(MAGIC) and not more() and len(data) < len(MAGIC):
            return
        found = data.find(MAGIC)
        if found < 0:
            skip(len(data) - len(MAGIC) + 1)
            continue
        skip(found)
        if at >= end:
            return
        unpacker, parts, used, ahead = zlib.decompressobj(31), [], 0, data
        try:
            while not unpacker.eof:
                if not ahead:
                    file.seek(at + used)
                    ahead = file.read(_READ)
                    if not ahead:
                        break
                parts.append(unpacker.decompress(ahead))
                used += len(ahead)
                ahead = b""
                if sum(map(len, parts[:9])) >= 5 and not b"".join(parts[:9]).startswith(b"WARC/"):
                    break
        except zlib.error:
            parts = []
        whole = b"".join(parts)
        if unpacker.eof and whole.startswith(b"WARC/"):
            yield whole
            at, data = at + used - len(unpacker.unused_data), unpacker.unused_data
        else:
            skip(1)


def parse(whole: bytes) -> tuple:
    """(page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload) of a record."""
    head, _, rest = whole.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)[1])
        digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    else:
        size, digest = len(payload), payload_digest(payload)
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], size, digest, number("WARC-Refers-To"), payload


def read_archives(archives: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """The records of ``archives`` (path, bytes), read in ranges of ``split_bytes``.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit), ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``refers_to`` (of a revisit) and ``payload`` (null
    for a revisit).
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    ranges = stored(archives.select("path", starts.alias("start")), "ranges")
    ranges = ranges.repartition(max(1, ranges.count()), "path", "start")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
        for batch in batches:
            for path, start in batch.itertuples(index=False):
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_file(name) as file:
                    for whole in members(file, start, start + split_bytes):
                        rows.append(parse(whole))
                        size += len(whole)
                        if size >= 1 << 23:
                            yield _frame(rows, columns)
                            rows, size = [], 0
                yield _frame(rows, columns)

    return ranges.mapInPandas(
        read,
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary",
    )


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    # An ordinary column with gaps would hold large ids as rounded doubles.
    refers_to = pd.array([row[columns.index("refers_to")] for row in rows], "Int64")
    return pd.DataFrame(rows, columns=columns).assign(refers_to=refers_to)
