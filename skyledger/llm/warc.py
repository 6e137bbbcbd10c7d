"""Writing and reading web archives (WARC 1.1, one gzip member per record) with Spark's own files.

Both directions go through Spark's text source, so archives can lie in any store that Spark reaches.
The writer ends each line of the text source with the zero byte that ends every gzip member below
16 MB, so the files are plain WARC archives.  The reader splits files at the gzip magic number: each
task scans its byte range for it and owns the members that start inside.  The magic can also
occur by chance inside a member, so a candidate counts only if it decodes to a WARC header, and a
member is continued over the next candidates until it is complete.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.components import stored

MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An empty gzip member.  It follows members whose last byte isn't zero, and readers skip it.
EMPTY = zlib.compress(b"", wbits=31)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool) -> bytes:
    """One WARC record as a gzip member that ends with a zero byte."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if is_revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(4, wbits=31)
    member = packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()
    return member if member[-1] == 0 else member + EMPTY


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            rows = batch.slice(at, 200).to_pylist()
            members = [record(r["page_id"], r["url"], (r["html"] or "").encode(), r["response"], r["is_revisit"])[:-1] for r in rows]
            yield pa.record_batch([pa.array(members, pa.binary())], names=["value"])


def write_warc(pages: DataFrame, path: str) -> None:
    """Write a record per page: ``page_id``, ``url`` and ``html`` (null: empty) in UTF-8.

    Of pages with equal payloads, the one with the largest id is stored as a response and the others
    as revisits of it.  Rows that repeat that id are responses too.  Without any id, all are responses.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha2(payload, 256).alias("same"))
    largest = keyed.groupBy("same").agg(F.max("page_id").alias("response"))
    rows = keyed.join(largest, "same").select("page_id", "url", "html", "response", F.coalesce(~F.col("page_id").eqNullSafe(F.col("response")), F.lit(False)).alias("is_revisit"))
    rows.mapInArrow(_records, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def parse(member: bytes) -> dict | None:
    """The fields of an unpacked WARC record."""
    head, _, block = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = block[: int(fields.get("Content-Length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    revisit = fields.get("WARC-Type") == "revisit"
    stated = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields.get("WARC-Type"),
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": int(stated[1]) if revisit and stated else len(payload),
        "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") if revisit else digest(payload),
        "payload": None if revisit else payload,
    }


FIELDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
#: Flags of a gzip header: none, an extra field, a file name.
GZIP_FLAGS = (0, 4, 8)
PLACE = "file string, split long, number long, piece binary"


class Members:
    """Puts candidates together to members.  ``loose`` gets the pieces whose member starts or ends elsewhere."""

    def __init__(self) -> None:
        self.records: list[dict] = []
        self.loose: list[tuple] = []
        self.restart()

    def restart(self) -> list[tuple]:
        held = getattr(self, "held", [])
        self.held, self.unpack, self.content = [], zlib.decompressobj(31), b""
        return held

    def end(self) -> None:
        """The next piece doesn't follow the last one."""
        self.loose += self.restart()

    def add(self, *place_and_piece) -> None:
        """Take the bytes from one magic number up to the next: (file, split, number, piece)."""
        queue = [place_and_piece]
        while queue:
            self.held.append(queue.pop())
            if not self.extended(self.held[-1][-1]):
                # The first piece held starts no member, but a later one may.
                first, *others = self.restart()
                self.loose.append(first)
                queue += reversed(others)

    def extended(self, piece: bytes) -> bool:
        """Unpack a further piece.  False if this shows that no member of an archive started."""
        if len(self.held) == 1 and len(piece) > 3 and piece[3] not in GZIP_FLAGS:
            return False
        try:
            self.content += self.unpack.decompress(piece)
        except zlib.error:
            return False
        if self.unpack.eof:
            if self.content.startswith(b"WARC/"):
                self.records.append(parse(self.content))
            elif self.content:
                return False
            self.restart()
            return True
        return self.content[:5] == b"WARC/"[: len(self.content)]


def _scan(payloads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(found: Members) -> pa.RecordBatch:
        empty = dict.fromkeys(SCHEMA.names)
        unwanted = {} if payloads else {"payload": None}
        out = [empty | r | unwanted for r in found.records] + [empty | dict(zip(("file", "split", "number", "piece"), x)) for x in found.loose]
        found.records, found.loose = [], []
        return pa.RecordBatch.from_pylist(out, SCHEMA)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, source = Members(), None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                for file, split, number, value in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    if source != (file, split):
                        found.end()
                        source = file, split
                        if split == 0:
                            continue  # what stands before a file's first magic number
                    found.add(file, split, number, MAGIC + value)
                yield rows(found)
        found.end()
        yield rows(found)

    return scan


SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("file", pa.string()), ("split", pa.int64()), ("number", pa.int64()), ("piece", pa.binary())])


def _join_loose(pieces: pd.DataFrame) -> pd.DataFrame:
    """Members cut by a range's end: their pieces stand next to each other in the file."""
    found = Members()
    for split, number, piece in pieces.sort_values(["split", "number"])[["split", "number", "piece"]].itertuples(index=False):
        found.add("", split, number, bytes(piece))
    return pd.DataFrame(found.records, columns=SCHEMA.names[:7])


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the records of all archives in a folder.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``
    (SHA-1 in base32) and, if asked for, ``payload`` (null for revisits).  Size and digest are those
    of the payload; for a revisit, those of the response it refers to.  Members cut by the end of a
    task's byte range inside a chance magic number are rare; their pieces are joined by file.
    """
    lines = spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
    pieces = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("number"), F.col("value").cast("binary").alias("value"))
    scanned = stored(pieces.mapInArrow(_scan(payloads), f"{FIELDS}, {PLACE}"), "archive")
    names = SCHEMA.names[: 7 if payloads else 6]
    joined = scanned.where("piece is not null").select("file", "split", "number", "piece").groupBy("file").applyInPandas(_join_loose, FIELDS)
    return scanned.where("piece is null").select(*names).unionByName(joined.select(*names))
