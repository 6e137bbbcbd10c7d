"""Round trips of web archives through small byte ranges, with made-up pages."""

import glob
import gzip
import random

from skyledger.llm import warc


def test_round_trip(spark, scratch):
    rng = random.Random(1)
    pages = [(i, f"http://a.example/{i}", "".join(chr(rng.choice([10, 65, 233, 8364, 128512])) for _ in range(rng.choice([0, 5, 900])))) for i in range(300)]
    pages += [(i, None, pages[i % 7][2]) for i in range(300, 420)] + [(420, "x\r\ny", None), (None, "u", "<p>"), (5, "u", "<p>"), (5, "u", "<p>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{scratch}/pages")
    warc.write_warc(spark.read.parquet(f"{scratch}/pages"), f"{scratch}/warc")
    raw = [gzip.open(f).read() for f in glob.glob(f"{scratch}/warc/part-*")]
    assert sum(x.count(b"WARC/1.1\r\n") for x in raw) == len(pages)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    got = warc.read_warc(spark, f"{scratch}/warc").collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    payloads = [(i, (h or "").encode()) for i, _, h in pages]
    largest = {}
    for i, p in payloads:
        largest[p] = max(largest.get(p, -1), -1 if i is None else i)
    expected = sorted((str(i), len(p), warc.digest(p), "response" if i == largest[p] else "revisit", None if i == largest[p] else largest[p]) for i, p in payloads)
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == expected
    assert {r.page_id: bytes(r.payload) for r in got if r.record_type == "response"} == {v: k for k, v in largest.items()}


def test_magic_inside_members(spark, scratch):
    """Stored (uncompressed) members keep the magic numbers of their payload, wherever ranges are cut."""
    import os
    import zlib

    os.makedirs(f"{scratch}/warc")
    payloads = [warc.MAGIC * 3 + bytes([i]) * 40 + warc.MAGIC for i in range(40)]
    with open(f"{scratch}/warc/a.warc", "wb") as out:
        for i, p in enumerate(payloads):
            block = b"HTTP/1.1 200 OK\r\n\r\n" + p
            packer = zlib.compressobj(0, wbits=31)
            text = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {len(block)}\r\n\r\n".encode()
            out.write(packer.compress(text + block + b"\r\n\r\n") + packer.flush() + (warc.EMPTY if i % 5 == 0 else b""))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (37, 101, 100_000):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        got = {r.page_id: bytes(r.payload) for r in warc.read_warc(spark, f"{scratch}/warc").collect()}
        assert got == dict(enumerate(payloads))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
