"""Exact copies against grouping by text in plain Python."""

import random
from collections import defaultdict

from skyledger.llm import exact_dedup


def test_copies(spark, scratch, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BIT_WORDS", 4)
    rng = random.Random(5)
    long_text = "a long text é" * 20_000
    texts = [None, "", " ", "a", "b", "A", long_text, long_text + "x", long_text[:-1] + "x", "x" * 64 + "a", "x" * 64 + "b"]
    rows = [(i, rng.choice(texts), "g", 1) for i in range(300)] + [(300 + i, f"text {i}", "g", 1) for i in range(300)]
    rows += [(900 + i, "hot", None, 1) for i in range(400)] + [(5, "again", "g", 1)] * 2 + [(None, "a", "g", 1), (None, "no id", "g", 1)]
    path = f"{scratch}/docs"
    spark.createDataFrame(rows, "doc_id long, text string, content string, group_size int").repartition(4).write.parquet(path)
    docs = spark.read.parquet(path)
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = sorted(((i, c, largest[t or ""], len(groups[t or ""]), i == largest[t or ""]) for i, t, c, _ in rows), key=repr)
    got = exact_dedup.find_copies(docs, ["doc_id", "content"]).select("doc.*", "keep_id", "group_size", "kept")
    assert sorted(map(tuple, got.collect()), key=repr) == expected
    assert exact_dedup.find_copies(docs.where("false")).count() == 0
