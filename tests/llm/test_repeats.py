"""Removal of repeated byte strings and word runs, against brute force over made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from skyledger.llm.substring_dedup import drop_seen_word_runs
from skyledger.llm.suffix_dedup import drop_repeated_bytes


def made_up_texts(rng, words, passages):
    shared = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 40))) for _ in range(passages)]
    texts = [None, "", " ", "é", "one", "\n\t ", "aaaa" * 30, "ab " * 50]
    for _ in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.5 else " ".join(rng.choice(words) for _ in range(rng.randint(1, 12))) for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += rng.sample(texts, 12)
    return texts


def stored(spark, scratch, rows):
    path = f"{scratch}/docs.parquet"
    spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("size,gram", [(12, 4), (30, 9)])
def test_bytes(spark, scratch, size, gram):
    rng = random.Random(size)
    texts = made_up_texts(rng, ["aé", "b", "cat", "dog", "ß", "xyzzy"], 5)
    ids = [*range(len(texts) - 3), 5, 5, None]
    docs = stored(spark, scratch, [(i, t, "clash") for i, t in zip(ids, texts)])
    seen = Counter()
    for t in texts:
        b = (t or "").encode()
        seen.update(b[i : i + size] for i in range(len(b) - size + 1))
    expected = Counter()
    for i, t in zip(ids, texts):
        b = (t or "").encode()
        gone = [False] * len(b)
        for j in range(len(b) - size + 1):
            if seen[b[j : j + size]] > 1:
                gone[j : j + size] = [True] * size
        kept = bytes(c for c, g in zip(b, gone) if not g)
        runs = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        expected[i, len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest()] += 1
    got = drop_repeated_bytes(docs, size, gram).drop("kept_text").collect()
    assert Counter(tuple(r) for r in got) == expected
    assert sum(r.n_removed > 0 for r in got) > 20


@pytest.mark.parametrize("size,gram", [(5, 2), (13, 5)])
def test_words(spark, scratch, size, gram):
    rng = random.Random(size)
    texts = made_up_texts(rng, ["aé", "b", "cat", "dog", "ß", "xyzzy", "A", "b."], 5)
    ids = [*range(len(texts) - 3), 5, 5, None]
    docs = stored(spark, scratch, [(i, t, "clash") for i, t in zip(ids, texts)])
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = defaultdict(lambda: float("inf"))
    for i, w in zip(ids, words):
        for j in range(len(w) - size + 1):
            key = tuple(w[j : j + size])
            first[key] = min(first[key], float("inf") if i is None else i)
    expected = Counter()
    for i, w in zip(ids, words):
        gone = [False] * len(w)
        for j in range(len(w) - size + 1):
            if first[tuple(w[j : j + size])] < (float("inf") if i is None else i):
                gone[j : j + size] = [True] * size
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        expected[i, len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    got = drop_seen_word_runs(docs, size, gram).drop("kept_text").collect()
    assert Counter(tuple(r) for r in got) == expected
    assert sum(r.n_removed > 0 for r in got) > 10


def test_no_rows(spark, scratch):
    docs = stored(spark, scratch, [])
    assert drop_repeated_bytes(docs).count() == 0
    assert drop_seen_word_runs(docs).count() == 0
