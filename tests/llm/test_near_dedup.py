"""Near-duplicate groups against a comparison of all pairs of made-up texts."""

import random
import re

import pyarrow as pa

from skyledger.llm.near_dedup import CROWDED, _sets_of_pairs, near_duplicates, without_near_duplicates
from skyledger.llm.textscan import BATCH_BYTES


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_components(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i in root}


def made_up(rng):
    words = [f"w{i}" for i in range(900)]
    texts = [None, "", " \n", "One", "one", "one two three four", "ONE two three four", "é"]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(6, 300))]
        for _ in range(rng.choice([1, 1, 2, 6, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components(spark, scratch):
    rows = made_up(random.Random(3))
    spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, kept string").repartition(3).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected_components(rows)
    assert all(r.kept == (i == r.component_id) and r.n_shingles == len(shingles(dict(rows)[i])) for i, r in got.items())
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, r in got.items() if r.kept}


def test_odd_tables(spark, scratch):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    assert near_duplicates(docs).count() == 4
    assert sorted(str(r.doc_id) for r in without_near_duplicates(docs).collect()) == ["1", "2", "None"]
    assert near_duplicates(docs.where("false")).count() == 0


def test_family_larger_than_a_region(spark, scratch):
    """All copies of one text belong to its group, also where they are too many to share a region."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(5000)]
    base = [rng.choice(words) for _ in range(300)]
    texts = [" ".join(base)]
    while len(texts) < 2 * CROWDED:
        copy = list(base)
        for at in rng.sample(range(300), rng.randint(5, 8)):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    own = shingles(texts[0])
    copies = {i for i, t in enumerate(texts) if 100 * len(own & (other := shingles(t))) >= 75 * len(own | other)}
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).write.parquet(f"{scratch}/docs")
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.read.parquet(f"{scratch}/docs")).collect()}
    assert len(copies) > 1.5 * CROWDED
    assert [i for i in copies if got[i] != 0] == []


def test_sets_of_a_long_text_with_many_partners_come_in_small_batches():
    text = " ".join(map(str, range(100_000)))
    pairs = [{"high": n, "low": 0} for n in range(1, 31)]
    column = pa.array([pairs, pairs[:1], []], pa.list_(pa.struct([("high", pa.int64()), ("low", pa.int64())])))
    rows = pa.record_batch([pa.array([text, "a few words", text]), column], names=["text", "pairs"])
    batches = list(_sets_of_pairs(5)([rows]))
    found = [(x["high"], len(x["shingles"])) for b in batches for x in b.to_pylist()]
    assert found == [(n, 8 * 99_996) for n in range(1, 31)] + [(1, 8)]
    assert max(b.num_rows for b in batches) * 8 * 99_996 <= BATCH_BYTES + 8 * 99_996
