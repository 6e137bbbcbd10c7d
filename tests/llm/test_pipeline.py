"""Each stage from documents to packed sequences on made-up rows with gaps, copies and clashing names."""

import random

import pytest

import corpus_pipeline as P


@pytest.fixture()
def docs(spark, scratch):
    rng = random.Random(8)
    common = ["the", "of", "and", "to", "in", "a", "is", "that"]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 9)))
    prose = [" ".join(word() for _ in range(200)) for _ in range(12)]
    passage = " ".join(word() for _ in range(120))
    rows = [(i, t, "en", "web", len(t), i) for i, t in enumerate(prose)]
    rows += [(20, prose[0], "en", "web", 1, 0), (21, prose[1] + " more", None, None, 1, None), (3, prose[3], "en", "web", 1, 3)]
    rows += [(30, prose[4][:500] + passage, "en", "books", 1, 0), (31, prose[5][:300] + " " + passage, "en", None, 1, 0)]
    rows += [(40, None, None, None, None, None), (41, "", "en", "web", 0, 0), (None, prose[6] + " no id", "en", "web", 1, 0), (42, "junk " * 100, "en", "web", 1, 0)]
    path = f"{scratch}/docs"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, kept_id int").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_stages_in_order(spark, scratch, docs):
    after = {}
    for number, (name, stage) in enumerate(P.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        columns, docs = docs.columns, spark.read.parquet(f"{scratch}/{number}")
        after[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    ids = {name: sorted((r.doc_id for r in rows), key=str) for name, rows in after.items()}
    assert not {40, 41, 42} & set(ids["quality rules"]) and {0, 20, 21, None} <= set(ids["quality rules"])
    assert ids["near-duplicates"] == sorted([*range(12), 30, 31, None], key=str)
    assert ids["repeated passages"] == ids["near-duplicates"]
    assert sum(len(r.text) for r in after["repeated passages"]) < sum(len(r.text) for r in after["near-duplicates"]) - 400
    assert set(ids["packing"]) == set(ids["source mix"]) <= set(ids["near-duplicates"])
    assert all(r.offset + r.length <= 2048 for r in after["packing"])


def test_every_stage_takes_an_empty_table(spark, scratch, docs):
    docs.where("false").write.parquet(f"{scratch}/empty")
    empty = spark.read.parquet(f"{scratch}/empty")
    assert not any(stage(spark, empty, scratch).count() for _, stage in P.STAGES)
