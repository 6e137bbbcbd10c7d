"""Vector links and licence labels against direct computation on made-up rows."""

import re

import numpy as np

from skyledger.llm.license_scan import scan_licenses
from skyledger.llm.vector_dedup import GraphSearch, near_duplicate_vectors


def test_vectors(spark, scratch):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(500, 24))
    copies = np.concatenate([base[i] + rng.normal(size=(n, 24)) * 0.08 for i, n in ((3, 60), (7, 2), (9, 5), (11, 1))])
    rows = [(i, [float(v) for v in x], i % 3 if i < 500 else 0, "clash") for i, x in enumerate(np.concatenate([base, copies]))]
    rows += [(900, None, 0, ""), (901, [0.0] * 24, 0, ""), (902, [float("nan")] * 24, 0, ""), (903, rows[0][1], None, ""), (904, [1.0, None], 0, ""), (None, rows[0][1], 0, ""), (0, rows[0][1], 0, "")]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, row string").repartition(2).write.parquet(f"{scratch}/v")
    got = near_duplicate_vectors(spark.read.parquet(f"{scratch}/v"), GraphSearch(shard_size=60)).collect()
    fine = [(r[0], np.array(r[1]) / np.linalg.norm(r[1]), r[2]) for r in rows if r[0] is not None and r[0] < 900 and r[2] is not None]
    near = np.array([[k != j and a[2] == b[2] and a[1] @ b[1] >= 0.98 for k, b in enumerate(fine)] for j, a in enumerate(fine)])
    expected = {}
    for (i, _, _), n in zip(fine, near.sum(1)):
        expected.setdefault(i, []).append(n)
    found = {}
    for r in got:
        found.setdefault(r.vec_id, []).append(r.n_links)
    assert len(got) == len(rows)
    assert all(found[i] == [0] for i in (900, 901, 902, 903, 904, None))
    assert sum(sum(found[i]) for i in expected) >= 0.98 * near.sum() > 1000
    assert all(max(found[i]) <= max(expected[i]) for i in expected)
    groups = {r.vec_id: r.component_id for r in got}
    assert {groups[i] for i, row in enumerate(rows[500:560], 500)} == {3}
    assert near_duplicate_vectors(spark.read.parquet(f"{scratch}/v").where("false")).count() == 0


def test_large_groups_of_copies(spark, scratch):
    """Neither equal nor nearly equal vectors of one group have to fit into one task."""
    rng = np.random.default_rng(4)
    one, other = rng.normal(size=(2, 16))
    near = other + rng.normal(size=(5000, 16)) * 0.01
    rows = [(i, one.tolist(), 0) for i in range(60_000)] + [(i, x.tolist(), 0) for i, x in enumerate(near, 60_000)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{scratch}/v")
    got = near_duplicate_vectors(spark.read.parquet(f"{scratch}/v")).groupBy("component_id", "n_links").count().collect()
    assert sorted(map(tuple, got)) == [(0, 59_999, 60_000), (60_000, 4999, 5000)]


def test_licenses(spark):
    texts = {
        0: "x Released under the MIT License. y",
        1: "Licensed under CC BY-NC 4.0. cc by cc-BY",
        2: "licensed under the GNU General Public Licence, version 3",
        3: "the license under which the MIT work was released",
        4: "All rights\nreserved. Licensed under the new Apache License, Version 2.0 Ä",
        5: None,
        6: "",
    }
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, row int")).collect()}
    assert [got[i].found for i in range(7)] == [["mit"], ["cc-by-nc"], [], [], ["apache-2.0"], [], []]
    assert [got[i].base for i in range(7)] == [[], ["cc-by"], [], [], ["reserved"], [], []]
    assert (got[1].n_base, got[1].first_word, got[1].last_word) == (3, 2, 9)
    for i, t in texts.items():
        assert got[i].n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()))
        assert 0 <= got[i].score <= 1
