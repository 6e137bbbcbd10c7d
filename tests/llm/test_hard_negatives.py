"""Hard negatives against scoring every pair of small made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from skyledger.llm import hard_negatives as H


def brute_force(rows, is_anchor):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    out = []
    for a in filter(is_anchor, usable):
        ranked = sorted(((-score(a, b), b) for b in usable if b != a))
        for p, positive in [x for x in ranked if usable[x[1]][0] == usable[a][0]][:5]:
            fits = [x for x in ranked if usable[x[1]][0] != usable[a][0] and -50 * p <= -100 * x[0] <= -95 * p]
            out += [(a, positive, rank + 1, b, -p, -s) for rank, (s, b) in enumerate(fits[:3])]
    return sorted(out)


def test_equals_scoring_all_pairs(spark, monkeypatch):
    # Small steps, so that intervals are compared with results already held, over several blocks of anchors.
    monkeypatch.setattr(H, "ANCHOR_BLOCK", 16)
    monkeypatch.setattr(H, "STEP_ROWS", 64)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 20))
    vectors = centres[rng.integers(0, 12, 600)] + 0.4 * rng.standard_normal((600, 20))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[50:60] = vectors[40]
    rows = [(i, i % 3, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(600, None, rows[0][2]), (610, 1, None), (620, 1, [None] * 20), (630, 2, [math.nan] * 20), (640, 2, [math.inf] * 20),
             (650, 0, [0.0] * 20), (660, 7, rows[0][2]), (None, 1, rows[0][2]), (670, 1, rows[1][2][:7]), (680, 1, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, anchor string").repartition(3)
    got = H.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 10 == 0)
    assert H.mine_hard_negatives(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_scores_lie_in_their_intervals():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-90, 90, (300, 70))
    planes = H.AnchorPlanes(vectors[:50])
    estimate, slack = planes.intervals(slice(0, 50), *H.one_bit_codes(vectors))
    assert (np.abs(estimate - vectors[:50] @ vectors.T) <= slack).all()
    assert np.median(slack / np.outer(planes.norm, planes.norm.mean() * np.ones(300))) < 0.35
