"""A shard cut by distances to the anchor gives the same decisions as the whole one."""

import random

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import repeats as R
from skyledger.llm.substring_dedup import fm_classes
from skyledger.llm.suffix_dedup import suffix_classes


def removed(shards, what, index, later_only):
    out = set()
    for shard in shards:
        for runs in R._decided(shard, what, index, later_only):
            for row, first, count in zip(*(c.to_pylist() for c in runs.columns)):
                out |= {(row, first + i) for i in range(count)}
    return out


@pytest.mark.parametrize("what, index, later_only", [(R.Windows(60, 12, False), suffix_classes, False), (R.Windows(13, 5, True), fm_classes, True)])
def test_bands_decide_alike(what, index, later_only):
    rng = random.Random(3)
    passage = " ".join(str(rng.randrange(1000)) for _ in range(30))
    around = lambda: " ".join(str(rng.randrange(1000)) for _ in range(rng.randrange(9)))
    texts = [f"{around()} {passage} {around()}" for _ in range(40)] + [passage] * 5 + ["", "short"]
    keys = pa.array(range(len(texts)))
    listed = pa.RecordBatch.from_pydict({R.ROW: keys, R.TEXT: pa.array(texts)})
    anchors = [[] for _ in texts]
    for found in R._anchor_rows(what)(iter([listed])):
        for anchor, row in zip(*(c.to_pylist() for c in found.columns)):
            anchors[row].append(anchor)
    texts = pa.RecordBatch.from_pydict({R.ROW: keys, R.ID: keys, R.TEXT: pa.array(texts), "anchors": pa.array(anchors, pa.list_(pa.int64()))})
    fragments = pa.Table.from_batches(R._fragment_rows(what)(iter([texts]))).sort_by([("anchor", "ascending"), ("content", "ascending")])
    shard = R._without_copies(fragments.combine_chunks().to_batches()[0])
    whole = removed([shard], what, index, later_only)
    assert len(whole) > 40 and list(R.in_bands(shard, what)) == [shard]
    filled = np.array([len(x.as_py()) > 0 for x in shard.column("fragment")])
    for limit in (1, 50, int(shard.column("count").to_numpy()[filled].sum()) // 2):
        bands = list(R.in_bands(shard, what, limit))
        assert len(bands) > 1 and removed(bands, what, index, later_only) == whole
        assert sum(int(np.sum(b.column("count").to_numpy())) for b in bands) == int(np.sum(shard.column("count").to_numpy()))
