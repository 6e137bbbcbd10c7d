"""The trie of conversations against one built turn by turn in plain Python."""

import hashlib
import random
from collections import defaultdict

from skyledger.llm.prefix_trie import prefix_trie


def brute_force(conversations):
    members = defaultdict(list)
    for i, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((i, len(turns)))
    out = []
    for node, inside in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = {x for x in below if len(x) == len(node) + 1}
        leaves = sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(i) for i, n in sorted(inside) if n == len(node))
        parent = min(members[node[:-1]])[0] if node else None
        out.append((min(inside)[0], len(node), parent, len(inside), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_equals_a_trie_built_turn_by_turn(spark):
    rng = random.Random(6)
    # Made-up turns; few different ones, so that conversations part at every place of a block.
    said = [("user", "hello"), ("user", "é"), ("", ""), ("assistant", "long " * 5000)]
    rows = [(i, tuple(rng.choices(said, [8, 1, 1, 1], k=rng.choice([0, 1, 3, 4, 5, 8, 9, 13])))) for i in range(150)]
    rows += [(200 + i, (("user", "hello"),) * 6) for i in range(300)] + [(990, (("userh", "ello"),)), (1000, (("user", "hello"),) * 12)]
    table = [(i, list(turns), 1, "x") for i, turns in rows if turns] + [(i, None, 1, "x") for i, turns in rows if not turns]
    table += [(600, [(None, None), None], 1, "x"), (None, [("user", "hello")], 1, "x")]
    rows.append((600, (("", ""), ("", ""))))
    df = spark.createDataFrame(table, "conv_id long, turns array<struct<role string, text string>>, depth int, node string").repartition(3)
    assert sorted(map(tuple, prefix_trie(df).collect()), key=repr) == brute_force(rows)
    assert prefix_trie(df.where("false")).count() == 0
