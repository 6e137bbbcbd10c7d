"""The trie of conversation prefixes: where many conversations begin alike, and what sharing them saves.

Turns are hashed in a chain, so a digest stands for a whole beginning.  Conversations are grouped
by digests of blocks of several turns first; equal conversations count as one from the start.  Where
a block is the only one after its predecessor, all its turns have the same members, and its nodes
are listed as they are.  Turn boundaries are refined, by regrouping single turns, only in blocks
that have siblings.

Sums over subtrees need no walk through the tree.  Each node belongs to the conversation with its
smallest id; what a conversation owns is then the end of its path, and every subtree is a sum over
the conversations that pass through its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.components import stored
from skyledger.llm.groups import join_groups

#: Turns per block.
BLOCK = 4
#: Bytes of a digest.
WIDTH = 16
NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chained digests of each conversation's beginnings, from none of its turns to all."""
    for batch in batches:
        turns = batch.column(1)
        bounds = turns.offsets.to_numpy()
        role, text = (x.cast(pa.binary()).fill_null(b"").to_pylist() for x in (turns.values.field(0), turns.values.field(1)))
        paths, before = [], []
        for first, last in zip(bounds[:-1], bounds[1:]):
            digest = bytes(WIDTH)
            path, sizes = [digest], [0, 0]
            for r, t in zip(role[first:last], text[first:last]):
                digest = hashlib.blake2b(b"%b%d %b%b" % (digest, len(r), r, t), digest_size=WIDTH).digest()
                path.append(digest)
                sizes.append(len(t))
            paths.append(b"".join(path))
            before.append(np.cumsum(sizes))
        yield pa.record_batch([batch.column(0), pa.array(paths, pa.binary()), pa.array([x[:-1] for x in before], pa.list_(pa.int64())), pa.array([x[-1] for x in before], pa.int64())], names=["conv_id", "path", "before", "total"])


def _digests(path: str, first: Column, count: Column) -> Column:
    return F.substring(path, first * WIDTH + 1, count * WIDTH)


def _by_node(contents: DataFrame, **sums: tuple) -> DataFrame:
    """Aggregate columns of distinct conversations over all that pass through each node.

    ``sums`` maps a result to (aggregate, column).  Returns ``node``, ``parent``, ``depth``, ``before``
    (bytes of text before the node's last turn) and the results.
    """
    turns = F.size("before") - 1
    blocks = F.explode(F.sequence(F.lit(0), F.ceil(turns / BLOCK).cast("int"))).alias("number")
    cut = contents.select("*", blocks).withColumn("depth", F.greatest(F.lit(0), (F.col("number") - 1) * BLOCK + 1))
    cut = cut.withColumn("length", F.least(F.when(F.col("number") == 0, 1).otherwise(BLOCK), turns - F.col("depth") + 1))
    cut = cut.select(
        F.when(F.col("depth") > 0, _digests("path", F.col("depth") - 1, F.lit(1))).alias("above"),
        _digests("path", F.col("depth"), F.col("length")).alias("block"),
        F.slice("before", F.col("depth") + 1, F.col("length")).alias("before"),
        "depth",
        *{c for _, c in sums.values()},
    )
    grouped = cut.groupBy("above", "block", "before", "depth").agg(*(how(c).alias(name) for name, (how, c) in sums.items()))
    blocks = stored(grouped, "blocks")
    only = blocks.groupBy("above").agg(F.count("*").alias("siblings"), F.min("block").alias("block")).where("siblings = 1")
    told = blocks.join(only.select("block", F.lit(True).alias("only")), "block", "left")
    place = F.explode(F.sequence(F.lit(0), F.size("before") - 1)).alias("at")
    nodes = told.select("*", place).select(
        "only",
        _digests("block", F.col("at"), F.lit(1)).alias("node"),
        F.when(F.col("at") == 0, F.col("above")).otherwise(_digests("block", F.col("at") - 1, F.lit(1))).alias("parent"),
        (F.col("depth") + F.col("at")).cast("long").alias("depth"),
        F.get("before", F.col("at")).alias("before"),
        *sums,
    )
    refined = nodes.where("only is null").groupBy("node", "parent", "depth", "before").agg(*(how(name).alias(name) for name, (how, _) in sums.items()))
    return nodes.where("only").drop("only").unionByName(refined)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ids that end at one node, each as one text."""
    for batch in batches:
        node, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        new = [i for i in range(len(node)) if i == 0 or node[i] != node[i - 1]]
        yield pa.record_batch(
            [pa.array([node[i] for i in new], pa.binary()), pa.array([ids[i] for i in new], pa.int64()), pa.array([",".join(map(str, ids[a:b])) for a, b in zip(new, [*new[1:], len(ids)])], pa.string())],
            names=["node", "first", "ids"],
        )


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the runs of each node one after another; only the hash's state is held."""
    open_node, state = None, None
    row = lambda: pa.record_batch([pa.array([open_node], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])
    for batch in batches:
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node == open_node:
                state.update(b"," + ids.encode())
                continue
            if state:
                yield row()
            open_node, state = node, hashlib.sha256(ids.encode())
    if state:
        yield row()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """List the distinct beginnings of conversations as the nodes of a tree.

    ``conversations`` has ``conv_id``, a different one in each row, and ``turns``, an array of structs
    of role and text.  Null roles and texts are empty, and null turns hold both; a null array has no
    turns.  Rows without an id are left out; other columns are ignored.  Without rows there is no root.

    Returns a row per node: ``conv_id`` (the smallest of its members, the conversations that begin
    so), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in its subtree), ``saved_tokens`` (UTF-8 bytes of last texts times the members
    beyond the first, summed over the subtree) and ``ends_sha256`` (of the comma-joined ids of the
    members that end there).
    """
    turns = F.transform(F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)), lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns"))
    paths = stored(rows.mapInArrow(_paths, "conv_id long, path binary, before array<long>, total long"), "paths")
    end = F.substring("path", F.octet_length("path") - WIDTH + 1, F.lit(WIDTH))
    contents = paths.groupBy("path", "before", "total").agg(F.count("*").alias("copies"), F.min("conv_id").alias("conv_id"))
    contents = stored(contents.withColumn("read", F.col("copies") * F.col("total")), "contents")

    nodes = stored(_by_node(contents, n_convs=(F.sum, "copies"), conv_id=(F.min, "conv_id"), read=(F.sum, "read")), "nodes")
    parents = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(parents, "node", "left").fillna(0, ["n_children"]), "nodes")

    owned = nodes.groupBy("conv_id").agg(F.min("before").alias("owned_from"))
    leaves = nodes.where("n_children = 0").select("node", F.lit(1).cast("long").alias("leaf"))
    weighed = contents.withColumn("node", end).join(leaves, "node", "left").join(owned, "conv_id", "left")
    weighed = weighed.select("path", "before", F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce(F.col("total") - F.col("owned_from"), F.lit(0)).alias("own"))
    below = _by_node(weighed, n_leaves=(F.sum, "leaf"), own=(F.sum, "own")).select("node", "n_leaves", "own")

    ends = paths.select(end.alias("node"), "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    runs = ends.mapInArrow(_joined_ids, "node binary, first long, ids string").repartition("node").sortWithinPartitions("node", "first")
    members = runs.select("node", "ids").mapInArrow(_hashed_ids, "node binary, ends_sha256 string")

    above = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    named = join_groups(nodes, above, "parent", "siblings", nodes.count())
    whole = named.join(below, "node").join(owned, "conv_id").join(members, "node", "left")
    all_bytes = F.col("read") - F.col("n_convs") * F.col("before")
    once = F.col("own") + F.col("owned_from") - F.col("before")
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (all_bytes - once).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
    )
