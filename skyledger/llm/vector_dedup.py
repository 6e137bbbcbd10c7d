"""Near-duplicate embeddings by search in pruned neighbour graphs.

Vectors of one label are dealt to cluster shards, each to its nearest centre and to every other
centre that is almost as near, so the shards overlap.  Each shard links its vectors to near and a few
far ones and prunes links that a shorter way makes needless.  The lists that a vector gets in its
shards are united.  Then every vector is searched in its home shard: a greedy walk from the medoid
and the vector's own links give the starts, and the search spreads through all vectors within range.
Every pair is verified in double precision.  An audit compares a bounded sample of vectors with all
others; if links are missing, the shards are made to overlap more.

Equal vectors of a label are searched as one.  A dense group of near copies cannot be split by centres,
so shards that are still large are cut into blocks, and every two blocks are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components, lowest_labels, stored

#: Vectors that are searched together, and pairs whose cosines are computed together.
BLOCK, PAIRS = 256, 100_000


@dataclass(frozen=True)
class GraphSearch:
    """``shard_size`` vectors share a centre on average, unless that takes more than ``max_centres``.

    ``near`` and ``far`` candidates are considered for a vector's links and ``degree`` kept; a
    link goes if another leads there ``stretch`` times closer.  ``overlap`` is how much further
    than the nearest centre another may be, in cosine.  The audit takes ``audited`` vectors.  Shards of
    more than ``largest`` vectors are compared in blocks of about half as many.
    """

    cosine: float = 0.98
    shard_size: int = 1500
    max_centres: int = 20_000
    near: int = 32
    far: int = 8
    degree: int = 16
    stretch: float = 1.2
    overlap: float = 0.1
    largest: int = 4096
    audited: int = 200
    min_recall: float = 0.98


def unit_rows(column: pd.Series) -> np.ndarray:
    rows = np.stack(column.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def usable(vectors: pd.DataFrame) -> np.ndarray:
    """Which rows have a label, an id and a vector that is finite and not zero."""
    fine = (vectors["vec_id"].notna() & vectors["label"].notna() & vectors["embedding"].notna()).to_numpy()
    for i in np.flatnonzero(fine):
        row = np.array([np.nan if x is None else x for x in vectors["embedding"].iat[i]], np.float64)
        fine[i] = len(row) > 0 and np.isfinite(row).all() and np.any(row)
    return fine


def _usable_rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        part = part[usable(part)]
        yield pd.DataFrame({"row": part["row"], "vec_id": part["vec_id"].astype("int64"), "label": part["label"].astype("int64"), "size": [len(x) for x in part["embedding"]], "embedding": part["embedding"]})


def cluster_centres(vectors: DataFrame, search: GraphSearch) -> dict[tuple[int, int], np.ndarray]:
    """Centres for each label and vector length: a bounded sample of vectors without close neighbours."""
    total = vectors.count()
    every = max(search.shard_size, total // search.max_centres)
    sample = vectors.where(F.pmod(F.xxhash64("row", "vec_id"), F.lit(every)) == 0).orderBy("row").limit(2 * search.max_centres).toPandas()
    centres = {}
    for key, rows in sample.groupby(["label", "size"]) if len(sample) else ():
        found = unit_rows(rows["embedding"])
        close = np.tril(found @ found.T, -1).max(axis=1, initial=-1.0) > 0.8
        centres[key] = found[~close]
    return centres


def _dealt(centres: dict[tuple[int, int], np.ndarray], overlap: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for key, rows in part.groupby(["label", "size"]):
                if key not in centres:
                    yield rows.assign(shard=0, home=True)
                    continue
                near = unit_rows(rows["embedding"]) @ centres[key].T
                at, shard = np.nonzero(near >= near.max(axis=1, keepdims=True) - overlap)
                yield rows.iloc[at].assign(shard=shard, home=shard == near.argmax(axis=1)[at])

    return deal


def pruned_links(x: np.ndarray, search: GraphSearch) -> list[np.ndarray]:
    """Robustly pruned neighbour lists of unit vectors."""
    n, rng, out = len(x), np.random.default_rng(len(x)), []
    near = min(search.near, n - 1)
    for first in range(0, n, BLOCK):
        block = np.arange(first, min(n, first + BLOCK))
        closeness = x[block] @ x.T
        closeness[np.arange(len(block)), block] = -2
        nearest = np.argpartition(-closeness, near - 1, axis=1)[:, :near] if near else np.zeros((len(block), 0), int)
        options = np.concatenate([nearest, rng.integers(0, n, (len(block), search.far))], axis=1)
        distance = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(closeness, options, 1)))
        distance[options == block[:, None]] = np.inf
        between = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("bid,bjd->bij", x[options], x[options])))
        left, rows, picked = distance.copy(), np.arange(len(block)), []
        for _ in range(search.degree):
            best = left.argmin(axis=1)
            picked.append(np.where(np.isfinite(left[rows, best]), options[rows, best], -1))
            left[search.stretch * between[rows, best] <= distance] = np.inf
            left[rows, best] = np.inf
        out += [p[p >= 0] for p in np.stack(picked, 1)]
    return out


def _built(search: GraphSearch) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def build(shard: pd.DataFrame) -> pd.DataFrame:
        rows = shard["row"].to_numpy()
        links = pruned_links(unit_rows(shard["embedding"]), search)
        return pd.DataFrame({"row": rows, "links": [rows[x] for x in links]})

    return build


class Graph:
    """The united lists of a shard's vectors, as far as they lead to others in the shard."""

    def __init__(self, rows: np.ndarray, x: np.ndarray, links: pd.Series):
        self.x, place = x, pd.Index(rows)
        ends = place.get_indexer(np.concatenate(links.to_numpy()) if len(links) else [])
        starts = np.repeat(np.arange(len(rows)), links.str.len())
        starts, ends = starts[ends >= 0], ends[ends >= 0]
        starts, ends = np.concatenate([starts, ends]), np.concatenate([ends, starts])
        order = np.argsort(starts, kind="stable")
        self.ends, self.begin = ends[order], np.searchsorted(starts[order], np.arange(len(rows) + 1))

    def beyond(self, who: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (searcher, neighbour) pairs one link further."""
        count = self.begin[at + 1] - self.begin[at]
        ends = np.cumsum(count)
        return np.repeat(who, count), self.ends[np.arange(count.sum()) + np.repeat(self.begin[at] - (ends - count), count)]

    def cosine(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        parts = [np.einsum("ij,ij->i", self.x[a[i : i + PAIRS]], self.x[b[i : i + PAIRS]]) for i in range(0, len(a), PAIRS)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def walk(self, targets: np.ndarray, start: int) -> np.ndarray:
        """Greedy walks from ``start``, each to where no neighbour is closer to its target."""
        at = np.full(len(targets), start)
        best, busy = self.cosine(targets, at), np.arange(len(targets))
        while len(busy):
            who, ends = self.beyond(busy, at[busy])
            near = self.cosine(targets[who], ends)
            order = np.lexsort((near, who))
            last = order[np.flatnonzero(np.r_[who[order][1:] != who[order][:-1], True])] if len(order) else order
            last = last[near[last] > best[who[last]]]
            busy = who[last]
            at[busy], best[busy] = ends[last], near[last]
        return at

    def in_range(self, targets: np.ndarray, start: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (place in targets, vector) within range that spreading from the starts finds."""
        seen = np.zeros((len(targets), len(self.x)), bool)
        seen[np.arange(len(targets)), targets] = True
        who = np.arange(len(targets))
        who, at = np.r_[who, who], np.r_[targets, self.walk(targets, start)]
        found = [np.zeros((2, 0), np.int64), *self.fresh(targets, who[len(targets) :], at[len(targets) :], seen, cosine)]
        while len(who):
            new = self.fresh(targets, *self.beyond(who, at), seen, cosine)
            found += new
            who, at = new[0]
        return tuple(np.concatenate(found, axis=1))

    def fresh(self, targets: np.ndarray, who: np.ndarray, at: np.ndarray, seen: np.ndarray, cosine: float) -> list[np.ndarray]:
        key = np.unique((who * len(self.x) + at)[~seen[who, at]])
        who, at = np.divmod(key, len(self.x))
        seen[who, at] = True
        near = self.cosine(targets[who], at) >= cosine
        return [np.stack([who[near], at[near]])]


def _searched(search: GraphSearch) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def find(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("row")
        ids, x = shard["vec_id"].to_numpy(), unit_rows(shard["embedding"])
        graph = Graph(shard["row"].to_numpy(), x, shard["links"])
        medoid = int((x @ x.mean(axis=0)).argmax())
        home = np.flatnonzero(shard["home"].to_numpy())
        copies = shard["copies"].to_numpy()
        count, a, b = np.zeros(len(ids), np.int64), [ids], [ids]
        for first in range(0, len(home), BLOCK):
            targets = home[first : first + BLOCK]
            who, at = graph.in_range(targets, medoid, search.cosine)
            count[targets] = np.bincount(who, copies[at], len(targets))
            nodes, label = lowest_labels(np.r_[ids[targets[who]], ids[:1]], np.r_[ids[at], ids[:1]])
            a.append(nodes)
            b.append(label)
        nodes, label = lowest_labels(np.concatenate(a), np.concatenate(b))
        out = pd.DataFrame({"row": shard["row"], "n_links": count, "vec_id": ids, "label_id": label[np.searchsorted(nodes, ids)]})
        out["n_links"] = out["n_links"].where(shard["home"]).astype("Int64")
        return out

    return find


def lowest_across(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column of a link matrix is connected with."""
    low, high = left.copy(), right.copy()
    rows_left, columns_left = near.any(axis=1), near.any(axis=0)
    for start in range(len(left)):
        if not rows_left[start]:
            continue
        rows, reached, rows_in, columns_in = np.array([start]), np.zeros(0, int), [], []
        while len(rows):
            rows_left[rows] = False
            rows_in.append(rows)
            reached = np.flatnonzero(near[rows].any(axis=0) & columns_left)
            columns_left[reached] = False
            columns_in.append(reached)
            rows = np.flatnonzero(near[:, reached].any(axis=1) & rows_left)
        rows, reached = np.concatenate(rows_in), np.concatenate(columns_in)
        low[rows] = high[reached] = min(left[rows].min(), right[reached].min())
    return low, high


def _compared(search: GraphSearch) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(part: pd.DataFrame) -> pd.DataFrame:
        low, high = part["low"].iat[0], part["high"].iat[0]
        left, right = part[part["block"] == low], part[part["block"] == high]
        if not len(left) or not len(right):
            return part.assign(n_links=part["home"].map({True: 0}).astype("Int64"), label_id=part["vec_id"])[["row", "n_links", "vec_id", "label_id"]]
        near = unit_rows(left["embedding"]) @ unit_rows(right["embedding"]).T >= search.cosine
        if low == high:
            near &= left["row"].to_numpy()[:, None] != right["row"].to_numpy()
        labels = lowest_across(near, left["vec_id"].to_numpy(), right["vec_id"].to_numpy())
        counts = near @ right["copies"].to_numpy(), left["copies"].to_numpy() @ near
        sides = [pd.DataFrame({"row": side["row"], "n_links": pd.Series(n, side.index).where(side["home"]).astype("Int64"), "vec_id": side["vec_id"], "label_id": label}) for side, n, label in zip((left, right), counts, labels)]
        return sides[0] if low == high else pd.concat(sides)

    return compare


def compared_in_blocks(dealt: DataFrame, large: DataFrame, search: GraphSearch) -> DataFrame:
    """Compare all vectors of each large shard, two blocks at a time."""
    shard = ["label", "size", "shard"]
    blocks = F.ceil(F.col("n") / (search.largest / 2))
    rows = dealt.join(large, shard).withColumn("block", F.pmod(F.xxhash64("row"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    rows = rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return rows.groupBy(*shard, "low", "high").applyInPandas(_compared(search), "row long, n_links long, vec_id long, label_id long")


def exact_link_counts(vectors: DataFrame, sample: pd.DataFrame, cosine: float) -> dict[int, int]:
    """Links of a bounded sample of vectors to different ones, from a comparison with all vectors."""
    queries = {key: (rows["row"].to_numpy(), unit_rows(rows["embedding"])) for key, rows in sample.groupby(["label", "size"])}

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for key, rows in part.groupby(["label", "size"]):
                if key in queries:
                    near = queries[key][1] @ unit_rows(rows["embedding"]).T >= cosine
                    near &= queries[key][0][:, None] != rows["row"].to_numpy()
                    yield pd.DataFrame({"row": queries[key][0], "n": near @ rows["copies"].to_numpy()})

    return {r.row: r.n for r in vectors.mapInPandas(compare, "row long, n long").groupBy("row").agg(F.sum("n").alias("n")).collect()}


def near_duplicate_vectors(vectors: DataFrame, search: GraphSearch = GraphSearch()) -> DataFrame:
    """Link vectors of equal labels whose cosine is at least ``search.cosine``.

    Returns a row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept`` (it is that vector).  Rows without
    id or label, and vectors that are null, empty, zero or not finite, are linked with nothing.
    Repeated rows are vectors of their own with one id.  Vectors of different length are never
    compared.  Other columns are ignored.  ``vectors`` must be a stored table.
    """
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    fields = "row long, vec_id long, label long, size int, embedding array<double>"
    every = stored(rows.mapInPandas(_usable_rows, fields).withColumns({"code": F.xxhash64("embedding"), "code_2": F.xxhash64(F.lit(1), "embedding")}), "vectors")
    same = ["label", "size", "code", "code_2"]
    equal = stored(every.groupBy(*same).agg(F.min("row").alias("row"), F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    fields += ", copies long"
    fine = stored(every.select("row", "embedding").join(equal, "row").select("row", "vec_id", "label", "size", "embedding", "copies"), "single-vectors")
    centres = cluster_centres(fine, search)
    sample = fine.orderBy(F.xxhash64("row")).limit(search.audited).toPandas()
    exact = exact_link_counts(fine, sample, search.cosine)
    overlap = search.overlap
    while True:
        dealt = stored(fine.mapInPandas(_dealt(centres, overlap), f"{fields}, shard int, home boolean"), "shards")
        shard = ["label", "size", "shard"]
        large = stored(dealt.groupBy(*shard).agg(F.count("*").alias("n")).where(F.col("n") > search.largest), "large-shards")
        small = dealt.join(large, shard, "left_anti")
        lists = small.select(*shard, "row", "embedding").groupBy(*shard).applyInPandas(_built(search), "row long, links array<long>")
        united = lists.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))
        found = small.join(united, "row").groupBy(*shard).applyInPandas(_searched(search), "row long, n_links long, vec_id long, label_id long")
        found = stored(found.union(compared_in_blocks(dealt, large, search)), "vector-links")
        counts = found.where("n_links is not null").groupBy(F.col("row").alias("of_row")).agg(F.sum("n_links").alias("n_links"))
        audited = {r.of_row: r.n_links for r in counts.where(F.col("of_row").isin([int(r) for r in sample["row"]])).collect()} if len(sample) else {}
        if sum(min(audited[r], n) for r, n in exact.items()) >= search.min_recall * sum(exact.values()) or overlap > 2:
            break
        overlap *= 2
    counts = equal.join(counts, F.col("row") == F.col("of_row")).select(*same, F.col("vec_id").alias("low_id"), (F.col("n_links") + F.col("copies") - 1).alias("n_links"))
    counts = stored(every.select(F.col("row").alias("of_row"), "vec_id", *same).join(counts, same).select("of_row", "vec_id", "low_id", "n_links"), "link-counts")
    copied = counts.where("vec_id != low_id").select("vec_id", "low_id")
    groups = connected_components(found.where("vec_id != label_id").select("vec_id", "label_id").union(copied))
    out = rows.select("row", "vec_id").join(counts.drop("vec_id"), F.col("row") == F.col("of_row"), "left").join(groups, F.col("vec_id") == F.col("node"), "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
