"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back."""
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lowest_labels(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links, and the smallest node that each is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if np.array_equal(new, label):
            return nodes, nodes[label]
        label = new


def _contracted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links that a task holds by a star around each component's smallest node."""
    for part in parts:
        nodes, label = lowest_labels(part["a"].to_numpy(), part["b"].to_numpy())
        yield pd.DataFrame({"a": nodes, "b": label})[nodes != label]


def _star(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step; ``a`` is larger than ``b`` in every link."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
    return small.select("link.*").where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it is connected with: (node, component).

    ``links`` has two long columns without nulls.  Every step is stored, so a lost executor costs
    one step.  Nodes with many links are split by adaptive execution's skewed joins.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b")
    links = stored(links.mapInPandas(_contracted, "a long, b long").distinct(), "links")
    mark = None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == mark or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark, links = state, stored(_star(links), "links")
