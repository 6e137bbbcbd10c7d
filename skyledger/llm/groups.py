"""Joining rows with one row per group, when a few groups may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large if it holds more than this share of all rows, so there are fewer than its inverse.
LARGE_SHARE = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left join of stored ``rows`` with ``groups``, which has one row per ``key`` and the group's ``size``.

    Large groups are joined by broadcast, where the rows lie; ``total`` bounds their number.  The
    others are joined by a shuffle, without a key that could overload a task.  Rows without a key
    match nothing.
    """
    large = F.broadcast(groups.where(F.col(size) > total * LARGE_SHARE))
    others = groups.where(F.col(size) <= total * LARGE_SHARE)
    more = [F.lit(None).cast(f.dataType).alias(f.name) for f in groups.schema if f.name != key]
    keyed = rows.where(F.col(key).isNotNull())
    out = keyed.join(large, key).unionByName(keyed.join(large, key, "left_anti").join(others, key, "left"))
    return out.unionByName(rows.where(F.col(key).isNull()).select("*", *more))
