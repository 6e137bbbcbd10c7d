"""Documents with equal texts, found by progressively finer groups, as DataFrame expressions.

Texts are grouped by length and the hash of their first characters, then by a hash of the whole.
The first pass reads lengths and beginnings; a bit set of fixed size remembers the groups that hold
two texts or more.  The second pass hashes a text in full only if its group is among them.
Nothing but ids and hashes is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.components import stored
from skyledger.llm.groups import join_groups

#: Characters of a text that the first grouping looks at.
PREFIX = 64
#: 64-bit words of the bit set: 2 MB.  Where bits are shared, a text is hashed in full for nothing, no more.
BIT_WORDS = 1 << 18


def _first_group(text: Column) -> Column:
    return F.xxhash64(F.octet_length(text), F.left(text, F.lit(PREFIX)))


def _bit_set(groups: DataFrame) -> Column:
    """The ``group`` hashes of a table as an array of bits, brought along as one value."""
    place = F.pmod("group", F.lit(64 * BIT_WORDS))
    bits = groups.select((place / 64).cast("long").alias("word"), F.expr(f"shiftleft(1L, cast(pmod(`group`, {64 * BIT_WORDS}) % 64 as int))").alias("bits"))
    every = groups.sparkSession.range(BIT_WORDS).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = every.unionByName(bits).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]).scalar()


def find_copies(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Tell which documents have equal texts, and which one of each group stays.

    ``docs`` is a stored table with ``doc_id`` and ``text``.  Returns a row per input row: ``doc`` (the
    columns named by ``carry``, else the id alone, as a struct, so no names clash), ``keep_id`` (the
    largest id of the group), ``group_size`` and ``kept``.  A null text equals an empty one.  A row
    without an id stays only if its whole group has none.  Of rows that repeat an id and text, each
    is marked as kept, for they can't be told apart.
    """
    text = F.coalesce("text", F.lit(""))
    seen = docs.select(_first_group(text).alias("group")).groupBy("group").count().where("count > 1")
    shared = _bit_set(seen)
    place = F.pmod(_first_group(text), F.lit(64 * BIT_WORDS))
    again = F.getbit(F.get(shared, (place / 64).cast("int")), (place % 64).cast("int")) == 1
    doc = F.struct(*(F.col(c) for c in carry or ["doc_id"]))
    hashed = docs.select(doc.alias("doc"), F.col("doc_id").alias("own_id"), F.when(again, F.sha2(text, 256)).alias("content"))
    rows = stored(hashed, "text-hashes")
    groups = rows.where("content is not null").groupBy("content").agg(F.max("own_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups.where("group_size > 1"), "copies")
    joined = join_groups(rows, groups, "content", "group_size", rows.count())
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(F.col("group_size").isNull(), F.col("own_id")).otherwise(F.col("keep_id"))
    return joined.select("doc", keep.alias("keep_id"), size.alias("group_size"), F.col("own_id").eqNullSafe(keep).alias("kept"))
