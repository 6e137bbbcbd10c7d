"""Rules that tell prose from junk, as DataFrame expressions over whole texts.

Two rules catch short and repetitive texts.  The rest are judged by how far they stray from
their language: a histogram of character classes and one of common words are compared with
those of all texts in that language by Jensen-Shannon distance.  Texts too short for a steady
histogram skip the comparison, and so do languages without a word list.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import checkpoint_root

#: The most frequent function words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}
WORDS_LISTED = 12
WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.  Distances lie between 0 and 1."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_chars_compared: int = 300
    max_class_distance: float = 0.3
    min_words_compared: int = 150
    max_word_distance: float = 0.23


def word_list(text: Column) -> Column:
    """The words of a text, which stand between ASCII white space.  Null: none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def _counts(docs: DataFrame, window: int) -> DataFrame:
    """One column ``doc`` with the whole input row, and the counts that the rules need."""
    df = docs.select(F.struct("*").alias("doc"), F.col("lang").alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    df = df.withColumn("words", word_list(F.col("text")))
    df = df.withColumns({"joined": F.array_join("words", ""), "n_words": F.size("words").cast("long")})
    df = df.withColumn("rest", F.regexp_replace("joined", "[a-z]+", ""))
    df = df.withColumn("plain", F.regexp_replace("rest", "[^\\x00-\\x7F]+", ""))
    removed = lambda pattern: F.length("plain") - F.length(F.regexp_replace("plain", pattern, ""))
    df = df.withColumns({"upper": removed("[A-Z]+"), "digits": removed("[0-9]+"), "n_symbols": removed(f"[{SYMBOLS}]+")})
    marks = F.length("plain") - F.col("upper") - F.col("digits") - F.col("n_symbols")
    classes = [F.length("joined") - F.length("rest"), F.length("rest") - F.length("plain"), F.col("upper"), F.col("digits"), F.col("n_symbols"), marks]
    every = sorted({w for v in COMMON_WORDS.values() for w in v})
    known = F.create_map(*(x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))
    df = df.withColumns({"common": F.filter("words", lambda w: w.isin(every)), "list": known[F.col("lang")]})
    listed = [(F.size("common") - F.size(F.array_remove("common", F.get("list", F.lit(i))))).cast("long") for i in range(WORDS_LISTED)]
    df = df.withColumn("listed", F.when(F.col("list").isNotNull(), F.array(*listed)))
    others = F.col("n_words") - F.aggregate("listed", F.lit(0).cast("long"), lambda a, b: a + b)
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    df = df.withColumn("lines", F.when(F.contains("text", F.lit("\n")), lines))
    df = _repeated_words(df, window)
    return df.select(
        "doc",
        "lang",
        "n_words",
        F.length("joined").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.array(*(c.cast("long") for c in classes)).alias("classes"),
        F.concat("listed", F.array(others)).alias("listed"),
    )


def _repeated_words(df: DataFrame, window: int) -> DataFrame:
    """Add ``n_repeat_words``: words inside a run of ``window`` words that the text holds twice or more."""
    df = df.withColumn("run_1", F.transform("words", lambda w: F.xxhash64(w)))
    span = 1
    while span < window:
        # A run is two shorter runs, which overlap if the window is no power of two.  Runs longer
        # than half the window are made only for texts in which a shorter one comes back.
        step = min(span, window - span)
        runs = F.col(f"run_{span}")
        longer = F.zip_with(runs, F.slice(runs, step + 1, F.greatest(F.lit(0), F.size(runs) - step)), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
        longer = F.slice(longer, 1, F.greatest(F.lit(0), F.size(runs) - step))
        df = df.withColumn(f"run_{span + step}", longer if 2 * span < window or span < 2 else F.when(F.size(F.array_distinct(runs)) < F.size(runs), longer))
        span += step
    grams = f"run_{window}"
    df = df.withColumn("sorted", F.when(F.size(F.array_distinct(grams)) < F.size(grams), F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))))
    same = lambda x, i: F.coalesce(x["gram"] == F.get("sorted", i)["gram"], F.lit(False))
    twice = F.filter("sorted", lambda x, i: same(x, i - 1) | same(x, i + 1))
    df = df.withColumn("places", F.sort_array(F.transform(twice, lambda x: x["at"])))
    new = F.transform("places", lambda p, i: F.least(F.lit(window), F.coalesce(F.get("places", i + 1) - p, F.lit(window))).cast("long"))
    return df.withColumn("n_repeat_words", F.coalesce(F.aggregate(new, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)))


def _distance(counts: str, reference: str) -> Column:
    """Jensen-Shannon distance (base 2) between two histograms with the same bins."""

    def shares(name: str) -> Column:
        return F.transform(name, lambda x: x / F.col(f"{name}_total"))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares(counts), shares(reference), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def language_references(counted: DataFrame) -> DataFrame:
    """Histograms summed over all texts of each language that has a word list: a row for each."""
    bins = {"classes": 6, "listed": WORDS_LISTED + 1}
    sums = [F.sum(F.col(c)[i]).alias(f"{c}_{i}") for c, n in bins.items() for i in range(n)]
    total = counted.where(F.col("lang").isin(*COMMON_WORDS)).groupBy("lang").agg(*sums)
    return total.select(F.col("lang").alias("reference"), *(F.array(*(f"{c}_{i}" for i in range(n))).alias(f"usual_{c}") for c, n in bins.items()))


def judge_quality(docs: DataFrame, carry: list[str] | None = None, rules: QualityRules = QualityRules()) -> DataFrame:
    """Judge every text by the rules.

    ``docs`` needs ``text`` and ``lang``.  Returns a row per input row: ``doc`` (the columns named by
    ``carry``, else the whole input row, as a struct, so no names clash), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``class_distance`` and
    ``word_distance`` (null where not compared), ``base_failed`` and ``kept``.  A null text has no
    words and fails; a null or unlisted language is judged by the two base rules alone.

    The texts are read once: the counts go to the shared checkpoint folder, and both the language
    references and the verdicts come from there.
    """
    counted = _counts(docs, rules.repeat_window)
    if carry is not None:
        counted = counted.withColumn("doc", F.struct(*(F.col("doc")[c].alias(c) for c in carry)))
    path = f"{checkpoint_root(docs.sparkSession)}/quality-counts-{uuid.uuid4().hex}"
    # Small row groups: a writer holds one in memory, with whole texts if these are carried.
    counted.write.option("parquet.block.size", 16 << 20).parquet(path)
    df = docs.sparkSession.read.parquet(path)
    # At most one row for each word list above, so the broadcast is bounded.
    df = df.join(F.broadcast(language_references(df)), F.col("lang") == F.col("reference"), "left")
    histograms = ("classes", "usual_classes", "listed", "usual_listed")
    df = df.withColumns({f"{x}_total": F.aggregate(x, F.lit(0).cast("long"), lambda a, b: a + b) for x in histograms})
    df = df.withColumns(
        {
            "class_distance": F.when(F.col("word_chars") >= rules.min_chars_compared, _distance("classes", "usual_classes")),
            "word_distance": F.when(F.col("n_words") >= rules.min_words_compared, _distance("listed", "usual_listed")),
        }
    )
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    usual = (F.coalesce("class_distance", F.lit(0.0)) <= rules.max_class_distance) & (F.coalesce("word_distance", F.lit(0.0)) <= rules.max_word_distance)
    df = df.withColumn("base_failed", failed).withColumn("kept", ~failed & usual)
    return df.select("doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "base_failed", "kept")
