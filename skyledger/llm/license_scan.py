"""Finding licence notices by diagonal voting.

Every run of three words of a document is joined by hash to the places where a notice has the same
run.  Matches of one copy of a notice share the difference between both places, the diagonal.  Votes
are counted by diagonal, diagonals next to each other are merged, since a word may be missing or
added, and a merged span counts if its runs cover enough of the notice's words in a span of its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import textscan as ts
from skyledger.operators.components import stored

#: Phrases that count wherever their words stand next to each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual wordings of licence notices, by label.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl-3.0": ["licensed under the GNU General Public License, version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "mit": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
GRAM = 3
#: Share of a notice's words that a span must cover.
MIN_COVERED = 0.75
#: Words that may be missing or added between merged diagonals, and in all.
MAX_SHIFT = 2


def words_of(text: str) -> tuple[ts.Words, np.ndarray]:
    data = ts.LOWER[np.frombuffer(text.encode(), np.uint8)]
    return ts.Words(data, np.array([0, len(data)]), ts.NOT_ALNUM), data


def notice_places() -> tuple[list[tuple], np.ndarray]:
    """Each run of words of each notice: (gram, words, notice, label, place, notice length); all word hashes."""
    places, known, number = [], [], 0
    for label, notices in NOTICES.items():
        for notice in notices:
            words, data = words_of(notice)
            known.append(words.hash)
            for i, gram in enumerate(ts.gram_hashes(words.hash, GRAM).view(np.int64).tolist()):
                text = " ".join(data[words.start[i + j] : words.end[i + j]].tobytes().decode() for j in range(GRAM))
                places.append((gram, text, number, label, i, len(words)))
            number += 1
    return places, np.unique(np.concatenate(known))


def _scan(known: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    phrases = [(label, words_of(phrase)[0].hash) for phrase, label in PHRASES.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in ts.runs(batch.column(1)):
                data = ts.LOWER[data]
                words = ts.Words(data, offsets, ts.NOT_ALNUM)
                hits = []
                for number, (_, phrase) in enumerate(phrases):
                    at = np.flatnonzero(words.hash[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
                    for j in range(1, len(phrase)):
                        at = at[(words.hash[at + j] == phrase[j]) & (words.row[at + j] == words.row[at])]
                    hits.append(np.stack([at, np.full(len(at), number)]))
                at, number = np.concatenate(hits, axis=1)
                order = np.argsort(at, kind="stable")
                at, number = at[order], number[order]
                bounds = np.searchsorted(words.row[at], np.arange(last - first + 1))
                # Runs with a word that no notice has can't be joined to anything.
                possible = np.isin(words.hash, known)
                count = max(0, len(words) - GRAM + 1)
                begin = np.flatnonzero(np.all([possible[j : count + j] for j in range(GRAM)], axis=0) & (words.row[:count] == words.row[GRAM - 1 :][:count]))
                grams = ts.gram_hashes(words.hash, GRAM)[begin].view(np.int64)
                text = [" ".join(data[words.start[i + j] : words.end[i + j]].tobytes().decode() for j in range(GRAM)) for i in begin]
                runs = pa.StructArray.from_arrays([pa.array(begin - words.first[words.row[begin]]), pa.array(grams), pa.array(text, pa.string())], names=["at", "gram", "words"])
                places = at - words.first[words.row[at]]
                spans = [places[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, last - first),
                        pa.array(np.diff(words.first)),
                        pa.array([len(x) for x in spans], pa.int64()),
                        pa.array([int(x[0]) if len(x) else None for x in spans], pa.int64()),
                        pa.array([int(x[-1]) if len(x) else None for x in spans], pa.int64()),
                        pa.array([sorted({phrases[n][0] for n in number[a:b]}) for a, b in zip(bounds[:-1], bounds[1:])], pa.list_(pa.string())),
                        pa.ListArray.from_arrays(np.searchsorted(words.row[begin], np.arange(last - first + 1)).astype(np.int32), runs),
                    ],
                    names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base", "runs"],
                )

    return scan


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Label documents by the licence phrases and notices in their whole texts.

    Words are runs of ASCII letters and digits, A-Z in lower case, and of all other characters beyond
    ASCII.  Returns a row per document: ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start), ``base`` and ``found``
    (labels by phrase and by notice), ``spans`` (label, first word, words, share covered) and ``score``: 1 with a
    phrase, else the best share.  Null texts are empty; repeated rows are scanned each on their own; other
    columns are ignored.
    """
    spark = docs.sparkSession
    places, known = notice_places()
    fields = "doc_id long, n_words long, n_base long, first_word long, last_word long, base array<string>, runs array<struct<at: long, gram: long, words: string>>"
    scanned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan(known), fields)
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "licence-scan")
    # The notices are constants, so the broadcast is bounded.
    notices = F.broadcast(spark.createDataFrame(places, "gram long, words string, notice int, label string, place int, length int"))
    runs = scanned.select("row", F.explode("runs").alias("run")).select("row", "run.*")
    votes = runs.join(notices, ["gram", "words"]).groupBy("row", "notice", "label", "length", (F.col("at") - F.col("place")).alias("diagonal")).agg(F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last"))
    by_diagonal = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > MAX_SHIFT, F.lit(True))
    merged = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(by_diagonal)).groupBy("row", "notice", "label", "length", "span")
    covered = F.size(F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_list("places")), lambda p: F.sequence(p, p + GRAM - 1)))))
    spans = merged.agg((covered / F.col("length")).alias("share"), F.min("first").alias("first"), (F.max("last") + GRAM - F.min("first")).alias("words"))
    verified = spans.where((F.col("share") >= MIN_COVERED) & (F.col("words") <= F.col("length") + MAX_SHIFT))
    found = verified.groupBy("row").agg(F.collect_list(F.struct("label", "first", "words", "share")).alias("spans"), F.max("share").alias("best"))
    joined = scanned.drop("runs").join(found, "row", "left")
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
    labels = F.coalesce(F.array_sort(F.array_distinct(F.col("spans.label"))), F.array().cast("array<string>"))
    return joined.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base", labels.alias("found"), F.array_sort("spans").alias("spans"), score.alias("score"))
