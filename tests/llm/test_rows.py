"""Quality counts, mixing, sharding and packing against direct computation on made-up texts."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from skyledger.llm.mixing import mix_sources, with_draws
from skyledger.llm.packing import WordTokenizer, pack_documents
from skyledger.llm.quality import judge_quality
from skyledger.llm.sharding import shard_documents


def made_up(spark, scratch):
    rng = random.Random(4)
    words = ["the", "of", "Über", "x1", "a|b", "end.", "<b>", "don't", " ", "<|endoftext|>", "é"]
    texts = [None, "", " \t\n", "one", "same line\nsame line\n \n \nsame line", "a b c d e f g h " * 5]
    texts += [rng.choice([" ", "\n", "  "]).join(rng.choice(words) for _ in range(rng.choice([3, 40, 3000]))) for _ in range(60)]
    rows = [(i, t, rng.choice(["en", "xx", None]), rng.choice(["a", "a", "b", "é", None]), 7) for i, t in enumerate(texts)] + [(3, "one", "en", "a", 7)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int").repartition(3).write.parquet(f"{scratch}/docs")
    return rows, spark.read.parquet(f"{scratch}/docs")


def test_rows(spark, scratch):
    rows, docs = made_up(spark, scratch)
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    expected = Counter()
    for i, t, *_ in rows:
        w = split(t)
        seen = Counter(tuple(w[j : j + 8]) for j in range(len(w) - 7))
        covered = {j + k for j in range(len(w) - 7) if seen[tuple(w[j : j + 8])] > 1 for k in range(8)}
        lines = [x for x in (t or "").split("\n") if split(x)]
        expected[i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered)] += 1
    got = judge_quality(docs, ["doc_id"]).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(tuple(r) for r in got) == expected

    mixed = mix_sources(with_draws(docs)).select("doc.doc_id", "source", "size", "source_size", "target", "copies").collect()
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 3 for r in mixed)
    total, taken, target = sum(r.size for r in mixed), defaultdict(int), {}
    for r in mixed:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert abs(sum(target.values()) - total) < 1e-6 * total
    assert all(abs(taken[s] - target[s]) <= 1501 for s in target)

    placed = shard_documents(docs, 5).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in placed) == sorted((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    for shard in {r.shard for r in placed}:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces, tokenizer = pack_documents(docs, file, 256).collect(), Tokenizer.from_file(file)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, t, *_ in rows:
        if i != 3:
            assert sum((ids for _, ids in sorted(by_doc[i])), []) == tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
    for parts in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    empty = docs.where("false")
    assert not any(x.count() for x in (judge_quality(empty), mix_sources(with_draws(empty)), shard_documents(empty), pack_documents(empty, file)))


def test_tokenizer_keeps_only_words_that_came_back():
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    before = tokenizer.encode([b"the harbour", b"The zzyqx"]) + tokenizer.encode([b"the end"])
    tokenizer.forget_rare()
    assert set(tokenizer.known) == {b"the"}
    assert tokenizer.encode([b"the harbour", b"The zzyqx"]) + tokenizer.encode([b"the end"]) == before
    tokenizer.forget_rare()
    tokenizer.forget_rare()
    assert not tokenizer.known
