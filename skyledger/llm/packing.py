"""Packing tokenised documents into sequences by harmonic classes.

A piece whose length lies between C/(k+1) and C/k, for a capacity of C tokens, belongs to class k,
and k such pieces share a sequence.  Longer pieces are cut so that what is left fits its class
tightly.  Every worker fills the sequences of each class on its own, in one pass over its documents
and without a shuffle; it holds at most one open sequence per class.  What is open at the end is
joined and cut to whole sequences, and the last rest to powers of two, which need no padding.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence

from skyledger.llm import textscan as ts

#: Words whose ids a worker keeps, to tokenise frequent words once; about 200 bytes each.
WORDS_KEPT = 1_000_000
#: Pieces of at most this share of a sequence are never cut.
SMALL_SHARE = 8
#: A piece may stay whole if it wastes at most this share of its place.
WASTE_SHARE = 32


class WordTokenizer:
    """Ids of whole texts, put together from the ids of their words.

    Holds for tokenizers that drop white space and treat what stands between it on its own.
    """

    by_file: dict[str, "WordTokenizer"] = {}

    def __init__(self, file: str):
        self.tokenizer, self.known = Tokenizer.from_file(file), {}
        self.came_back: set[bytes] = set()
        # Where the normaliser treats each character on its own, new words are normalised together and
        # a second tokenizer without it takes them, faster and once whatever their case.
        self.plain, ascii_marks = None, "".join(map(chr, range(0x21, 0x7F)))
        normalizer = self.tokenizer.normalizer
        if normalizer and normalizer.normalize_str(ascii_marks) == ascii_marks.lower():
            self.plain = Tokenizer.from_file(file)
            self.plain.normalizer = Sequence([])

    @classmethod
    def of(cls, file: str) -> "WordTokenizer":
        """The worker's tokenizer for a file, kept between tasks."""
        if file not in cls.by_file:
            # A task has one core; more threads would only wait for each other.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            cls.by_file[file] = cls(file)
        return cls.by_file[file]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [t.split() for t in texts]
        if len(self.known) > WORDS_KEPT:
            self.known, self.came_back = {}, set()
        words = set().union(*split)
        new = words.difference(self.known)
        self.came_back.update(words.difference(new))
        if self.plain:
            normal = {w: w.lower() for w in new if w.isascii()}
            others = list(new.difference(normal))
            found = self.tokenizer.normalizer.normalize_str(b" ".join(others).decode()).encode().split(b" ")
            # White space beyond ASCII breaks words apart; then they are left to the whole tokenizer.
            normal.update(zip(others, found) if len(found) == len(others) else ())
            self._learn(self.plain, set(normal.values()).difference(self.known))
            self.known.update((w, self.known[x]) for w, x in normal.items())
            new.difference_update(normal)
        self._learn(self.tokenizer, new)
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) for words in split]

    def forget_rare(self) -> None:
        """Drop the words that did not come back since the last call.

        A worker outlives its task and what it holds then takes memory from whatever runs next.
        """
        self.known, self.came_back = {w: self.known[w] for w in self.came_back}, set()

    def _learn(self, tokenizer: Tokenizer, words: set[bytes]) -> None:
        words = list(words)
        for i in range(0, len(words), 50_000):
            part = words[i : i + 50_000]
            found = tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.known.update(zip(part, (array("I", x.ids).tobytes() for x in found)))


def piece_lengths(length: int, capacity: int) -> list[int]:
    """Cut a document of ``length`` tokens into pieces that fit their harmonic class tightly."""
    pieces = [capacity] * (length // capacity)
    length %= capacity
    while length * SMALL_SHARE > capacity:
        k = capacity // length
        place = capacity // k
        if (place - length) * WASTE_SHARE <= place:
            break
        pieces.append(capacity // (k + 1))
        length -= pieces[-1]
    return pieces + [length] * (length > 0)


def harmonic_class(length: int, capacity: int) -> int:
    """Pieces per sequence.  Above 32 only every fourth class or so is used, which bounds their number."""
    k = capacity // length
    step = 1 << max(0, k.bit_length() - 5)
    return k // step * step


class Packer:
    """Fills sequences; ``rows`` holds the pieces of those that are complete."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += len(piece[2]) // 4
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        for length in piece_lengths(total, self.capacity):
            k = harmonic_class(length, self.capacity)
            pieces = self.open.setdefault(k, [])
            pieces.append((doc_id, start, ids[4 * start : 4 * (start + length)], total))
            start += length
            if len(pieces) == k:
                self.close(self.open.pop(k))

    def finish(self) -> None:
        """Join what is open, and cut it to whole sequences and then to powers of two."""
        pieces = [p for k in sorted(self.open) for p in self.open[k]]
        self.open = {}
        left, room, held = sum(len(p[2]) for p in pieces) // 4, 0, []
        for doc_id, start, ids, total in pieces:
            while ids:
                room = room or min(self.capacity, 1 << left.bit_length() - 1)
                part, ids = ids[: 4 * room], ids[4 * room :]
                held.append((doc_id, start, part, total))
                size = len(part) // 4
                start, room, left = start + size, room - size, left - size
                if not room:
                    self.close(held)
                    held = []


def _pack(file: str, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(packer: Packer) -> pa.RecordBatch:
        doc_id, start, ids, total, sequence, offset = zip(*packer.rows)
        packer.rows = []
        return pa.record_batch(
            [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = WordTokenizer.of(file), array("I", [end_id]).tobytes()
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(1).cast(pa.binary()).fill_null(b"").to_pylist()
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(texts)):
                    packer.add(doc_id, ids + end)
                if packer.rows:
                    yield rows(packer)
        packer.finish()
        tokenizer.forget_rare()
        if packer.rows:
            yield rows(packer)

    return pack


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and pack the ids into sequences.

    Returns a row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids`` (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  A null or empty text is just the end id; repeated rows are packed each on their own;
    other columns are ignored.  Sequences of less than ``capacity`` tokens are to be padded to it,
    unless their length is a power of two.
    """
    ts.bound_batches(docs.sparkSession)
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    return columns.mapInArrow(_pack(tokenizer_file, capacity, end_id), "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
