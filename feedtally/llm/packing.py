"""Documents packed into training sequences by best-fit decreasing.

Tokenised documents longer than a sequence are cut into whole sequences and
one remainder, which comes first. Best-fit decreasing then takes the pieces
from the longest to the shortest and puts each into the fullest sequence that
still has room. Only lengths matter for that, and there are at most ``capacity``
of them, so the plan is made for the counts of each length: sequences with the
same content so far are handled together, and a segment tree over the remaining
capacities finds the tightest ones with room. The plan is a small table, the
same for any number of documents; a join deals the pieces out by it.

Odd input: a null text is an empty one and takes the end token alone; repeated
rows are packed each for itself; an empty table gives no rows. Only ``doc_id``
and ``text`` are read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.common import corpus_table, numbered, small_batches, stored
from feedtally.llm.tokens import byte_tokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece of ``n`` tokens: the first takes what does not fill a sequence."""
    first = n % capacity or capacity
    return [(0, first)] + [(at, capacity) for at in range(first, n, capacity)]


def pieces(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """The pieces of every document: piece, start, length and the CRC-32 of its ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = byte_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = known.encode(text.as_py() or "") + end
                rows += [(doc_id, i, start, n, zlib.crc32(memoryview(ids)[4 * start:4 * (start + n)]))
                         for i, (start, n) in enumerate(cut(len(ids) // 4, capacity))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 5, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
        known.words.clear()  # the Python worker stays, so it should be small

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


class OpenSequences:
    """Groups of equally filled sequences by remaining capacity, under a segment tree.

    A node holds whether any group below it is open, so the smallest remaining
    capacity of at least a given length is found in logarithmic time.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)
        self.groups: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int) -> None:
        at = room + self.leaves
        self.open[at] = bool(self.groups.get(room))
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] or self.open[2 * at + 1]

    def put(self, room: int, first: int, count: int) -> None:
        """Sequences ``first`` to ``first + count - 1`` have ``room`` tokens left."""
        if room and count:
            self.groups.setdefault(room, []).append((first, count))
            self._mark(room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """(room, first, count) of the fullest group with room for ``length``, removed; or None."""
        at = length + self.leaves
        while not self.open[at]:
            while at % 2:  # a right child: go on to the right of its parent
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        room = at - self.leaves
        first, count = self.groups[room].pop()
        self._mark(room)
        return room, first, count


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing for ``counts`` pieces of each length.

    Rows (length, from, to, sequence, offset): pieces from .. to - 1 of that
    length go to the sequences from ``sequence`` on, one each, at ``offset``.
    """
    bins, sequences, rows = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        done, left = 0, counts[length]
        while left:
            found = bins.take(length)
            if not found:  # new sequences, each filled with this length as far as it goes
                each = capacity // length
                found = (capacity, sequences, -(-left // each))
                sequences += found[2]
            room, first, count = found
            used = min(count, left)
            rows.append((length, done, done + used, first, capacity - room))
            bins.put(room, first + used, count - used)
            bins.put(room - length, first, used)
            done, left = done + used, left - used
    return rows


def pack(cut_docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """``cut_docs`` (stored pieces with a length) with sequence_id and offset."""
    counts = {r.length: r["count"] for r in cut_docs.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs = F.broadcast(cut_docs.sparkSession.createDataFrame(
        plan(counts, capacity), "length long, low long, high long, first long, offset long"))
    ranked = numbered(cut_docs, "length", "rank", sum(counts.values()))
    return (ranked.join(runs, (ranked["length"] == runs["length"]) & (ranked["rank"] >= runs["low"]) & (ranked["rank"] < runs["high"]))
            .select(*[ranked[c] for c in cut_docs.columns], (runs["first"] + ranked["rank"] - runs["low"]).alias("sequence_id"), runs["offset"]))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024) -> DataFrame:
    """Pieces of all documents with their place in sequences of ``capacity`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(stored(pieces(docs, os.path.join(folder, "byte_bpe_50k"), capacity=capacity)), capacity)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(corpus_table(spark, tables_dir, "documents"))
