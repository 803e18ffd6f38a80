"""How the tokens of two vocabularies line up, over all texts of a corpus.

A is a byte-level vocabulary, B a piece vocabulary. Where a token of each ends at the same
byte, the two are linked; between such places lie groups of tokens that cover the same
bytes. Counts of linked id pairs show which tokens stand for each other.

1. Texts are grouped by their full text, so each distinct one is tokenised and aligned
   once; its pair counts weigh as much as it has copies.
2. Linked tokens end alike: the bytes of one are the end of the other's. A token therefore
   has no more partners than bytes in its own vocabulary's entry or in theirs, and the table
   of all pairs never exceeds the total bytes of both vocabularies (about half a million
   rows), however large the corpus. It is broadcast to score each distinct text.
3. Measures go back to document ids by a 128-bit hash of the text. Texts with very many
   copies are joined apart, so that no task gets all of them.

Odd input: null and empty texts, and those that the piece vocabulary can't give back byte by
byte, have no tokens and count nothing; repeated rows are copies; an empty table gives no
rows. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.common import corpus_table, join_by_weight, small_batches
from feedtally.llm.tokens import ByteTokenizer
from feedtally.session import work_dir

#: A pair of ids as one number: A's id times this plus B's.
PAIR = 1 << 16


class Aligner:
    """Links between the tokens of a byte-level and a piece vocabulary.

    ``byte_path`` names the first without its ending, as ``ByteTokenizer`` takes it, and
    ``piece_path`` the second's model file.
    """

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece

        self.bytes = ByteTokenizer(byte_path).encoding
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(t) else p.replace("▁", " ").encode()
                       for t, p in enumerate(map(model.id_to_piece, range(len(model))))]
        self.a_sizes = np.array([len(self.bytes.decode_single_token_bytes(t)) for t in range(self.bytes.n_vocab)])
        self.b_sizes = np.array([len(p) for p in self.pieces])
        #: The digits of each id, filled up with zero bytes.
        self.digits = np.array([str(i) for i in range(max(len(self.a_sizes), len(self.pieces)))], "S5").view(np.uint8).reshape(-1, 5)

    def text(self, text: str) -> tuple[int, int, int, str, bytes]:
        """Tokens of A and B, number of groups, their hash, and the linked pairs in order of their numbers."""
        tokens = self.model.encode(text)
        if b"".join([self.pieces[t] for t in tokens]) != (" " + text).encode():
            return 0, 0, 0, "", b""
        a, b = self.bytes.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64), np.array(tokens)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        at = np.searchsorted(b_ends, a_ends)
        linked = b_ends[at] == a_ends
        a_last, b_last = linked.nonzero()[0], at[linked]
        pairs = np.sort((a[a_last] * PAIR + b[b_last]).astype("<u4"))
        return len(a), len(b), len(pairs), hashlib.sha256(self.groups(a, b, a_last, b_last)).hexdigest(), pairs.tobytes()

    def groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> bytes:
        """Groups as text, such as 5,7|9;8|3,4: the ids of A, then those of B. ``a_last`` and ``b_last`` are the places where groups end."""
        a_group = np.repeat(np.arange(len(a_last)), np.diff(a_last, prepend=-1))
        b_group = np.repeat(np.arange(len(b_last)), np.diff(b_last, prepend=-1))
        a_place = np.arange(len(a)) + np.append(0, b_last + 1)[a_group]
        b_place = np.arange(len(b)) + (a_last + 1)[b_group]
        out = np.full((len(a) + len(b), 6), ord(","), np.uint8)
        out[a_place, :5], out[b_place, :5] = self.digits[a], self.digits[b]
        out[a_place[a_last], 5], out[b_place[b_last], 5] = ord("|"), ord(";")
        return out[out != 0][:-1].tobytes()


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The aligner of this Python worker, which all of its tasks share."""
    return Aligner(byte_path, piece_path)


KEY = ["text_a", "text_b"]
ALIGNED = "text_a long, text_b long, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs binary"


def hashes() -> list:
    """Two hashes that together identify a text."""
    return [F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit("second"), "text").alias("text_b")]


def align_distinct(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Each distinct text but the empty one, aligned once: its hashes, copies, measures and linked pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(byte_path, piece_path).text
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        for batch in batches:
            columns = list(zip(*(align(text.as_py()) for text in batch.column(3)))) or [[]] * 5
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *[pa.array(c, t) for c, t in zip(columns, types)]],
                                             names=[f.split()[0] for f in ALIGNED.split(", ")])

    small_batches(docs.sparkSession)
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    return texts.select(*hashes(), "copies", "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the whole corpus hold each pair. Each task sums up its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            own = [np.frombuffer(p.as_buffer(), "<u4") for p in batch.column(1)]
            weights = np.repeat(batch.column(0).to_numpy(), [len(p) for p in own])
            every = np.concatenate([pairs, *own])
            pairs, at = np.unique(every, return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, at, np.concatenate([counts, weights]))
            counts = total
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], names=["pair", "links"])

    return aligned.select("copies", "pairs").mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def align_corpus(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Measures of every document: tokens, groups, links, and how common its links are in the corpus."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "aligned")
    align_distinct(docs, byte_path, piece_path).write.option("compression", "zstd").parquet(folder)
    aligned = spark.read.parquet(folder)
    table = pair_counts(aligned).toArrow().sort_by("pair")  # bounded by the vocabularies
    pairs, links = (table.column(c).to_numpy() for c in ("pair", "links"))
    highest = np.zeros(PAIR, np.int64)
    np.maximum.at(highest, pairs % PAIR, links)
    shared = spark.sparkContext.broadcast((pairs, links, links == highest[pairs % PAIR]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = shared.value
        for batch in batches:
            own = [np.searchsorted(pairs, np.frombuffer(p.as_buffer(), "<u4")) for p in batch.column("pairs")]
            scores = [pa.array([int(column[at].sum()) for at in own], pa.int64()) for column in (best, links)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *scores], names=[*batch.schema.names[:-1], "n_best", "count_sum"])

    scored = aligned.mapInArrow(run, ALIGNED.removesuffix("pairs binary") + "n_best long, count_sum long")
    folder = work_dir(spark, "aligned-scores")
    scored.write.parquet(folder)
    rows = docs.where("text <> ''").select(F.col("doc_id").cast("long"), *hashes())
    scored = spark.read.parquet(folder)
    found = join_by_weight(rows, scored, KEY, "copies", scored.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0])
    empty = docs.where("coalesce(text, '') = ''").select(F.col("doc_id").cast("long"))
    measures = ["n_a", "n_b", "n_groups", "n_groups AS n_links", "n_best", "count_sum", "groups_sha256"]
    return found.selectExpr("doc_id", *measures).unionByName(
        empty.selectExpr("doc_id", *[f"0L AS {m.split()[-1]}" for m in measures[:-1]], "'' AS groups_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's tokens of the 50,000-entry byte vocabulary line up with those of the 32,000-piece one."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_corpus(corpus_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k"), os.path.join(folder, "piece_bpe_32k.model"))
