"""Tokens of whole texts: exact ids of a byte-level vocabulary, exact counts of a piece vocabulary.

Token counts come from a deterministic transducer that is compiled from the pieces of
the vocabulary and their merge order. A state holds the end of the text that a longer
piece may still cover, and how the text is split up to each place in it. A transition
reads a character and emits by how many tokens the split grows, or shrinks where pieces
merge. States and transitions are compiled when a text first needs them. No piece reaches
over a word start, so the transitions over a whole span (a run of blanks and the word
after it) are also kept as one step. All of these tables have a fixed largest size.

Texts are read in chunks. A chunk is summed up by its state map: the open span at its
start, the tokens emitted inside, and the open span at its end. Maps of neighbouring
chunks compose into one, in any grouping. Chunks of a long text are rows of their own,
which are dealt over tasks, and their maps are composed in rounds. A text of one chunk
has its whole map at once and is not shuffled.

Odd input: a null text counts as empty and has no tokens; repeated rows are
counted each; an empty table gives no rows. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import base64
import gc
import math
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.common import corpus_table, small_batches

#: Entries that a task's table of known words may hold before it starts anew.
KNOWN_WORDS = 150_000

#: Characters of a chunk.
CHUNK = 1 << 16
#: Neighbouring chunks that a round composes, and rounds: together they reach over the longest text a row can hold.
NEIGHBOURS, ROUNDS = 32, 3

#: States that a transducer may hold before it starts anew.
STATES = 80_000
#: Score of two parts that make no piece.
NEVER = -math.inf


class Known(dict):
    """Results by word, computed on first use; emptied when full, so memory is bounded."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, word):
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = self.compute(word)
        return value


class ByteTokenizer:
    """Ids of a byte-level BPE vocabulary as little-endian 32-bit bytes.

    ``path`` names the vocabulary's .tiktoken file without its ending. Ids equal those
    that the tokenizers library gives for the same vocabulary, special token included.
    Words are looked up one by one, since a split never falls inside ' word'; a text with
    the special token's string in it is encoded as a whole.
    """

    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    SPECIAL = "<|endoftext|>"
    #: Blanks that are not the single one before a word.
    RUNS = re.compile(r" (?:\s|\Z)")

    def __init__(self, path: str):
        import tiktoken

        with open(f"{path}.tiktoken", "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={self.SPECIAL: len(ranks)})
        ids = self.encoding.encode_ordinary
        self.ids, self.words = ids, Known(lambda word: ByteTokenizer._packed(ids(" " + word)))

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if self.SPECIAL in text:
            return self._packed(self.encoding.encode(text, allowed_special="all"))
        if self.RUNS.search(text):
            return self._packed(self.ids(text))
        first, *words = text.split(" ")
        return self._packed(self.ids(first)) + b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of this Python worker, which all of its tasks share."""
    return ByteTokenizer(path)


#: The vocabulary's own sign for a blank.
BLANK = "▁"

#: State map of a chunk: open span at its start, tokens emitted inside, open span at its end (None: no word starts inside).
StateMap = tuple[str, int, str | None]


class State(dict):
    """Transitions from one state: character to (next state, change in the number of tokens).

    ``splits`` has an entry for each place from which a longer piece may still come: the text
    since that place, the last token before it (None: no piece reaches over the place) and
    the number of tokens up to it, compared with those up to the end. The last entry is the end.
    """

    __slots__ = ("machine", "splits")

    def __init__(self, machine: PieceTransducer, splits: tuple[tuple[str, str | None, int], ...]):
        super().__init__()
        self.machine, self.splits = machine, splits

    def __missing__(self, char: str) -> tuple[State, int]:
        step = self[char] = self.machine.compiled(self.splits, char)
        return step


class PieceTransducer:
    """The merges of a piece vocabulary as a transducer over characters.

    A text's tokens are the one split in which each two neighbours stay as they are when
    merged by themselves. So the last token up to a place follows from the last tokens
    up to earlier places, and never changes with what comes later.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.unfinished = {piece[:end] for piece in scores for end in range(1, len(piece))}
        self.inner = {piece[at:at + 2] for piece in scores for at in range(len(piece) - 1)}
        self.whole = {piece for piece in scores if self.merged(piece) == [piece]}
        self.stays = Known(lambda pair: self.merged(pair[0] + pair[1]) == [*pair])
        self.states = {}
        self.restart()

    def restart(self) -> None:
        for state in self.states.values():
            state.clear()  # states lead to each other, so they would stay in memory
        self.states = {}
        self.first = State(self, (("", None, 0),))

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text: again and again, the best pair (the first of equals) becomes one piece."""
        parts, score = list(text), self.scores.get
        pairs = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > NEVER:
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def compiled(self, splits: tuple[tuple[str, str | None, int], ...], char: str) -> tuple[State, int]:
        token, grown, kept = None, 0, []
        for since, before, count in splits:
            text = since + char
            if not since and before and before[-1] + char not in self.inner:
                before = None
            if token is None and text in self.whole and (before is None or self.stays[before, text]):
                token, grown = text, count + 1
            if text in self.unfinished:
                kept.append((text, before, count))
        if token is None:  # a character without a piece is written byte by byte
            token, grown = char, len(char.encode())
        key = (*[(text, before, count - grown) for text, before, count in kept], ("", token, 0))
        if key not in self.states:
            if len(self.states) >= STATES:
                self.restart()
            self.states[key] = State(self, key)
        return self.states[key], grown

    def count(self, text: str) -> int:
        """Tokens of a text that starts where no piece reaches over."""
        state, total = self.first, 0
        for char in text:
            state, change = state[char]
            total += change
        return total


class CountingTransducer:
    """Counts the tokens that a piece vocabulary gives for a text."""

    SPANS = re.compile(r" *[^ ]+| +")
    START = re.compile(r"(?<=[^ ]) ")

    def __init__(self, model: str):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=model)
        scores = {library.id_to_piece(i): library.get_score(i) for i in range(library.get_piece_size())
                  if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        machine = PieceTransducer(scores)
        if any(pair[0] != BLANK == pair[1] for pair in machine.inner):
            raise ValueError(f"{model} has pieces that reach over the start of a word")
        # Spans are looked up without their first blank.
        self.emitted = Known(lambda rest: machine.count(BLANK + rest.replace(" ", BLANK)))

    def tokens(self, spans: str) -> int:
        """Tokens emitted on whole spans; the first of them starts with a blank."""
        if "  " in spans or spans[-1:] == " ":
            return sum(self.emitted[span[1:]] for span in self.SPANS.findall(spans))
        return sum(map(self.emitted.__getitem__, spans[1:].split(" ")))

    def state_map(self, chunk: str) -> StateMap:
        first = self.START.search(chunk)
        if not first:
            return chunk, 0, None
        last = len(chunk.rstrip(" ")) if chunk[-1] == " " else chunk.rfind(" ")
        while last > 0 and chunk[last - 1] == " ":
            last -= 1
        at = first.start()
        return chunk[:at], self.tokens(chunk[at:last]) if last > at else 0, chunk[last:]

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        """The map of two neighbouring chunks together."""
        if a[2] is None:
            joined = a[0] + b[0]
            start = self.START.search(joined, max(0, len(a[0]) - 1), len(a[0]) + 1)
            if not start:
                return joined, b[1], b[2]
            head, rest = joined[:start.start()], joined[start.start():]
            return (head, b[1], rest) if b[2] is None else (head, self.tokens(rest) + b[1], b[2])
        if b[2] is None:
            joined = a[2] + b[0]
            start = self.START.search(joined, max(0, len(a[2]) - 1), len(a[2]) + 1)
            if not start:
                return a[0], a[1], joined
            return a[0], a[1] + self.tokens(joined[:start.start()]), joined[start.start():]
        return a[0], a[1] + self.tokens(a[2] + b[0]) + b[1], b[2]

    def total(self, whole: StateMap) -> int:
        """Tokens of a text from the map of all its chunks."""
        head, inside, tail = whole
        return (self.tokens(head) if head else 0) + inside + (self.tokens(tail) if tail else 0)


@lru_cache(maxsize=1)
def counting_transducer(model: str) -> CountingTransducer:
    """The transducer of this Python worker, which all of its tasks share."""
    return CountingTransducer(model)


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and whether the text exceeds ``limit`` tokens."""
    small_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    # The tokenizer puts a blank before each text but an empty one.
    read = F.when(text == "", "").otherwise(F.concat(F.lit(" "), F.translate(text, BLANK, " ")))
    sized = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), read.alias("chunk"))
    long = F.char_length("chunk") > CHUNK
    counted = whole_texts(sized.where(~long), model).unionByName(long_texts(sized.where(long), model))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def whole_texts(texts: DataFrame, model: str) -> DataFrame:
    """Token counts of texts that are one ``chunk`` each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counting_transducer(model)
        for batch in batches:
            gc.disable()  # it would search all states again and again, a third of the time
            try:
                counts = pa.array([counter.total(counter.state_map(chunk.as_py())) for chunk in batch.column(2)], pa.int64())
            finally:
                gc.enable()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], names=["doc_id", "n_bytes", "n_tokens"])

    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def long_texts(texts: DataFrame, model: str) -> DataFrame:
    """Token counts of texts of many chunks, by a scan over the state maps of their chunks.

    Copies of a row are read once: the shuffle that deals the chunks over tasks also counts them.
    """
    kept = "doc_id long, n_bytes long, text_hash long, copies long, place int"
    mapped = f"{kept}, head string, inside long, tail string"

    def maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counting_transducer(model)
        for batch in batches:
            yield with_maps(batch, [counter.state_map(chunk.as_py()) for chunk in batch.column("chunk")])

    def composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counting_transducer(model)
        for batch in batches:
            yield with_maps(batch, [reduce(counter.compose, ((m["head"], m["inside"], m["tail"]) for m in neighbours))
                                    for neighbours in batch.column("maps").to_pylist()])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counting_transducer(model)
        for batch in batches:
            counts = [counter.total(whole) for whole in zip(*(batch.column(name).to_pylist() for name in ("head", "inside", "tail")))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], batch.column("copies"), pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "copies", "n_tokens"])

    chunks = F.regexp_extract_all("chunk", F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    rows = texts.select("doc_id", "n_bytes", F.xxhash64("chunk").alias("text_hash"), F.posexplode(chunks).alias("place", "chunk"))
    dealt = rows.groupBy("doc_id", "n_bytes", "text_hash", "place", "chunk").agg(F.count("*").alias("copies"))
    scanned = dealt.select("doc_id", "n_bytes", "text_hash", "copies", "place", "chunk").mapInArrow(maps, mapped)
    for _ in range(ROUNDS):
        neighbours = F.sort_array(F.collect_list(F.struct("place", "head", "inside", "tail"))).alias("maps")
        scanned = (scanned.groupBy("doc_id", "n_bytes", "text_hash", "copies", F.expr(f"cast(place div {NEIGHBOURS} as int)").alias("next"))
                   .agg(neighbours).withColumnRenamed("next", "place").mapInArrow(composed, mapped))
    counted = scanned.mapInArrow(totals, "doc_id long, n_bytes long, copies long, n_tokens long")
    return counted.select("doc_id", "n_bytes", "n_tokens", F.explode(F.expr("sequence(1L, copies)"))).drop("col")


def with_maps(batch: pa.RecordBatch, maps: list[StateMap]) -> pa.RecordBatch:
    """The columns that tell a chunk's place, and its state map."""
    heads, inside, tails = zip(*maps) if maps else ((), (), ())
    columns = [*batch.columns[:5], pa.array(heads, pa.string()), pa.array(inside, pa.int64()), pa.array(tails, pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:5], "head", "inside", "tail"])


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document by the 32,000-piece vocabulary."""
    return count_tokens(corpus_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
