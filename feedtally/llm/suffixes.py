"""Removes long passages that occur more than once, found with suffix arrays.

A byte goes when a string of ``length`` bytes that covers it also starts
elsewhere, in the same text or another.

1. Only text that can have a partner is indexed. In each such string the seed
   with the smallest hash is picked (the first of equals), so equal strings pick
   equal seeds. A text thus falls into segments: neighbouring strings with the
   same seed. Seeds that occur once need no more work, and where all segments of
   a seed are equal, all of their strings repeat.
2. The other segments are dealt to shards by seed, one for each distinct content
   (copies repeat as a whole). Each shard builds a suffix
   array over its distinct segments by Larsson-Sadakane refinement (ranks by 8
   bytes, doubled; only groups still tied are sorted again) and takes common
   prefixes with Kasai's method. Neighbours that share ``length`` bytes repeat.
3. A seed with very many segments is spread over several shards. Their sorted
   strings are merged by key ranges, and partners in other shards are found by
   binary search.

Odd input: a null text counts as empty; texts below ``length`` bytes stay as
they are; copies of a long text lose all of it, repeated rows too; an empty
table gives no rows. Extra columns pass through in ``row``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.common import corpus_table, join_by_weight, row_id, sized_for_join, small_batches, stored
from feedtally.llm.spans import without

SEGMENTS_PER_SHARD = 5_000
SHARD_BYTES = 1 << 18


def seed_size(length: int) -> int:
    """Bytes of a seed in strings of ``length``: up to a third of them, since long seeds seldom repeat by chance."""
    return 8 << max(0, (length // 24).bit_length() - 1)


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first start, number of starts, seed hash) of each segment of a text of at least ``length`` bytes."""
    size = seed_size(length)
    n = len(data) - size + 1
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.lib.stride_tricks.as_strided(padded, (len(data) + 1, 8), (1, 1)).copy().view("<u8").ravel()
    seeds, known = words, 8
    while known < size:  # each hash takes in the one of the bytes after it
        seeds = (seeds[:-known] ^ (seeds[known:] + np.uint64(0x632BE59BD9B4E019))) * np.uint64(0xD6E8FEB86659FD93)
        seeds ^= seeds >> np.uint64(32)
        known *= 2
    seeds = seeds[:n]
    width = length - size + 1
    keys = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    blocks[:n] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    picked = (np.minimum(behind[:n - width + 1], ahead[width - 1:n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(picked)) + 1))
    return first, np.diff(np.append(first, len(picked))), seeds[picked[first]].view(np.int64)


def text_segments(docs: DataFrame, length: int, contents: bool) -> DataFrame:
    """Segments of every text: row ids, at, starts and seed; or seed and content hash alone."""
    schema = "seed long, content long" if contents else "row_doc long, row_text long, at int, starts int, seed long, content long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[np.zeros(0, np.int64)] * (2 if contents else 6)]
            for row_doc, row_text, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                at, starts, seeds = segments(np.frombuffer(text, np.uint8), length)
                view = memoryview(text)
                hashes = [xxhash.xxh3_64_intdigest(view[a:a + n + length - 1]) for a, n in zip(at.tolist(), starts.tolist())]
                both = [seeds, np.array(hashes, np.uint64).view(np.int64)]
                rows.append(both if contents else [np.full(len(at), row_doc), np.full(len(at), row_text), at, starts, *both])
            columns = [np.concatenate(c) for c in zip(*rows)]
            types = [pa.int64()] * 2 if contents else [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, types)],
                                             names=[f.split()[0] for f in schema.split(", ")])

    small_batches(docs.sparkSession)
    long_enough = docs.where(F.octet_length("text") >= length)
    return long_enough.select(*row_id(), F.col("text").cast("binary")).mapInArrow(run, schema)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` in the order of their next ``depth`` bytes or more (Larsson-Sadakane)."""
    n = len(data)
    place = np.arange(n, dtype=np.uint64)
    words = np.lib.stride_tricks.as_strided(np.concatenate((data, np.zeros(7, np.uint8))), (n, 8), (1, 1)).copy().view(">u8").ravel()
    order, fresh = sort_packed(words.astype("<u8") >> np.uint64(24), 40)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, place.view(np.int64), 0))
    known = 5
    tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))  # slots of groups with more than one position
    while known < depth and len(tied):
        at = order[tied]
        group = rank[at]
        following = np.where(at + known < n, rank[np.minimum(at + known, n - 1)] + 1, 0)
        number = np.cumsum(np.append(False, np.diff(group) != 0))  # groups stand in order already
        bits = n.bit_length()
        sort, fresh = sort_packed((number.astype(np.uint64) << np.uint64(bits)) | following.astype(np.uint64), int(number[-1]).bit_length() + bits)
        at = at[sort]
        order[tied] = at
        rank[at] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        known *= 2
    return order


def sort_packed(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys`` of so many bits, and which of the sorted ones differ from the one before.

    Where key and position fit in 64 bits together, sorting them as one number is many times faster.
    """
    room = np.uint64(len(keys).bit_length())
    if bits + int(room) <= 64:
        both = np.sort((keys << room) | np.arange(len(keys), dtype=np.uint64))
        order, keys = (both & np.uint64((1 << int(room)) - 1)).astype(np.int64), both >> room
    else:
        order = np.argsort(keys)
        keys = keys[order]
    return order, np.append(True, keys[1:] != keys[:-1])


def common_prefixes(data: np.ndarray, before: np.ndarray, first: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Bytes, up to ``length``, that each position shares with the position ``before`` it in order (Kasai).

    Goes through all segments side by side: the next position of a segment
    shares at most one byte less, so comparison goes on from there.
    """
    shared = np.zeros(len(before), np.int64)
    common = np.zeros(len(first), np.int64)
    partner = np.full(len(first), -1, np.int64)
    for step in range(int(starts.max(initial=0))):
        here = np.flatnonzero(starts > step)
        at, moved = first[here] + step, partner[here] + 1
        # That holds if the last partner's next position is a start too; otherwise comparison begins anew.
        holds = (moved > 0) & (before[np.minimum(moved, len(before) - 1)] != -2)
        now, other = np.where(holds, np.maximum(common[here] - 1, 0), 0), before[at]
        active = np.flatnonzero(other >= 0)
        now[other < 0] = 0
        while len(active):
            a, b = at[active] + now[active], other[active] + now[active]
            within = (now[active] < length) & (np.maximum(a, b) < len(data))
            active = active[within & (data[np.minimum(a, len(data) - 1)] == data[np.minimum(b, len(data) - 1)])]
            now[active] += 1
        shared[at], common[here], partner[here] = now, now, other
    return shared


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each distinct segment, whether each of its starts has an equal string at another start."""
    sizes = np.array([len(t) for t in texts])
    first, starts = np.cumsum(sizes) - sizes, sizes - length + 1
    data = np.frombuffer(b"".join(texts), np.uint8)
    is_start = np.zeros(len(data) + 1, np.int64)
    np.add.at(is_start, first, 1)
    np.add.at(is_start, first + starts, -1)
    is_start = np.cumsum(is_start[:-1]) > 0
    order = suffix_array(data, length)
    order = order[is_start[order]]
    before = np.full(len(data), -2, np.int64)  # -2: no start, -1: the first in order
    before[order] = np.append(-1, order[:-1])
    same = common_prefixes(data, before, first, starts, length) >= length
    same[before[same.nonzero()[0]]] = True
    return [same[a:a + n] for a, n in zip(first.tolist(), starts.tolist())]


FOUND = "row_doc long, row_text long, at int, starts int, string long"


def _found(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()))],
                                      names=["row_doc", "row_text", "at", "starts", "string"])


def search_shards(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated starts in ``pieces`` (row ids, at, seed, shards, shard, copied, segment), as row ids, at and number of starts.

    A segment that is ``copied`` repeats as a whole; it is there as a partner for others. For seeds in several shards also the hash of each distinct string, with its
    row and start while it has no partner in the shard.
    """
    def search(owners: dict[bytes, list[tuple]]) -> pa.RecordBatch:
        rows = []
        texts = list(owners)
        for text, same in zip(texts, repeated_starts(texts, length)):
            own = owners[text]
            if len(own) > 1 or own[0][4]:
                same = np.ones(len(same), bool)
            edges = np.flatnonzero(np.diff(np.concatenate(([0], same.view(np.int8), [0]))))
            runs = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
            rows += [(d, t, at + a, b - a, None) for d, t, at, _, copied in own if not copied for a, b in runs]
            if own[0][3] > 1:
                d, t, at = own[0][:3]
                hashes = np.array([xxhash.xxh3_64_intdigest(text[i:i + length]) for i in range(len(same))], np.uint64).view(np.int64)
                rows += [(None, None, None, None, h) if same[i] else (d, t, at + i, 1, h) for i, h in enumerate(hashes.tolist())]
        return _found(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners: dict[bytes, list[tuple]] = {}
        size, last = 0, None
        for batch in batches:
            for d, t, at, shards, copied, seed, shard, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (seed, shard) != last and size > SHARD_BYTES:
                    yield search(owners)
                    owners, size = {}, 0
                last = seed, shard
                if text not in owners:
                    owners[text], size = [], size + len(text)
                owners[text].append((d, t, at, shards, copied))
        if owners:
            yield search(owners)

    dealt = pieces.select("row_doc", "row_text", "at", "shards", "copied", "seed", "shard", "segment")
    return dealt.repartition("seed", "shard").sortWithinPartitions("seed", "shard").mapInArrow(run, FOUND)


def merge_shards(strings: DataFrame) -> DataFrame:
    """Starts without a partner in their own shard that have one in another, by binary search in the sorted strings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches((pa.RecordBatch.from_arrays(b.columns, schema=schema) for b in batches), schema)
        keys = table.column("string").to_numpy()
        order = np.sort(keys)
        many = np.searchsorted(order, keys, "right") - np.searchsorted(order, keys, "left") > 1
        yield from table.filter(pa.array(many)).to_batches()

    schema = _found([]).schema
    return strings.repartition("string").mapInArrow(run, FOUND).where("row_text is not null")


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """row ids and the list of spans (start, end) that repeat, for each row with any."""
    seeds = text_segments(docs, length, contents=True).groupBy("seed").agg(
        F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("equal")).where("n > 1")
    seeds = stored(seeds.select("seed", "equal", "n", F.ceil(F.col("n") / SEGMENTS_PER_SHARD).cast("int").alias("shards")))
    total = seeds.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    live = stored(join_by_weight(text_segments(docs, length, contents=False), seeds, ["seed"], "n", total)
                  .groupBy("row_doc", "row_text", "at", "starts", "seed", "content", "shards", "equal").agg(F.count("*").alias("copies")))
    # One segment of each content is searched, however many copies there are; if possible from a row that is there once.
    place = F.struct((F.col("copies") > 1).alias("again"), "row_doc", "row_text", "at", "starts")
    kinds = stored(live.where("not equal").groupBy("seed", "content", "shards").agg(F.min(place).alias("one"), (F.sum("copies") > 1).alias("copied")))
    copied = live.where("not equal").join(kinds.where("copied").select("seed", "content"), ["seed", "content"], "left_semi")
    asked = kinds.select("one.*", "seed", "shards", "copied")
    once, again = (asked.where(kind).drop("again") for kind in ("not again", "again"))
    texts = docs.where(F.octet_length("text") >= length).select(*row_id(), F.col("text").cast("binary").alias("text"))
    row = ["row_doc", "row_text"]
    repeated_rows = texts.join(sized_for_join(again), row, "left_semi").dropDuplicates(row)
    pieces = texts.join(once, row).unionByName(repeated_rows.join(again, row)).withColumn(
        "segment", F.expr(f"substring(text, at + 1, starts + {length - 1})")).withColumn(
        "shard", F.pmod(F.xxhash64("segment"), "shards"))
    found = stored(search_shards(pieces, length))
    repeats = (live.where("equal").unionByName(copied).select("row_doc", "row_text", "at", "starts")
               .unionByName(found.where("string is null").drop("string"))
               .unionByName(merge_shards(found.where("string is not null")).drop("string")))
    span = F.struct(F.col("at").alias("start"), (F.col("at") + F.col("starts") + length - 1).alias("end"))
    return repeats.groupBy("row_doc", "row_text").agg(F.collect_list(span).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Each document as ``row`` with ``rest``: kept bytes, n_removed and n_spans."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *row_id())
    return (rows.join(repeated_spans(docs, length), ["row_doc", "row_text"], "left")
            .select("row", without(F.col("row.text"), F.col("spans")).alias("rest")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice or more."""
    left = without_repeats(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("row.doc_id", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "rest.n_removed", "rest.n_spans", F.sha2("rest.kept", 256).alias("kept_sha256"))
