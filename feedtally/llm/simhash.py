"""Near duplicates by SimHash, linked through deletion-variant signatures.

A fingerprint has a bit set where more than half of a text's shingle hashes
have it set. To link fingerprints that differ in at most 3 bits, each is cut
into 2 segments of 32 bits: in one of them such a pair differs in at most one
bit. Every segment is indexed 32 times, each time with another bit left out, so
the pair shares an index key. Rows of a key meet by an equality shuffle and are
verified. Only distinct fingerprints are indexed, so copies cost nothing more.
Keys that many fingerprints share are split over tasks.
Within a key, rows of many near copies are linked by a search that leaves out
what it has reached, instead of listing all pairs; each pair counts only under
the first key that it shares. The links' connected components are the groups.

Odd input: a null text counts as empty; texts without words share fingerprint
zero; rows without an id take part, and a group's id is the smallest there is
(null if none); repeated rows are copies; an empty table gives no rows. Extra
columns pass through in ``row``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.common import corpus_table, sized_for_join, small_batches, stored
from feedtally.llm.components import smallest_reachable

#: Fingerprints of one key that are compared with all others of it; keys with more are split by the other segment's bytes.
COMPARED = 4096


def fingerprint(text: str, width: int = 3) -> int:
    """64-bit SimHash of the XXH64 hashes (seed 42) of a text's word shingles."""
    words = text.encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    shingles = max(1, len(words) - width + 1)
    ends = ends[min(width, len(words)) - 1:] - 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[:shingles].tolist(), ends.tolist())), "<u8", shingles)
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for part in np.split(hashes, range(65536, shingles, 65536)))
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, width: int = 3) -> DataFrame:
    """Each document as ``row`` (all its columns) with its fingerprint as a long."""
    small_batches(docs.sparkSession)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("text"))

    @F.pandas_udf("long")
    def of(texts):
        return texts.map(lambda t: np.uint64(fingerprint(t or "", width)).view(np.int64), na_action=None).astype("int64")

    return rows.select("row", of("text").alias("fingerprint"))


def near(a: np.ndarray, others: np.ndarray, segment: int, bit: int, radius: int) -> np.ndarray:
    """Which of ``others`` link with ``a`` under this key and no earlier one."""
    differ = a ^ others
    low, high = differ & np.uint64(0xFFFFFFFF), differ >> np.uint64(32)
    own, other = (low, high) if segment == 0 else (high, low)
    first = own == (np.uint64(0) if bit == 0 else np.uint64(1 << bit))
    if bit == 0:
        first |= own == np.uint64(1)
    if segment:
        first &= np.bitwise_count(other) > 1
    return first & (np.bitwise_count(differ) <= radius)


def links(members: np.ndarray, segment: int, bit: int, radius: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among the distinct fingerprints of a key."""
    if len(members) > COMPARED:
        shift, found = 32 * (1 - segment), []
        for byte in range(4):  # at most 3 bits differ, so one of the other segment's 4 bytes is equal
            values = (members >> np.uint64(shift + 8 * byte)) & np.uint64(255)
            order = np.argsort(values, kind="stable")
            for part in np.split(members[order], np.flatnonzero(np.diff(values[order])) + 1):
                found += reached(part, segment, bit, radius)
        return found
    return reached(members, segment, bit, radius)


def reached(left: np.ndarray, segment: int, bit: int, radius: int) -> list[tuple[int, int]]:
    """A search over the links of ``left``: what is reached is not compared again."""
    found = []
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            a = front.pop()
            hit = near(a, left, segment, bit, radius)
            if hit.any():
                new = left[hit]
                found += [(a, b) for b in new]
                front.extend(new)
                left = left[~hit]
    return found


def crowded(fingerprints: DataFrame) -> DataFrame:
    """segment, value and, as bits of ``split``, the places that may be left out of it only in parts.

    A key holds the fingerprints of two segment values that differ in the bit left out. If it has more
    than ``COMPARED``, one of the two has over half as many, so counting values finds every large key.
    """
    values = fingerprints.select(F.posexplode(F.array(*segments())).alias("segment", "value"))
    large = values.groupBy("segment", "value").agg(F.count("*").alias("n")).where(F.col("n") * 2 > COMPARED)
    both = F.expr("transform(sequence(-1, 31), i -> struct(if(i < 0, value, value ^ (1L << i)) as value, if(i < 0, 4294967295L, 1L << i) as split))")
    return large.select("segment", F.explode(both).alias("near")).groupBy("segment", "near.value").agg(F.bit_or("near.split").alias("split"))


def segments() -> list[Column]:
    """The lower and the upper half of a fingerprint."""
    return [F.expr("fingerprint & 4294967295L"), F.expr("shiftrightunsigned(fingerprint, 32)")]


def keyed(fingerprints: DataFrame) -> DataFrame:
    """Each fingerprint with its index keys: the left out bit's number (of 64) above the rest of its segment.

    At most 3 bits differ, so one of the other segment's 4 bytes is equal. Large keys are therefore split
    into one for each of these bytes and its value, which go to different tasks.
    """
    large, (low, high) = stored(crowded(fingerprints)), segments()
    few = sized_for_join(large)
    rows = fingerprints.select("fingerprint", low.alias("low"), high.alias("high"))
    for number, name in enumerate(("low", "high")):
        rows = rows.join(few.where(F.col("segment") == number).select(F.col("value").alias(name), F.col("split").alias(f"{name}_split")), name, "left")
    key = "(cast(i as long) << 32) | (if(i < 32, low, high) & ~(1L << (i % 32)))"
    parts = "if((shiftright(coalesce(if(i < 32, low_split, high_split), 0L), i % 32) & 1) = 1, sequence(0, 3), array(-1))"
    part = "if(b < 0, 0L, 1 + 256L * b + (shiftright(if(i < 32, high, low), 8 * b) & 255)) << 38"
    keys = F.expr(f"if(low_split is null and high_split is null, transform(sequence(0, 63), i -> {key}), "
                  f"flatten(transform(sequence(0, 63), i -> transform({parts}, b -> ({part}) | {key}))))")
    return rows.select("fingerprint", F.explode(keys).alias("key"))


def linked(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values (stored) that differ in at most ``radius`` (3 or less) bits."""
    keys = keyed(fingerprints).repartition("key").sortWithinPartitions("key", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def verified(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]))
            sizes, found = np.diff(cuts), []
            for at in np.flatnonzero(sizes > 1):
                name = int(keys[cuts[at]]) >> 32 & 63
                found += links(prints[cuts[at]:cuts[at + 1]], name // 32, name % 32, radius)
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        keys, prints = [], []
        for batch in batches:
            new_keys, new = batch.column(1).to_numpy(), batch.column(0).to_numpy().view(np.uint64)
            if not len(new):
                continue
            keys.append(new_keys)
            prints.append(new)
            if new_keys[-1] == keys[0][0]:
                continue  # still one key: wait for all of it
            whole_keys, whole = np.concatenate(keys), np.concatenate(prints)
            last = np.searchsorted(whole_keys, whole_keys[-1])
            yield verified(whole_keys[:last], whole[:last])
            keys, prints = [whole_keys[last:]], [whole[last:]]
        if keys:
            yield verified(np.concatenate(keys), np.concatenate(prints))

    return keys.mapInArrow(run, "a long, b long").distinct()


def near_groups(printed: DataFrame, radius: int = 3) -> DataFrame:
    """fingerprint, root and component_id of each distinct fingerprint of ``printed`` (fingerprint, doc_id; stored).

    ``root`` tells groups apart, also those without any id, whose component_id is null.
    """
    own = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = smallest_reachable(linked(own.select("fingerprint"), radius))
    rooted = own.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(groups, "root").select("fingerprint", "root", "component_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    printed = stored(with_fingerprint(docs).select("row.doc_id", "fingerprint"))
    grouped = printed.join(near_groups(printed), "fingerprint")
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
