"""Removes passages that other texts already hold, by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where four of its
bits are zero. These depend on the last 12 bytes alone, so an insertion moves
the bytes of later chunks but not their borders. Chunks are compared by 64-bit
digest; a false match can't remove anything unless its neighbours match too. The first occurrence of a chunk stays, in the order of document ids and
positions; later ones go, if neighbouring ones add up to ``least`` bytes, so that a
repeated line does not cut into a text. A repeated passage of 50 words holds about
ten whole chunks; only its edges, about 20 bytes on each side, stay.

Odd input: a null text counts as empty and has no chunks; rows without an id
come first in the order; of repeated rows the first occurrence is in each of
them, so all keep it; an empty table gives no rows. Extra columns pass through
in ``row``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.common import corpus_table, row_id, small_batches
from feedtally.llm.spans import without

#: One random 32-bit number for each byte value.
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)
#: A border about every 16 bytes beyond the smallest size. Bit 11, the highest, has seen 12 bytes.
MASK = np.uint32(0x00000F00)
SMALLEST, LARGEST = 8, 256


def borders(data: np.ndarray) -> list[int]:
    """Ends of the chunks of a text."""
    rolled, shift = GEAR[data], 1
    while shift < 12:  # doubles the number of bytes that the hash has seen
        ahead = rolled.copy()
        ahead[shift:] += rolled[:-shift] << np.uint32(shift)
        rolled, shift = ahead, 2 * shift
    ends, last = [], 0
    for end in (np.flatnonzero((rolled & MASK) == 0) + 1).tolist() + [len(data)]:
        while end - last > LARGEST:
            last += LARGEST
            ends.append(last)
        if end - last >= SMALLEST:
            ends.append(end)
            last = end
    if last < len(data):
        ends.append(len(data))
    return ends


#: Bytes of text whose chunks are compared together.
BUCKET_BYTES = 8 << 20
PLACE = np.dtype([("row", "<u4"), ("start", "<u4"), ("size", "<u2")])


def chunks(docs: DataFrame, buckets: int) -> DataFrame:
    """The chunks of every text, packed: for each batch of texts and each bucket one row.

    A row holds the ids of its texts, the digests whose first place in the batch it brings
    with these places, and other places in the batch, which are copies whatever comes. Those
    are dealt by text and not by digest, so a very common chunk has one place from each batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.rec.fromarrays([batch.column(0).to_numpy(), batch.column(1).to_numpy()], names="doc,text")
            order = np.lexsort((rows.text, rows.doc))
            digests, places, last = [], [], None
            for row in order.tolist():
                if rows[row] == last:
                    continue  # a repeated row
                last = rows[row]
                text = batch.column(2)[row].as_py()
                cuts = np.array([0, *borders(np.frombuffer(text, np.uint8))])
                view = memoryview(text)
                digests += [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in pairwise(cuts.tolist())]
                own = np.empty(len(cuts) - 1, PLACE)
                own["row"], own["start"], own["size"] = row, cuts[:-1], np.diff(cuts)
                places.append(own)
            if not places:
                continue
            hashes, place = np.array(digests, np.uint64), np.concatenate(places)
            _, first = np.unique(hashes, return_index=True)  # in order of text ids and positions
            known = np.ones(len(hashes), bool)
            known[first] = False
            known = place[known]
            out = []
            new_to, known_to = (hashes[first] % np.uint64(buckets)).astype(np.int64), known["row"] % buckets
            new_order, known_order = np.argsort(new_to, kind="stable"), np.argsort(known_to, kind="stable")
            first, known = first[new_order], known[known_order]
            new_cuts, known_cuts = (np.searchsorted(np.sort(to), np.arange(buckets + 1)) for to in (new_to, known_to))
            for bucket in np.union1d(new_to, known_to).tolist():
                new = first[new_cuts[bucket]:new_cuts[bucket + 1]]
                both = np.concatenate([place[new], known[known_cuts[bucket]:known_cuts[bucket + 1]]])
                texts, both["row"] = np.unique(both["row"], return_inverse=True)
                ids = np.stack([rows.doc[texts], rows.text[texts]])
                out.append((bucket, ids.tobytes(), hashes[new].tobytes(), both.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                                             names=["bucket", "texts", "digests", "places"])

    small_batches(docs.sparkSession)
    filled = docs.where(F.octet_length("text") > 0)
    return filled.select(*row_id(), F.col("text").cast("binary")).mapInArrow(run, "bucket int, texts binary, digests binary, places binary")


def compared(parts: list[tuple[bytes, bytes, bytes]]) -> pa.RecordBatch:
    """All but the first place of each digest of a bucket: row ids and span."""
    ids, places, digests, isnew, at = [], [], [], [], 0
    for texts, hashes, own in parts:
        own_ids, own, hashes = np.frombuffer(texts, "<i8").reshape(2, -1), np.frombuffer(own, PLACE).copy(), np.frombuffer(hashes, "<u8")
        own["row"] += at
        at += own_ids.shape[1]
        ids.append(own_ids), places.append(own), digests.append(hashes), isnew.append(np.arange(len(own)) < len(hashes))
    (docs, texts), place, new = np.concatenate(ids, axis=1), np.concatenate(places), np.concatenate(isnew)
    rank, order = np.empty(at, np.int64), np.lexsort((texts, docs))
    rank[order] = np.cumsum((np.diff(docs[order], prepend=0) != 0) | (np.diff(texts[order], prepend=0) != 0))  # equal for repeated rows
    fresh, digest = place[new], np.concatenate(digests)
    order = np.lexsort((fresh["start"], rank[fresh["row"]], digest))
    first = order[np.maximum.accumulate(np.where(np.append(True, np.diff(digest[order].view(np.int64)) != 0), np.arange(len(order)), 0))]
    same = (rank[fresh["row"][order]] == rank[fresh["row"][first]]) & (fresh["start"][order] == fresh["start"][first])
    later = order[~same]
    copies = np.concatenate([fresh[later], place[~new]])
    spans = (copies["start"].astype(np.int64) << 32) | (copies["start"].astype(np.int64) + copies["size"])
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (docs[copies["row"]], texts[copies["row"]], spans)], names=["row_doc", "row_text", "span"])


def later_copies(docs: DataFrame) -> DataFrame:
    """row ids and the spans (start, end) of chunks that occur earlier, for each row with any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, parts = None, []
        for batch in batches:
            for bucket, *part in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != last and parts:
                    yield compared(parts)
                    parts = []
                last = bucket
                parts.append(part)
        if parts:
            yield compared(parts)

    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    packed = chunks(docs, 1 + size // BUCKET_BYTES).repartition("bucket").sortWithinPartitions("bucket")
    copies = packed.mapInArrow(run, "row_doc long, row_text long, span long")
    span = lambda x: F.struct(F.shiftright(x, 32).cast("int").alias("start"), x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("end"))
    return copies.groupBy("row_doc", "row_text").agg(F.collect_list("span").alias("spans")) \
        .withColumn("spans", F.transform("spans", span))


def without_copies(docs: DataFrame, least: int = 80) -> DataFrame:
    """Each document as ``row`` with ``rest``: kept bytes, n_removed and n_spans."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *row_id())
    return (rows.join(later_copies(docs), ["row_doc", "row_text"], "left")
            .select("row", without(F.col("row.text"), F.col("spans"), least).alias("rest")))


def repeated_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    left = without_copies(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("row.doc_id", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "rest.n_removed", "rest.n_spans", F.sha2("rest.kept", 256).alias("kept_sha256"))
