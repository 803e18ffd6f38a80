"""Finds benchmark items in documents by SimHash windows.

A window and an item match if their shingles of five words, with repeats, are
similar by ``similar`` or more (weighted Jaccard). A match lacks few of the item's
shingles, so it has one of its rarest, if these are one more than it may lack. Only
documents that hold one of them are looked at for an item; phrases that many items
or documents share lead nowhere by themselves. Windows as long as the item are then
placed where such a document has any shingle of it.

Candidates come from 64-bit SimHash fingerprints within ``4 * (BLOCK_RADIUS + 1) - 1``
differing bits, found by a multi-index: of the four 16-bit blocks of such a
pair, one differs in at most ``BLOCK_RADIUS`` bits. Every item is indexed under
all values that near to each of its blocks, so an equality join finds all of
them. Exact similarity then decides.

Odd input: words are runs of letters and digits in lower case; a null text has
none; texts and items below five words match nothing; copies of an item match
each for itself; repeated rows match alike; empty tables give no rows. Only
``doc_id`` and ``text``, ``item_id`` and ``text`` are read.

All of it is DataFrame functions. Words and shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.llm.common import corpus_table, row_id, sized_for_join, stored

WIDTH = 5
BLOCK_RADIUS = 4


def shingles(df: DataFrame, *keep: Column | str) -> DataFrame:
    """``keep`` columns and the hashes of all word shingles of ``text`` in order."""
    text = F.lower(F.coalesce("text", F.lit("")))
    words = F.array_remove(F.split(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " "), " "), "")
    hashed = df.select(*keep, F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    rest = [c for c in hashed.columns if c != "words"]
    parts = ", ".join(f"get(words, i + {k})" for k in range(1, WIDTH))
    return hashed.select(*rest, F.expr(
        f"transform(slice(words, 1, greatest(size(words) - {WIDTH - 1}, 0)), (w, i) -> xxhash64(w, {parts}))").alias("shingles"))


def simhash(hashes: str) -> Column:
    """64-bit fingerprint of an array of hashes: bits that are set in more than half of them."""
    return F.expr(f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(2 * aggregate({hashes}, 0L,"
                  f" (n, h) -> n + (shiftrightunsigned(h, b) & 1L)) > size({hashes}), 1L << b, 0L))")


def counted(hashes: str) -> Column:
    """The array as a set in which repeats of a hash are told apart by their number."""
    # The outer transform names the sorted array, which would else be sorted again for each element.
    return F.expr(f"transform(array(sort_array({hashes})), s -> transform(s, (h, i) -> xxhash64(h, i - array_position(s, h))))[0]")


def blocks(fingerprint: str, radius: int) -> Column:
    """(number, value) of every block value within ``radius`` bits of the fingerprint's own four."""
    return F.expr(f"flatten(transform(sequence(0, 3), k -> transform(filter(sequence(0, {65535 if radius else 0}), m -> bit_count(m) <= {radius}),"
                  f" m -> struct(k as block, (cast(shiftrightunsigned({fingerprint}, 16 * k) & 65535L as int) ^ m) as value))))")


def placed(hits: DataFrame, items: DataFrame, similar: float) -> DataFrame:
    """row_doc, row_text, start and size of all windows that may match an item.

    ``hits`` (stored) are the places ``at`` where documents have a shingle of any item.
    """
    places = stored(items.select(F.xxhash64("shingles").alias("item"), F.size("shingles").alias("size"), "shingles").dropDuplicates(["item", "size"])
                    .select("item", "size", F.posexplode("shingles").alias("place", "shingle")))
    seen = places.join(hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("seen")), "shingle", "left")
    rank = F.row_number().over(Window.partitionBy("item", "size").orderBy(F.coalesce("seen", F.lit(0)), "place"))
    lacking = F.col("size") - F.ceil(F.col("size") * similar - 1e-9)
    rare = stored(seen.withColumn("rank", rank).where(F.col("rank") <= lacking + 1).select("item", "size", "shingle").distinct())
    pairs = hits.join(sized_for_join(rare), "shingle").select("row_doc", "row_text", "item", "size").distinct()
    return (pairs.join(sized_for_join(places), ["item", "size"]).join(hits, ["row_doc", "row_text", "shingle"])
            .select("row_doc", "row_text", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "size").distinct())


def windows(docs: DataFrame, items: DataFrame, similar: float) -> DataFrame:
    """Shingles of each window of ``docs`` that may hold an item: row_doc, row_text, start, size, window."""
    known = stored(items.select(F.explode("shingles").alias("shingle")).distinct())
    seen = shingles(docs, *row_id())
    # The outer form keeps Spark from filtering by the arrays first, for which it would make them once more.
    hits = stored(seen.select("row_doc", "row_text", F.posexplode_outer("shingles").alias("at", "shingle"))
                  .join(sized_for_join(known), "shingle", "left_semi"))
    begun = stored(placed(hits, items, similar))
    own = docs.select(*row_id(), "text").join(sized_for_join(begun.select("row_doc", "row_text").distinct()), ["row_doc", "row_text"], "left_semi")
    cut = shingles(own.dropDuplicates(["row_doc", "row_text"]), "row_doc", "row_text").join(sized_for_join(begun), ["row_doc", "row_text"])
    return cut.select("row_doc", "row_text", "start", "size", F.expr("slice(shingles, start + 1, size)").alias("window"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similar: float = 0.8) -> DataFrame:
    """doc_id, item_id, first_word, distance and similarity of the best window for each item in each document."""
    items = stored(shingles(benchmark, "item_id").withColumn("item_print", simhash("shingles")))
    index = items.select("item_id", "item_print", F.size("shingles").alias("size"), F.inline(blocks("item_print", BLOCK_RADIUS)))
    found = stored(windows(docs, items, similar).withColumn("print", simhash("window")))
    near = F.bit_count(F.expr("print ^ item_print"))
    pairs = (found.select("row_doc", "row_text", "start", "size", "print", F.inline(blocks("print", 0)))
             .join(index.hint("merge"), ["size", "block", "value"])  # thousands of rows an item: not to be broadcast
             .where(near <= 4 * (BLOCK_RADIUS + 1) - 1)
             .select("row_doc", "row_text", "start", "size", "item_id", near.alias("distance")).distinct())
    both = (pairs.join(found.drop("print"), ["row_doc", "row_text", "start", "size"])
            .join(items.drop("item_print"), "item_id").select("row_doc", "row_text", "item_id", F.col("start").cast("long").alias("first_word"), "distance",
                                           counted("window").alias("a"), counted("shingles").alias("b")))
    common = F.size(F.array_intersect("a", "b"))
    exact = both.select("row_doc", "row_text", "item_id", (common / (F.size("a") + F.size("b") - common)).alias("similarity"), "distance", "first_word")
    return (exact.where(F.col("similarity") >= similar).groupBy("row_doc", "row_text", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("distance")).alias("d"), (-F.col("first_word")).alias("w"))).alias("best"))
            .select("row_doc", "row_text", "item_id", (-F.col("best.w")).alias("first_word"), (-F.col("best.d")).alias("distance"), "best.similarity"))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in all documents, one row for each document and item."""
    no_id = F.lit(-1 << 63)  # the smallest long there is stands for a missing id
    docs = corpus_table(spark, tables_dir, "documents").select(F.coalesce(F.col("doc_id").cast("long"), no_id).alias("doc_id"), "text")
    leaks = find_leaks(docs, corpus_table(spark, tables_dir, "benchmark"))
    return leaks.select(F.nullif("row_doc", no_id).alias("doc_id"), "item_id", "first_word", "distance", "similarity")
