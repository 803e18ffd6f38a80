"""Shards of near equal bytes in which equal texts stay together.

Longest processing time first: groups of equal texts, sorted by size, go one by
one to the shard with the fewest bytes so far, taken from a heap. Only groups
above a small share of the total are placed singly; their number is bounded by
that share. The many small groups are first bundled by their hash into a fixed
number of bundles, which are placed like groups. So the driver places at most
two fixed numbers of items, however many documents there are.

Odd input: a null text has no bytes and shares a group with the empty text;
each copy of a repeated row gets a slot of its own; an empty table gives no
rows. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.common import corpus_table, numbered, stored, text_hash

#: Bundles of small groups for each shard, and at most as many groups placed singly.
ITEMS_PER_SHARD = 1024


def place(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """(item, shard) for each (item, size): the largest first, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((item, shard))
    return placed


def into_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document."""
    spark, text = docs.sparkSession, F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), text_hash().alias("text_group")))
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    bundles = shards * ITEMS_PER_SHARD
    groups = stored(rows.groupBy("text_group").agg(F.sum("size").alias("bytes")))
    large = F.col("bytes") > total / bundles
    items = groups.groupBy(large.alias("single"), F.when(large, F.col("text_group")).otherwise(
        F.pmod("text_group", F.lit(bundles))).alias("item")).agg(F.sum("bytes").alias("bytes"))
    sizes = {(r.single, r.item): r.bytes for r in items.collect()}  # at most 2 * bundles rows
    placed = [(*item, shard) for item, shard in place(list(sizes.items()), shards)]
    table = spark.createDataFrame(placed, "single boolean, item long, shard int")
    singles = F.broadcast(table.where("single").select(F.col("item").alias("text_group"), F.col("shard").alias("own")))
    bundled = F.broadcast(table.where("not single").select(F.col("item").alias("bundle"), F.col("shard").alias("shared")))
    dealt = (rows.join(singles, "text_group", "left").withColumn("bundle", F.pmod("text_group", F.lit(bundles)))
             .join(bundled, "bundle", "left").select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard")))
    return numbered(stored(dealt), "shard", "slot", n)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    placed = into_shards(corpus_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
