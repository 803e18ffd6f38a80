"""Stream positions and feed bookkeeping: how far each partition has been read,
where each consumer group resumes, how far behind it is, repeats and arrival rates.

Feeds are few topics with few partitions each, so grouping by (topic,
partition) alone would leave most reducers idle and send a whole partition's
records to one task. Counts per partition therefore aggregate map-side first
(one partial row per task and partition), and per-record checks group by the
full record key, whose values are spread evenly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions import columns as C
from feedtally.operators.records import distinct_records
from feedtally.schemas import RECORD_KEY


def union_feeds(*feeds: DataFrame, cols: list[str] | None = None) -> DataFrame:
    cols = cols or RECORD_KEY + ["record_ts"]
    return reduce(lambda a, b: a.unionByName(b), [f.select(*cols) for f in feeds])


def consumed_positions(records: DataFrame) -> DataFrame:
    """Per (topic, partition): next offset after a full pass and distinct offsets read."""
    offsets = records.select("topic", "part_no", "record_offset").distinct()
    return offsets.groupBy("topic", "part_no").agg(
        (F.max("record_offset") + 1).alias("next_offset"),
        F.count(F.lit(1)).alias("records"))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Records (topic, partition, offset) present in more than one row."""
    return records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") > 1)


def feed_arrival_per_minute(records: DataFrame) -> DataFrame:
    """Distinct records and partitions per topic and arrival minute (UTC)."""
    distinct = distinct_records(records.select(*RECORD_KEY, "record_ts"))
    return distinct.groupBy("topic", C.utc_floor("record_ts", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("part_no").alias("partitions"))


def latest_saves(saves: DataFrame) -> DataFrame:
    """Per (group, topic, partition) the position of the latest save.

    The latest save is the one with the largest saved_ts, and on equal times
    the larger next_offset.
    """
    best = F.max(F.struct("saved_ts", "next_offset"))
    return saves.groupBy("group_id", "topic", "part_no").agg(best.alias("_best")) \
        .select("group_id", "topic", "part_no", F.col("_best.next_offset").alias("start_offset"))


def feed_partitions(records: DataFrame) -> DataFrame:
    """Per (topic, partition) present in a feed: smallest and largest offset."""
    return records.groupBy("topic", "part_no").agg(
        F.min("record_offset").alias("first_offset"), F.max("record_offset").alias("last_offset"))


def resume_positions(saves: DataFrame, records: DataFrame | None = None,
                     parts: DataFrame | None = None) -> DataFrame:
    """Where each group resumes each partition of the topics it saves.

    A saved partition resumes at its latest save; a partition present in the
    feed but never saved by the group starts at the smallest offset present.
    ``parts`` (from ``feed_partitions``) may be given instead of ``records``.
    """
    parts = parts if parts is not None else feed_partitions(records)
    saved = latest_saves(saves)
    group_topics = saves.select("group_id", "topic").distinct()
    known = group_topics.join(parts, "topic").select("group_id", "topic", "part_no") \
        .unionByName(saved.select("group_id", "topic", "part_no")).distinct()
    out = known.join(saved, ["group_id", "topic", "part_no"], "left") \
        .join(parts, ["topic", "part_no"], "left")
    return out.select(
        "group_id", "topic", "part_no",
        F.coalesce(F.col("start_offset"), F.col("first_offset")).alias("start_offset"),
        F.col("start_offset").isNotNull().alias("saved"))


#: Offsets per block when pending records are counted.
BLOCK_OFFSETS = 1 << 16


def consumer_lag(positions: DataFrame, records: DataFrame, parts: DataFrame | None = None,
                 block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Records still to read after each group's resume position.

    Records are counted once per block of offsets, for all groups together. A
    group's pending records are those of the blocks after its position's, plus
    the later ones in that block itself, which alone are compared one by one.
    ``positions`` should be materialized (checkpointed) by the caller, as it
    is read several times; ``parts`` reuses a per-partition summary.
    """
    parts = parts if parts is not None else feed_partitions(records)
    parts = parts.select("topic", "part_no", (F.col("last_offset") + 1).alias("end_offset"))
    key = ["topic", "part_no", "_block"]
    offsets = records.select("topic", "part_no", "record_offset").distinct() \
        .withColumn("_block", F.floor(F.col("record_offset") / block_offsets))
    starts = positions.where(F.col("start_offset").isNotNull()).select(
        "group_id", "topic", "part_no", "start_offset", F.floor(F.col("start_offset") / block_offsets).alias("_block"))
    same_block = offsets.join(starts, key).where(F.col("record_offset") >= F.col("start_offset")) \
        .groupBy("group_id", "topic", "part_no").agg(F.count(F.lit(1)).alias("n"))
    counts = offsets.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    later = Window.partitionBy("topic", "part_no").orderBy("_block").rangeBetween(1, Window.unboundedFollowing)
    after = counts.unionByName(starts.select("group_id", *key), allowMissingColumns=True) \
        .withColumn("n", F.sum("n").over(later)).where(F.col("group_id").isNotNull()) \
        .select("group_id", "topic", "part_no", "n")
    pending = same_block.unionByName(after).groupBy("group_id", "topic", "part_no").agg(F.sum("n").alias("pending"))
    return positions.join(parts, ["topic", "part_no"], "left") \
        .join(pending, ["group_id", "topic", "part_no"], "left") \
        .select("group_id", "topic", "part_no", "start_offset", "end_offset",
                F.coalesce("pending", F.lit(0)).cast("long").alias("pending"))


def feed_quality_summary(outcomes: DataFrame) -> DataFrame:
    """Distinct records per (topic, outcome); ``outcomes`` has one row per record."""
    return outcomes.groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("records"))
