"""Feed bookkeeping over the three stored feeds and ``stream_positions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.operators import orders as O
from feedtally.operators import positions as P
from feedtally.operators import recharge as R
from feedtally.operators import topups as T
from feedtally.operators.records import distinct_records, field_profile
from feedtally.schemas import RECORD_KEY
from feedtally.session import checkpoint_root
from feedtally.sources.tables import read_feed, read_table

FEEDS = ["recharge_feed", "topup_feed", "order_feed"]


def all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.union_feeds(*[read_feed(spark, tables_dir, f) for f in FEEDS])


def consumed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: next offset after a full pass and records read."""
    return P.consumed_positions(all_records(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records present in more than one row of the feeds."""
    return P.duplicate_deliveries(all_records(spark, tables_dir))


def feed_arrival_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and partitions per topic and arrival minute."""
    return P.feed_arrival_per_minute(all_records(spark, tables_dir))


def resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each consumer group resumes each partition.

    The per-partition summary of the feeds is used twice, so it is
    checkpointed once and the feeds are read a single time.
    """
    checkpoint_root(spark)
    saves = read_table(spark, tables_dir, "stream_positions")
    parts = P.feed_partitions(all_records(spark, tables_dir)).checkpoint(eager=True)
    return P.resume_positions(saves, parts=parts)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records each consumer group still has to read per partition.

    The per-partition summary and the resume positions (one row per group
    and partition) are checkpointed once, so the feeds are read twice in all:
    once for the summary and once to count the records still pending.
    """
    checkpoint_root(spark)
    records = all_records(spark, tables_dir)
    saves = read_table(spark, tables_dir, "stream_positions")
    parts = P.feed_partitions(records).checkpoint(eager=True)
    positions = P.resume_positions(saves, parts=parts).checkpoint(eager=True)
    return P.consumer_lag(positions, records, parts=parts)


def record_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct record of the three feeds with its outcome.

    The outcome is 'fact', 'filtered' (a recharge record of another service)
    or the reject reason, by the same rules the reports and jobs apply.
    """
    rc = R.classify(R.decode(read_feed(spark, tables_dir, "recharge_feed")))
    tp = T.classify(T.decode(read_feed(spark, tables_dir, "topup_feed")))
    od = O.classify(read_feed(spark, tables_dir, "order_feed"))
    parts = [df.select(*RECORD_KEY, "outcome") for df in (rc, tp, od)]
    return distinct_records(parts[0].unionByName(parts[1]).unionByName(parts[2]))


def feed_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per feed that were used, filtered out or rejected, by reason."""
    return P.feed_quality_summary(record_outcomes(spark, tables_dir)) \
        .where(F.col("records") > 0)


def feed_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that occurs in the JSON feeds, with its kinds of value and the times it was seen."""
    columns = [*RECORD_KEY, "record_ts", "value"]
    return field_profile(P.union_feeds(*[read_feed(spark, tables_dir, f) for f in ("recharge_feed", "topup_feed")], cols=columns))
