"""Daily settlement of successful recharges with the payment channels.

Every request is paid once, by its earliest record. A run settles the days after
those that are settled already, and days count as settled only once the run has
written everything else. If it stops before that, the next run does them anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.columns import utc_date
from feedtally.operators import recharge as R
from feedtally.operators.records import distinct_records
from feedtally.schemas import RECORD_KEY
from feedtally.session import checkpoint_root
from feedtally.streaming.sinks import path_exists

SETTLED_SCHEMA = ("requestId string, record_ts timestamp, topic string, part_no int, record_offset bigint, "
                  "channelCode string, amount decimal(18,2), day string, booked_day date")


def settled_through(spark: SparkSession, table: str) -> dt.date | None:
    """The last settled day."""
    if not path_exists(spark, f"{table}/runs"):
        return None
    return spark.read.schema("through date").parquet(f"{table}/runs").agg(F.max("through")).first()[0]


def settled_requests(spark: SparkSession, table: str, through: dt.date | None) -> DataFrame:
    """The record that each request was settled by, up to the day ``through``."""
    if through is None:
        return spark.createDataFrame([], SETTLED_SCHEMA)
    return spark.read.schema(SETTLED_SCHEMA).parquet(f"{table}/settled").where(F.col("booked_day") <= F.lit(through))


def _write_days(rows: DataFrame, path: str) -> None:
    rows.hint("rebalance", "booked_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("booked_day").parquet(path)


def settle(feed: DataFrame, table: str, through: dt.date | None = None) -> None:
    """Settle the days of ``feed`` that aren't settled yet, up to ``through`` (default: its latest day; it must be over).

    Below ``table``, split by booked day: ``settled`` holds the record that each request
    is paid by, ``differing`` repeats with another fee or channel, and ``rejects``
    unusable records with their reason. Later records of settled days change nothing.
    """
    spark = feed.sparkSession
    checkpoint_root(spark)
    before = settled_through(spark, table)
    if before is not None:
        feed = feed.where(F.col("record_ts") >= F.lit(dt.datetime.combine(before + dt.timedelta(1), dt.time(), dt.timezone.utc)))
    if through is not None:
        feed = feed.where(F.col("record_ts") < F.lit(dt.datetime.combine(through + dt.timedelta(1), dt.time(), dt.timezone.utc)))
    rejected = F.col("outcome").isin(*R.REJECT_REASONS)
    rows = R.with_outcome(R.classify(R.decode(feed, ["channelCode"]))).where(rejected | (F.col("outcome") == "fact")).select(
        *RECORD_KEY, "record_ts", "outcome", "requestId", "channelCode", "amount", "success", F.substring("requestId", 1, 8).alias("day"),
        F.when(rejected, F.col("value")).alias("value"), utc_date("record_ts").alias("booked_day"))
    rows = distinct_records(rows).checkpoint()
    last = rows.agg(F.max("booked_day")).first()[0]
    if last is None:
        return
    paid = rows.where((F.col("outcome") == "fact") & (F.col("success") == 1))
    earliest = F.min(F.struct("record_ts", *RECORD_KEY, "channelCode", "amount", "day", "booked_day")).alias("r")
    new = paid.groupBy("requestId").agg(earliest).select("requestId", "r.*")
    _write_days(new.join(settled_requests(spark, table, before), "requestId", "left_anti"), f"{table}/settled")

    own = settled_requests(spark, table, last).select("requestId", *[F.col(c).alias(f"settled_{c}") for c in (*RECORD_KEY, "channelCode", "amount")])
    differs = (F.col("amount") != F.col("settled_amount")) | ~F.col("channelCode").eqNullSafe(F.col("settled_channelCode"))
    _write_days(paid.join(own, "requestId").where(differs).select(
        *RECORD_KEY, "requestId", "channelCode", "amount", "settled_channelCode", "settled_amount", "booked_day"), f"{table}/differing")
    _write_days(rows.where(rejected).select(*RECORD_KEY, F.col("outcome").alias("reason"), "value", "booked_day"), f"{table}/rejects")
    spark.createDataFrame([(last,)], "through date").coalesce(1).write.mode("append").parquet(f"{table}/runs")


def settlement_report(spark: SparkSession, table: str) -> DataFrame:
    """Recharges and fees of each settled day and channel, and how many were requested on another day."""
    other_day = ~F.col("day").eqNullSafe(F.date_format("booked_day", "yyyyMMdd"))
    return settled_requests(spark, table, settled_through(spark, table)).groupBy("booked_day", "channelCode").agg(
        F.count(F.lit(1)).alias("recharges"), F.sum("amount").cast("decimal(38,2)").alias("fees"), F.count_if(other_day).alias("other_day"))
