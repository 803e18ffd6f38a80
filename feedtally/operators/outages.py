"""Unbroken runs of failed recharges per payment channel.

A run is what lies between two successes, so failures belong to the same run
exactly when the channel has had the same number of successes before them. That
number adds up over stretches of time: successes of the days before, of the
minutes before within the day, and of the records before within the minute. No
window holds more than one channel's minute, minutes of a day, or days, and a
run that lasts for many stretches is put together by an ordinary aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.columns import time_key
from feedtally.session import checkpoint_root


def channel_outages(facts: DataFrame, min_failures: int = 5) -> DataFrame:
    """Runs of at least ``min_failures`` failures of a channel, in the order of requestId.

    ``facts`` need requestId, channelCode and success. Among equal requestIds
    failures come first. A missing channelCode is a channel of its own. Prefixes
    of requestId sort as the whole does, so they mark off the stretches even
    where they aren't a real time.
    """
    checkpoint_root(facts.sparkSession)
    channel = F.struct("channelCode").alias("_channel")  # in a struct, a missing code equals another in joins
    rows = facts.select(channel, "requestId", "success", time_key("requestId", 8).alias("_day"),
                        time_key("requestId", 12).alias("_minute")).checkpoint()

    def earlier(column: str, keys: list[str], order: list[str]):
        before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(before), F.lit(0))

    minutes = rows.groupBy("_channel", "_day", "_minute").agg(F.sum("success").alias("_n")) \
        .withColumn("_in_day", earlier("_n", ["_channel", "_day"], ["_minute"]))
    days = minutes.groupBy("_channel", "_day").agg(F.sum("_n").alias("_n")) \
        .select("_channel", "_day", earlier("_n", ["_channel"], ["_day"]).alias("_in_days"))
    parts = rows.withColumn("_in_minute", earlier("success", ["_channel", "_minute"], ["requestId", "success"])) \
        .where(F.col("success") == 0).groupBy("_channel", "_day", "_minute", "_in_minute").agg(
            F.min("requestId").alias("first_request"), F.max("requestId").alias("last_request"), F.count(F.lit(1)).alias("failures"))
    run = F.col("_in_minute") + F.col("_in_day") + F.col("_in_days")
    runs = parts.join(minutes, ["_channel", "_day", "_minute"]).join(days, ["_channel", "_day"]) \
        .groupBy("_channel", run.alias("_run")).agg(
            F.min("first_request").alias("first_request"), F.max("last_request").alias("last_request"),
            F.sum("failures").alias("failures"))
    return runs.where(F.col("failures") >= min_failures).select("_channel.channelCode", "first_request", "last_request", "failures")
