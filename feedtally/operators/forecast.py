"""Forecast of hourly recharge attempts per payment channel for a week ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions import columns as C
from feedtally.session import checkpoint_root

#: Days before the forecast week that it is learned from: each weekday twice.
LEARNED_DAYS = 14


def volume_forecast(facts: DataFrame) -> DataFrame:
    """Attempts and forecast for each channel and hour of the latest week, learned from what was known before it.

    ``facts`` need record_ts and channelCode. A channel's forecast for a day is its mean on
    that weekday, spread over the hours as its attempts were on all learned days: hours
    are noisy, so each draws on 14 days, while weekdays keep their own level. Weekdays
    that a shorter history lacks get the channel's daily mean.
    """
    checkpoint_root(facts.sparkSession)
    start = F.when(F.col("hour").rlike(r"\A[0-9]{10}\z"), C.utc_timestamp("hour", "yyyyMMddHH"))
    counts = (facts.select(F.struct("channelCode").alias("channel"), C.utc_date(start).alias("day"), F.substring("hour", 9, 2).cast("int").alias("h"),
                           C.utc_date("record_ts").alias("arrived"))
              .where(F.col("day").isNotNull()).groupBy("channel", "day", "h", "arrived").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    known = counts.withColumn("week", counts.select(F.date_sub(F.max("day"), 6)).scalar())
    history = known.where((F.col("day") < F.col("week")) & (F.col("arrived") < F.col("week")))
    recent = history.where(F.col("day") >= F.date_sub("week", LEARNED_DAYS))

    days = F.expr("sequence(oldest, date_sub(week, 1))")
    span = recent.groupBy("week").agg(F.min("day").alias("oldest")).select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"), F.size(days).alias("all_days"), days.alias("days")) \
        .select("weekday", "all_days", F.size(F.filter("days", lambda d: F.weekday(d) == F.col("weekday"))).alias("same_days"))
    totals = recent.groupBy("channel").agg(F.sum("n").alias("total"))
    by_weekday = recent.groupBy("channel", F.weekday("day").alias("weekday")).agg(F.sum("n").alias("on_weekday"))
    by_hour = recent.groupBy("channel", "h").agg(F.sum("n").alias("in_hour"))
    came = known.where(F.col("day") >= F.col("week")).groupBy("channel", "day", "h").agg(F.sum("n").alias("orders"))

    place = F.explode(F.sequence(F.lit(0), F.lit(167)))
    hours = history.select("channel", "week").distinct().select("channel", "week", place.alias("i")).select(
        "channel", F.expr("date_add(week, int(i div 24))").alias("day"), (F.col("i") % 24).alias("h")).withColumn("weekday", F.weekday("day"))
    level = F.when(F.col("same_days") > 0, F.coalesce("on_weekday", F.lit(0)) / F.col("same_days")).otherwise(F.col("total") / F.col("all_days"))
    joined = (hours.join(came, ["channel", "day", "h"], "left").join(totals, "channel", "left").join(by_weekday, ["channel", "weekday"], "left")
              .join(by_hour, ["channel", "h"], "left").join(span, "weekday", "left"))
    return joined.select("channel.channelCode", F.concat(F.date_format("day", "yyyyMMdd"), F.lpad(F.col("h").cast("string"), 2, "0")).alias("hour"),
                         F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                         F.coalesce(level * F.col("in_hour") / F.col("total"), F.lit(0.0)).cast("double").alias("expected"))
