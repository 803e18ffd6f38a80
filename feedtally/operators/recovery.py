"""Failed recharges that the same phone made good soon afterwards.

Time is cut into blocks as long as the wait that counts as soon. A success within
that wait lies in the failure's own block or the next. In the own block one exists
if the last success there isn't before the failure, in the next if the first success
there isn't too late. So two times for each phone and block answer for all failures,
and no phone's records are ever sorted or paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.columns import millis_of_text


def recharge_recovery(facts: DataFrame, max_hours: int = 24) -> DataFrame:
    """Failures, recovered failures and lost phones of each day and channel.

    ``facts`` need requestId, phoneno and channelCode. Those without a phone or a real
    request time are left out. A failure is recovered if its phone has a success at the
    same time or up to ``max_hours`` later, through any channel; a phone is lost if any
    of its failures there isn't.
    """
    wait = max_hours * 3_600_000
    timed = facts.select("day", "channelCode", "phoneno", "success", millis_of_text("requestId").alias("at")) \
        .where(F.col("at").isNotNull() & F.col("phoneno").isNotNull()) \
        .withColumn("block", F.floor((F.col("at") - F.pmod("at", F.lit(wait))) / wait))
    of_block = timed.where(F.col("success") == 1).groupBy("phoneno", "block").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    none = F.lit(None).cast("long")
    told = F.inline(F.array(F.struct(F.col("block").alias("block"), F.col("last").alias("last"), none.alias("next")),
                            F.struct((F.col("block") - 1).alias("block"), none.alias("last"), F.col("first").alias("next"))))
    successes = of_block.select("phoneno", told).groupBy("phoneno", "block").agg(F.max("last").alias("last"), F.min("next").alias("next"))
    # Failures of one moment share their fate, so they are counted before the join.
    failed = timed.where(F.col("success") == 0).groupBy("day", "channelCode", "phoneno", "block", "at").agg(F.count(F.lit(1)).alias("n"))
    soon = F.coalesce(F.col("last") >= F.col("at"), F.lit(False)) | F.coalesce(F.col("next") <= F.col("at") + wait, F.lit(False))
    by_phone = failed.join(successes, ["phoneno", "block"], "left").groupBy("day", "channelCode", "phoneno").agg(
        F.sum("n").alias("failures"), F.sum(F.when(soon, F.col("n")).otherwise(0)).alias("recovered"))
    return by_phone.groupBy("day", "channelCode").agg(
        F.sum("failures").alias("failures"), F.sum("recovered").alias("recovered"),
        F.count_if(F.col("recovered") < F.col("failures")).alias("lost_phones"))
