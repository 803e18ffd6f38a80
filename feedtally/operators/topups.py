"""Phone top-ups: checks, facts and reports.

Day and month keys are prefixes of the date text as sent, as the running job
keys them; ``topup_normalized_day`` gives the calendar day for reports that
must group padded and unpadded dates together. A few phones carry a large
share of the top-ups: per-phone sums use map-side partial aggregation, the
monthly top-ten uses a partial window-group limit, and sessions sum each half
hour of a phone first, so no phone's rows meet in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions import columns as C
from feedtally.operators.records import decode_json, distinct_records, first_reason
from feedtally.operators.scans import top_k_per_group
from feedtally.schemas import RECORD_KEY, TOPUP_FIELDS

REJECT_REASONS = ["unparsable", "no_phone", "bad_money", "bad_date"]
#: Top-up time text accepted by the session report: zero-padded yyyy-MM-dd HH:mm:ss.
FULL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def decode(feed: DataFrame) -> DataFrame:
    return decode_json(feed, TOPUP_FIELDS, keep=RECORD_KEY + ["record_ts", "value"])


def classify(decoded: DataFrame) -> DataFrame:
    outcome = first_reason(
        (~F.col("ok"), "unparsable"),
        (F.col("phoneNum").isNull(), "no_phone"),
        (C.to_money("money").isNull(), "bad_money"),
        (F.col("date").isNull() | (F.length("date") < 10), "bad_date"),
        default="fact")
    return decoded.withColumn("outcome", outcome)


def topup_rejects(feed: DataFrame) -> DataFrame:
    rejected = classify(decode(feed)).where(F.col("outcome") != "fact")
    return distinct_records(rejected.select(*RECORD_KEY, F.col("outcome").alias("reason"), "value"))


def topup_fact_rows(feed: DataFrame, keep_date: bool = False) -> DataFrame:
    """One row per usable top-up: phone as sent, money, day and month keys."""
    usable = classify(decode(feed)).where(F.col("outcome") == "fact")
    cols = [*RECORD_KEY, F.col("phoneNum").alias("phone"), C.to_money("money").alias("money"),
            C.time_key("date", 10).alias("day"), C.time_key("date", 7).alias("month")]
    if keep_date:
        cols.append("date")
    return distinct_records(usable.select(*cols))


def topup_facts(feed: DataFrame) -> DataFrame:
    return topup_fact_rows(feed)


def topup_normalized_day(feed: DataFrame) -> DataFrame:
    """Each JSON top-up with a date, its date as sent and as a calendar day."""
    dec = decode(feed).where(F.col("ok") & F.col("date").isNotNull())
    out = dec.select(*RECORD_KEY, F.col("date").alias("raw_date"),
                     C.normalized_day("date").alias("day"))
    return distinct_records(out)


def topup_daily_total(facts: DataFrame) -> DataFrame:
    return facts.groupBy("day").agg(F.sum("money").cast("decimal(38,2)").alias("amount"))


def topup_daily_normalized_total(facts_with_date: DataFrame) -> DataFrame:
    return facts_with_date.groupBy(C.normalized_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("topups"), F.sum("money").cast("decimal(38,2)").alias("amount"))


def topup_hourly_total(facts_with_date: DataFrame) -> DataFrame:
    """Top-ups and exact total per hour key (first 13 characters of the date
    text, 'yyyy-MM-dd HH'). Dates without an hour part give a shorter key and
    form their own rows."""
    return facts_with_date.groupBy(C.time_key("date", 13).alias("hour")).agg(
        F.count(F.lit(1)).alias("topups"), F.sum("money").cast("decimal(38,2)").alias("amount"))


def topup_monthly_sum(facts: DataFrame) -> DataFrame:
    """Per (month, phone) the sum of amounts each truncated toward zero to whole yuan."""
    return facts.groupBy("month", "phone").agg(
        F.sum(F.col("money").cast("long")).cast("long").alias("amount"))


def topup_monthly_avg(facts: DataFrame) -> DataFrame:
    """Per (month, phone) the exact sum divided by the number of top-ups."""
    return facts.groupBy("month", "phone").agg(
        (F.sum("money").cast("double") / F.count(F.lit(1))).alias("avg_amount"))


def topup_top_phones_monthly(facts: DataFrame, k: int = 10) -> DataFrame:
    per = facts.groupBy("month", "phone").agg(
        F.sum("money").cast("decimal(38,2)").alias("amount"), F.count(F.lit(1)).alias("topups"))
    top = top_k_per_group(per, ["month"], [F.col("amount").desc(), F.col("phone").asc()], k)
    return top.select("month", "rank_no", "phone", "amount", "topups")


def topup_sessions(facts_with_date: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per phone, runs of top-ups with no quiet gap over ``gap_seconds``.

    Only zero-padded 'yyyy-MM-dd HH:mm:ss' times that exist are used. Top-ups
    of a phone in the same block of ``gap_seconds`` always share a session, so
    they are summed first, before any shuffle. The ordered comparison then
    sees at most one row per phone and block, however busy a phone is.
    """
    ts = F.when(F.col("date").rlike(FULL_TIME), C.utc_timestamp("date", "yyyy-MM-dd HH:mm:ss"))
    timed = facts_with_date.select("phone", "money", ts.alias("ts")).where(F.col("ts").isNotNull())
    blocks = timed.groupBy("phone", F.floor(F.unix_seconds("ts") / gap_seconds).alias("_block")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"),
        F.count(F.lit(1)).alias("n"), F.sum("money").alias("money"))
    ordered = Window.partitionBy("phone").orderBy("_block")
    quiet = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(ordered))
    starts = blocks.withColumn("_start", F.when(quiet.isNull() | (quiet > gap_seconds), F.col("first")))
    return starts.withColumn("session_start", F.max("_start").over(ordered)) \
        .groupBy("phone", "session_start").agg(
            F.max("last").alias("session_end"), F.sum("n").alias("topups"),
            F.sum("money").cast("decimal(38,2)").alias("amount"))


def distinct_phones_monthly_approx(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct phones per month, with the exact fact count."""
    return facts.groupBy("month").agg(
        F.approx_count_distinct("phone", rsd).cast("long").alias("phones"),
        F.count(F.lit(1)).alias("facts"))


def topup_double_charges(feed: DataFrame, max_gap: int = 300) -> DataFrame:
    """Top-ups that follow one of the same phone and amount within ``max_gap`` seconds.

    Only zero-padded 'yyyy-MM-dd HH:mm:ss' times that exist are used. A
    predecessor so near lies in the same stretch of that length or the one
    before, so each top-up is compared within two stretches, and a busy phone is
    spread over many tasks.
    """
    usable = classify(decode(feed)).where(F.col("outcome") == "fact")
    time = F.when(F.col("date").rlike(FULL_TIME), F.unix_seconds(C.utc_timestamp("date", "yyyy-MM-dd HH:mm:ss")))
    timed = distinct_records(usable.select(*RECORD_KEY, F.col("phoneNum").alias("phone"), C.to_money("money").alias("money"),
                                           time.alias("_time"), F.sha2("value", 256).alias("_message"))
                             .where(F.col("_time").isNotNull()))
    stretch = F.floor(F.col("_time") / (max_gap + 1))
    placed = timed.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("_stretch", stretch + F.col("_later"))
    order = Window.partitionBy("phone", "money", "_stretch").orderBy("_time", *RECORD_KEY)
    compared = placed.withColumn("gap_seconds", F.col("_time") - F.lag("_time").over(order)) \
        .withColumn("same_message", F.col("_message") == F.lag("_message").over(order))
    return compared.where((F.col("_later") == 0) & (F.col("gap_seconds") <= max_gap)) \
        .select(*RECORD_KEY, "phone", "money", "gap_seconds", "same_message")
