"""Recharge notifications: decoding, checks, facts and reports.

The path of every recharge report is

    feed -> decode JSON -> classify (fact / filtered / reject reason)
         -> keep facts -> one row per record -> province name -> aggregate

Each report is a plain DataFrame function of the facts, so the same code runs
over a stored table, inside a streaming aggregation, or per micro-batch.
Aggregations use partial (map-side) aggregation, so a province or hour that
carries a large share of the records is combined in every task before the
shuffle and cannot overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions import columns as C
from feedtally.operators.lookups import CheckedLookup, UNKNOWN_PROVINCE, with_province
from feedtally.operators.records import decode_json, distinct_records, first_reason
from feedtally.schemas import RECHARGE_FIELDS, RECORD_KEY

#: The serviceName of a recharge notification (case-sensitive).
RECHARGE_SERVICE = "reChargeNotifyReq"
#: The bussinessRst of a successful recharge.
SUCCESS_RESULT = "0000"

#: Reject reasons, in the order they are tested.
REJECT_REASONS = ["unparsable", "no_service", "no_result", "bad_request_id", "bad_fee"]


def decode(feed: DataFrame, extra_fields: list[str] | None = None) -> DataFrame:
    """Key, ``ok`` and the notification fields as text (one row per input row)."""
    fields = RECHARGE_FIELDS + list(extra_fields or [])
    return decode_json(feed, fields, keep=RECORD_KEY + ["record_ts", "value"])


def recharge_decode(feed: DataFrame) -> DataFrame:
    """One row per record with ``ok`` and the six notification fields as text."""
    out = decode(feed).select(*RECORD_KEY, "ok", *RECHARGE_FIELDS)
    return distinct_records(out)


def classify(decoded: DataFrame) -> DataFrame:
    """Add ``outcome``: 'fact', 'filtered' (another service) or the first reject reason."""
    sn, br = F.col("serviceName"), F.col("bussinessRst")
    rid, fee = F.col("requestId"), F.col("chargefee")
    outcome = first_reason(
        (~F.col("ok"), "unparsable"),
        (sn.isNull(), "no_service"),
        (sn != RECHARGE_SERVICE, "filtered"),
        (br.isNull(), "no_result"),
        (rid.isNull() | (F.length(rid) < 10), "bad_request_id"),
        ((br == SUCCESS_RESULT) & C.to_money(fee).isNull(), "bad_fee"),
        default="fact")
    return decoded.withColumn("outcome", outcome)


def recharge_rejects(feed: DataFrame) -> DataFrame:
    """Records that cannot be used, each with the first reason and the raw value."""
    checked = classify(decode(feed))
    rejected = checked.where(F.col("outcome").isin(*REJECT_REASONS))
    out = rejected.select(*RECORD_KEY, F.col("outcome").alias("reason"), "value")
    return distinct_records(out)


def with_outcome(df: DataFrame) -> DataFrame:
    """``amount`` is the fee of a '0000' result, else 0; ``success`` is 1 when amount != 0.

    A zero fee on a '0000' result is a failure and a negative one a success.
    The fee of a failed attempt is never parsed.
    """
    amount = F.when(F.col("bussinessRst") == SUCCESS_RESULT, C.to_money("chargefee")) \
        .otherwise(F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")
    return df.withColumn("amount", amount) \
        .withColumn("success", (F.col("amount") != 0).cast("int"))


def fact_rows(feed: DataFrame, dictionary: CheckedLookup | None, extra: list[str] | None = None,
              extra_fields: list[str] | None = None, dedup: bool = True) -> DataFrame:
    """Usable notifications, one per record, with day, hour, province, amount, success.

    ``extra`` keeps more decoded columns (requestId, record_ts, ...) for
    reports that need them. Facts are filtered before deduplication, so only
    narrow fact rows are shuffled. ``dedup=False`` skips that shuffle for a
    source that already holds each record once (such as the feed archive).
    """
    checked = classify(decode(feed, extra_fields))
    return facts_from_checked(checked, dictionary, extra, dedup=dedup)


def facts_from_checked(checked: DataFrame, dictionary: CheckedLookup | None,
                       extra: list[str] | None = None, dedup: bool = True) -> DataFrame:
    """Facts from classified rows (see ``classify``); ``dedup`` drops repeated records.

    Without a dictionary the facts have no province.
    """
    extra = list(extra or [])
    usable = checked.where(F.col("outcome") == "fact")
    facts = with_outcome(usable).select(
        *RECORD_KEY,
        C.time_key("requestId", 8).alias("day"),
        C.time_key("requestId", 10).alias("hour"),
        "provinceCode", "amount", "success", *[c for c in extra if c != "provinceCode"])
    if dedup:
        facts = distinct_records(facts)
    if dictionary is None:
        return facts.select(*RECORD_KEY, "day", "hour", "amount", "success", *extra)
    facts = with_province(facts, dictionary, "provinceCode", "province", UNKNOWN_PROVINCE)
    keep = ["day", "hour", "province", "amount", "success"] + extra
    return facts.select(*RECORD_KEY, *keep)


def recharge_facts(feed: DataFrame, dictionary: CheckedLookup) -> DataFrame:
    return fact_rows(feed, dictionary)


# ---------------------------------------------------------------- reports

def _measures(facts: DataFrame, *keys: str) -> DataFrame:
    grouped = facts.groupBy(*keys) if keys else facts.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
        F.sum("success").cast("long").alias("successes"))


def recharge_measures(facts: DataFrame) -> DataFrame:
    """Attempts, successful fee total and successes per (day, hour, province)."""
    return _measures(facts, "day", "hour", "province")


def recharge_totals(facts: DataFrame) -> DataFrame:
    """All-time totals in exactly one row (zeros when there are no facts)."""
    m = _measures(facts)
    return m.select(
        F.col("orders").cast("long").alias("orders"),
        F.coalesce("amount", F.lit(0).cast("decimal(38,2)")).alias("amount"),
        F.coalesce("successes", F.lit(0).cast("long")).alias("successes"))


def recharge_daily_orders(facts: DataFrame) -> DataFrame:
    """Attempts per request day, failures included."""
    return facts.groupBy("day").agg(F.count(F.lit(1)).alias("orders"))


def recharge_hour_revisions(facts: DataFrame) -> DataFrame:
    """Each hour's attempts and fee total as known at its end, and as they are with all late notifications.

    ``facts`` need record_ts. Hours that are no real yyyyMMddHH are left out.
    """
    start = F.when(F.col("hour").rlike(r"\A[0-9]{10}\z"), C.utc_timestamp("hour", "yyyyMMddHH"))
    timed = facts.withColumn("_start", start).where(F.col("_start").isNotNull())
    in_time = F.unix_micros("record_ts") < F.unix_micros("_start") + 3_600_000_000
    return timed.groupBy("hour").agg(
        F.count_if(in_time).alias("orders_at_end"),
        F.sum(F.when(in_time, F.col("amount")).otherwise(F.lit(0))).cast("decimal(38,2)").alias("amount_at_end"),
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(38,2)").alias("amount"),
        F.max("record_ts").alias("last_arrival"))


def recharge_failures(facts: DataFrame) -> DataFrame:
    """Failed attempts per (hour, province); groups without failures are kept."""
    return facts.groupBy("hour", "province").agg(
        (F.count(F.lit(1)) - F.sum("success")).cast("long").alias("failures"))


def province_success_counts(facts: DataFrame) -> DataFrame:
    """Attempts, successes and success percentage (half up, one decimal) per province."""
    m = _measures(facts, "province")
    return m.select("province", "orders", "successes",
                    C.percent_half_up("successes", "orders").alias("success_pct"))


def province_success(facts: DataFrame) -> DataFrame:
    """Attempts and success percentage (half up, one decimal) per province."""
    return province_success_counts(facts).drop("successes")


def provinces_by_volume(report: DataFrame) -> DataFrame:
    """Rank province_success rows by attempts, busiest first, ties by name.

    The input has one row per dictionary province plus the unknown group, so
    its size is bounded by the checked dictionary and a single ordered window
    over it is cheap.
    """
    w = Window.orderBy(F.col("orders").desc(), F.col("province").asc())
    return report.select(F.row_number().over(w).cast("int").alias("rank_no"),
                         "province", "orders", "success_pct")


def top_provinces(report: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest provinces with their success percentage."""
    return provinces_by_volume(report).where(F.col("rank_no") <= n)


def recharge_hourly(facts: DataFrame) -> DataFrame:
    """Attempts (all) and successful fee total per request hour."""
    return _measures(facts, "hour").select("hour", "orders", "amount")


def recharge_channel_success(facts_with_channel: DataFrame) -> DataFrame:
    """Attempts, successes, fee total and success percentage per payment channel.

    ``channelCode`` is taken as sent; a missing code is its own (NULL) row.
    """
    m = _measures(facts_with_channel, "channelCode")
    return m.select("channelCode", "orders", "successes", "amount",
                    C.percent_half_up("successes", "orders").alias("success_pct"))


def recharge_failure_messages(facts_with_message: DataFrame) -> DataFrame:
    """Failed attempts per result message (``retMsg`` as sent, whole text) and province.

    Distinct messages are few, so map-side partial aggregation reduces even
    long message texts to one row per task before the shuffle.
    """
    failed = facts_with_message.where(F.col("success") == 0)
    return failed.groupBy("retMsg", "province").agg(F.count(F.lit(1)).alias("failures"))


def recharge_daily_province(facts: DataFrame) -> DataFrame:
    m = _measures(facts, "day", "province")
    return m.select("day", "province", "orders", "successes", "amount",
                    C.percent_half_up("successes", "orders").alias("success_pct"))


def province_hourly_rank(facts: DataFrame) -> DataFrame:
    """Rank provinces within each request hour by attempts (ties by name).

    Rows are ranked after aggregation; an hour holds at most one row per
    dictionary province plus the unknown group.
    """
    m = facts.groupBy("hour", "province").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("hour").orderBy(F.col("orders").desc(), F.col("province").asc())
    return m.select("hour", F.row_number().over(w).cast("int").alias("rank_no"), "province", "orders")


def recharge_failure_alerts(facts: DataFrame, min_orders: int = 10,
                            max_failure_pct: float = 25) -> DataFrame:
    """(hour, province) groups with at least ``min_orders`` attempts and a failure
    share of at least ``max_failure_pct`` percent."""
    m = facts.groupBy("hour", "province").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.count(F.lit(1)) - F.sum("success")).cast("long").alias("failures"))
    flagged = m.where((F.col("orders") >= min_orders)
                      & (F.col("failures") * 100 >= F.lit(max_failure_pct) * F.col("orders")))
    return flagged.select("hour", "province", "orders", "failures",
                          C.percent_half_up("failures", "orders").alias("failure_pct"))


def unknown_province_codes(facts_with_code: DataFrame, dictionary: CheckedLookup) -> DataFrame:
    """Facts per province code (as sent) that matches no dictionary code; NULL is its own row."""
    dim = dictionary.df.select(F.col("code"))
    unmatched = facts_with_code.join(dim, facts_with_code["provinceCode"] == dim["code"], "left_anti")
    return unmatched.groupBy(F.col("provinceCode").alias("code")) \
        .agg(F.count(F.lit(1)).alias("orders"))


def with_request_millis(facts: DataFrame) -> DataFrame:
    return facts.withColumn("request_ms", C.millis_of_text("requestId"))


def recharge_latency(facts: DataFrame) -> DataFrame:
    """Notify time minus request time in milliseconds (NULL when either is unreadable)."""
    latency = C.millis_of_text("receiveNotifyTime") - C.millis_of_text("requestId")
    return facts.select(*RECORD_KEY, "hour", "province", latency.alias("latency_ms"))


def recharge_latency_by_hour(latency: DataFrame) -> DataFrame:
    known = latency.where(F.col("latency_ms").isNotNull())
    return known.groupBy("hour").agg(
        F.count(F.lit(1)).alias("facts"),
        F.avg("latency_ms").cast("double").alias("avg_ms"),
        F.min("latency_ms").alias("min_ms"),
        F.max("latency_ms").alias("max_ms"))


def _arrival_delay_us(facts: DataFrame) -> DataFrame:
    """Arrival (record_ts) minus request time, in microseconds."""
    req_ms = C.millis_of_text("requestId")
    return facts.withColumn("delay_us", C.micros_of("record_ts") - req_ms * 1000)


def late_notifications(facts: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Facts that reached the feed more than ``limit_seconds`` after their request."""
    d = _arrival_delay_us(facts)
    lag = F.floor(F.col("delay_us") / F.lit(1_000_000.0)).cast("long")
    out = d.select(*RECORD_KEY, "hour", "province", lag.alias("lag_seconds"))
    return out.where(F.col("lag_seconds") > limit_seconds)


#: Lateness bands as (label, upper bound in seconds, exclusive), in order.
LATENESS_BANDS = [("under_1m", 60), ("1m_to_1h", 3600), ("1h_to_1d", 86400)]


def lateness_profile(facts: DataFrame) -> DataFrame:
    """Facts per band of arrival delay after the request time."""
    d = F.col("delay_us")
    band = F.when(d.isNull(), "unparsed").when(d < 0, "negative")
    for label, upper in LATENESS_BANDS:
        band = band.when(d < upper * 1_000_000, label)
    band = band.otherwise("over_1d")
    return _arrival_delay_us(facts).groupBy(band.alias("band")) \
        .agg(F.count(F.lit(1)).alias("facts"))


def duplicate_request_ids(facts: DataFrame) -> DataFrame:
    """Request ids carried by two or more distinct records (messages sent twice)."""
    return facts.groupBy("requestId").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("record_ts").alias("first_offset_ts")).where(F.col("records") >= 2)


def recharge_sliding_volume(facts: DataFrame, length: str = "10 minutes",
                            slide: str = "5 minutes") -> DataFrame:
    """Attempts, successes and fee total per sliding window of request time."""
    ts = F.timestamp_millis(C.millis_of_text("requestId"))
    timed = facts.withColumn("request_ts", ts).where(F.col("request_ts").isNotNull())
    agg = timed.groupBy(F.window("request_ts", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("success").cast("long").alias("successes"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "orders", "successes", "amount")
