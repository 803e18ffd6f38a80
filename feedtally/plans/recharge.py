"""Recharge monitoring reports over the stored tables.

Each function takes a session and the folder holding the tables
(``recharge_feed``, ``province_codes``) and returns the report as a lazy
DataFrame. Loading the province dictionary runs one small check job (a code
with two names stops the report); everything else stays lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtally.operators import recharge as R
from feedtally.operators import lookups as L
from feedtally.operators.lookups import CheckedLookup
from feedtally.operators.forecast import volume_forecast
from feedtally.operators.outages import channel_outages
from feedtally.operators.recovery import recharge_recovery as recovery
from feedtally.session import LoadedOnce
from feedtally.sources.tables import read_feed, read_table, table_path


_DICTIONARIES = LoadedOnce()


def load_dictionary(spark: SparkSession, tables_dir: str) -> CheckedLookup:
    """The checked province dictionary, loaded once per application and file version."""
    return _DICTIONARIES.get(
        spark, table_path(tables_dir, "province_codes"),
        lambda: L.province_dictionary(read_table(spark, tables_dir, "province_codes")))


def facts(spark: SparkSession, tables_dir: str, extra: list[str] | None = None,
          extra_fields: list[str] | None = None) -> DataFrame:
    feed = read_feed(spark, tables_dir, "recharge_feed")
    return R.fact_rows(feed, load_dictionary(spark, tables_dir), extra, extra_fields)


def recharge_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw recharge record decoded into the six notification fields."""
    return R.recharge_decode(read_feed(spark, tables_dir, "recharge_feed"))


def recharge_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable recharge records with the first reason, set aside instead of failing."""
    return R.recharge_rejects(read_feed(spark, tables_dir, "recharge_feed"))


def recharge_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact per usable notification: day, hour, province, fee and success flag."""
    return facts(spark, tables_dir)


def province_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checked province dictionary (fails on a code with two names)."""
    return load_dictionary(spark, tables_dir).df


def recharge_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, successful fee total and successes per request day, hour and province."""
    return R.recharge_measures(facts(spark, tables_dir))


def recharge_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time attempts, successful fee total and successes, in one row."""
    return R.recharge_totals(facts(spark, tables_dir))


def recharge_daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recharge attempts per request day, failures included."""
    return R.recharge_daily_orders(facts(spark, tables_dir))


def recharge_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts per request hour and province."""
    return R.recharge_failures(facts(spark, tables_dir))


def province_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and success percentage per province."""
    return R.province_success(facts(spark, tables_dir))


def provinces_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provinces ranked by attempts, busiest first, with success percentage."""
    return R.provinces_by_volume(R.province_success(facts(spark, tables_dir)))


def top_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest provinces with their success percentage."""
    return R.top_provinces(R.province_success(facts(spark, tables_dir)), 10)


def recharge_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and successful fee total per request hour (the live job's report)."""
    return R.recharge_hourly(facts(spark, tables_dir))


def recharge_channel_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success rate per payment channel, to spot failing channels."""
    rows = facts(spark, tables_dir, ["channelCode"], extra_fields=["channelCode"])
    return R.recharge_channel_success(rows)


def recharge_failure_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts per result message and province, to group failures by cause."""
    rows = facts(spark, tables_dir, ["retMsg"], extra_fields=["retMsg"])
    return R.recharge_failure_messages(rows)


def recharge_daily_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request day and province: attempts, successes, fee total, success percentage."""
    return R.recharge_daily_province(facts(spark, tables_dir))


def province_hourly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provinces ranked by attempts within each request hour."""
    return R.province_hourly_rank(facts(spark, tables_dir))


def recharge_failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour and province groups whose failure share needs attention."""
    return R.recharge_failure_alerts(facts(spark, tables_dir))


def unknown_province_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per province code that the dictionary does not know."""
    dictionary = load_dictionary(spark, tables_dir)
    feed = read_feed(spark, tables_dir, "recharge_feed")
    rows = R.fact_rows(feed, dictionary, extra=["provinceCode"])
    return R.unknown_province_codes(rows, dictionary)


def recharge_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request-to-notification time of each fact, in milliseconds."""
    return R.recharge_latency(facts(spark, tables_dir, ["requestId", "receiveNotifyTime"]))


def recharge_latency_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency count, mean, minimum and maximum per request hour."""
    return R.recharge_latency_by_hour(recharge_latency(spark, tables_dir))


def late_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts that reached the feed more than an hour after their request."""
    return R.late_notifications(facts(spark, tables_dir, ["requestId", "record_ts"]))


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per band of arrival delay after the request."""
    return R.lateness_profile(facts(spark, tables_dir, ["requestId", "record_ts"]))


def duplicate_request_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids carried by more than one record."""
    return R.duplicate_request_ids(facts(spark, tables_dir, ["requestId", "record_ts"]))


def recharge_sliding_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, successes and fee total in 10-minute windows sliding by 5 minutes."""
    return R.recharge_sliding_volume(facts(spark, tables_dir, ["requestId"]))


def recharge_hour_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far late notifications changed each hour's figures after its end."""
    return R.recharge_hour_revisions(R.fact_rows(read_feed(spark, tables_dir, "recharge_feed"), None, ["record_ts"]))


def recharge_channel_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages of payment channels: runs of at least five failed recharges without a success."""
    feed = read_feed(spark, tables_dir, "recharge_feed")
    return channel_outages(R.fact_rows(feed, None, ["requestId", "channelCode"], extra_fields=["channelCode"]))


def recharge_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed recharges that the same phone made good within a day, and lost customers, per day and channel."""
    feed = read_feed(spark, tables_dir, "recharge_feed")
    return recovery(R.fact_rows(feed, None, ["requestId", "phoneno", "channelCode"], extra_fields=["phoneno", "channelCode"]))


def recharge_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast attempts per channel and hour of the latest week, beside those that came."""
    feed = read_feed(spark, tables_dir, "recharge_feed")
    return volume_forecast(R.fact_rows(feed, None, ["record_ts", "channelCode"], extra_fields=["channelCode"]))
