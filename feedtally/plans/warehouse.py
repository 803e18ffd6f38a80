"""Loads into day-split tables, figures kept from them, and the region mart, over the stored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.operators import orders as O
from feedtally.operators import settlement as S
from feedtally.operators import warehouse as W
from feedtally.plans.recharge import facts as recharge_facts
from feedtally.plans.sales import load_index
from feedtally.session import work_dir
from feedtally.sources.tables import read_feed
from feedtally.streaming.sinks import jdbc_replace_table


def load_warehouse(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Add the usable records of all three feeds to the tables below ``target``; describes what these hold by day."""
    parts = []
    for source, table, rows, amount in (("recharge", "recharge_feed", W.recharge_rows, "amount"), ("topup", "topup_feed", W.topup_rows, "money"),
                                        ("order", "order_feed", W.order_rows, "money")):
        facts = W.load_feed(rows(read_feed(spark, tables_dir, table)), f"{target}/{source}")
        stored = spark.read.schema(facts.schema).parquet(f"{target}/{source}")
        parts.append(stored.groupBy(F.lit(source).alias("source"), "day").agg(
            F.count(F.lit(1)).alias("records"), F.sum(amount).cast("decimal(38,2)").alias("amount")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def fact_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: usable records of all feeds stored by day; returns records and amount of each table's days."""
    return load_warehouse(spark, tables_dir, work_dir(spark, "fact-warehouse"))


def load_topup_summaries(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Add top-ups to the table below ``target`` and bring the summaries of their days up to date; returns all summaries."""
    facts = W.load_feed(W.topup_rows(read_feed(spark, tables_dir, "topup_feed")), f"{target}/topup")
    W.refresh_topup_summaries(facts, f"{target}/topup", f"{target}/daily")
    return spark.read.schema("topups bigint, amount decimal(38,2), phones binary, day date").parquet(f"{target}/daily")


def topup_period_figures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: top-ups, amount and different phones of every day, week and month, from stored daily summaries."""
    return W.topup_period_figures(load_topup_summaries(spark, tables_dir, work_dir(spark, "topup-summaries")))


def export_region_mart(spark: SparkSession, tables_dir: str, target: str, jdbc_url: str | None = None,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Build the region mart and replace the table ``target`` by it: a database table with ``jdbc_url``, else a Parquet one."""
    orders = O.order_fact_rows(read_feed(spark, tables_dir, "order_feed"), with_day=True)
    mart = W.region_mart(recharge_facts(spark, tables_dir), orders, load_index(spark, tables_dir))
    if jdbc_url:
        jdbc_replace_table(mart, jdbc_url, target, properties)
        return mart
    mart.write.mode("overwrite").parquet(target)
    return spark.read.schema(mart.schema).parquet(target)


def region_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: recharges and order sales side by side for each day and province, exported."""
    return export_region_mart(spark, tables_dir, work_dir(spark, "region-mart"))


def channel_settlement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: every successful request paid once, settled per day of arrival and payment channel."""
    target = work_dir(spark, "channel-settlement")
    S.settle(read_feed(spark, tables_dir, "recharge_feed"), target)
    return S.settlement_report(spark, target)
