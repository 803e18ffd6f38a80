"""Order log lines: checks, facts and sales reports.

A line is ``epoch_millis ip category product money``, split on single spaces.
Reports that need the buyer province aggregate by address first (map-side),
so the range lookup joins one row per distinct address instead of one per
order; a gateway address carrying a large share of the orders collapses to a
single row before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions import columns as C
from feedtally.operators.ipranges import LOOKUP_MISS, RangeIndex, with_ip_province
from feedtally.operators.records import distinct_records, first_reason
from feedtally.operators.scans import top_k_per_group
from feedtally.schemas import RECORD_KEY

REJECT_REASONS = ["no_value", "too_few_fields", "bad_money", "bad_ip"]


def classify(feed: DataFrame) -> DataFrame:
    """Split each line and add ``outcome``: 'fact' or the first reject reason."""
    fields = C.space_fields(F.col("value"))
    split = feed.select(*RECORD_KEY, "record_ts", "value", fields.alias("_f"))
    f = F.col("_f")
    outcome = first_reason(
        (F.col("value").isNull(), "no_value"),
        (F.size(f) < 5, "too_few_fields"),
        (~C.is_integer_text(F.get(f, 4)), "bad_money"),
        (~C.is_ipv4(F.get(f, 1)), "bad_ip"),
        default="fact")
    return split.withColumn("outcome", outcome)


def order_rejects(feed: DataFrame) -> DataFrame:
    rejected = classify(feed).where(F.col("outcome") != "fact")
    return distinct_records(rejected.select(*RECORD_KEY, F.col("outcome").alias("reason"), "value"))


def order_fact_rows(feed: DataFrame, with_day: bool = False) -> DataFrame:
    """One row per usable order: ip, ip_num, category, money (and order day)."""
    usable = classify(feed).where(F.col("outcome") == "fact")
    f = F.col("_f")
    cols = [*RECORD_KEY, F.get(f, 1).alias("ip"), C.ip_number(F.get(f, 1)).alias("ip_num"),
            F.get(f, 2).alias("category"), F.get(f, 4).cast("bigint").alias("money")]
    if with_day:
        t = F.get(f, 0)
        cols.append(F.when(C.is_integer_text(t), C.day_of_epoch_millis(t.cast("bigint")))
                    .alias("day"))
    return distinct_records(usable.select(*cols))


def order_facts(feed: DataFrame) -> DataFrame:
    return order_fact_rows(feed)


def order_ip_province(facts: DataFrame, index: RangeIndex) -> DataFrame:
    out = with_ip_province(facts, index, "ip_num", "province")
    return out.select(*RECORD_KEY, "ip_num", "province")


def sales_total(facts: DataFrame) -> DataFrame:
    return facts.agg(F.coalesce(F.sum("money"), F.lit(0)).cast("long").alias("amount"))


def sales_by_category(facts: DataFrame) -> DataFrame:
    return facts.groupBy("category").agg(F.sum("money").cast("long").alias("amount"))


def _per_address(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy("ip_num", *keys).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("money").alias("amount"))


def sales_by_province(facts: DataFrame, index: RangeIndex) -> DataFrame:
    located = with_ip_province(_per_address(facts), index)
    return located.groupBy("province").agg(F.sum("amount").cast("long").alias("amount"))


def sales_by_province_category(facts: DataFrame, index: RangeIndex) -> DataFrame:
    located = with_ip_province(_per_address(facts, "category"), index)
    return located.groupBy("province", "category").agg(
        F.sum("orders").cast("long").alias("orders"), F.sum("amount").cast("long").alias("amount"))


def top_categories_per_province(by_province_category: DataFrame, k: int = 3) -> DataFrame:
    top = top_k_per_group(by_province_category, ["province"],
                          [F.col("amount").desc(), F.col("category").asc()], k)
    return top.select("province", "rank_no", "category", "amount")


def sales_daily_by_category(facts_with_day: DataFrame) -> DataFrame:
    return facts_with_day.groupBy("day", "category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("money").cast("long").alias("amount"))


def order_hot_addresses(facts: DataFrame, index: RangeIndex, n: int = 20) -> DataFrame:
    """The ``n`` addresses with the most orders (ties by address), with province.

    ``orderBy(...).limit(n)`` plans as a distributed top-n (each task keeps its
    best ``n``), so only ``n`` rows per task reach the final merge.
    """
    per = _per_address(facts)
    top = per.orderBy(F.col("orders").desc(), F.col("ip_num").asc()).limit(n)
    located = with_ip_province(top, index)
    w = Window.orderBy(F.col("orders").desc(), F.col("ip_num").asc())
    return located.select(F.row_number().over(w).cast("int").alias("rank_no"), "ip_num",
                          C.dotted_ip("ip_num").alias("ip"), "province",
                          "orders", F.col("amount").cast("long").alias("amount"))


def unmatched_ip_blocks(facts: DataFrame, index: RangeIndex) -> DataFrame:
    located = with_ip_province(_per_address(facts), index)
    missed = located.where(F.col("province") == LOOKUP_MISS)
    block = F.shiftright("ip_num", 16)
    return missed.groupBy(block.alias("block")).agg(
        F.sum("orders").cast("long").alias("orders"), F.sum("amount").cast("long").alias("amount")) \
        .select("block", C.dotted_ip(F.shiftleft("block", 16)).alias("block_start"),
                "orders", "amount")


def distinct_order_ips_daily_approx(facts_with_day: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per order day (mergeable, one pass)."""
    return facts_with_day.groupBy("day").agg(
        F.approx_count_distinct("ip_num", rsd).cast("long").alias("addresses"),
        F.count(F.lit(1)).alias("orders"))
