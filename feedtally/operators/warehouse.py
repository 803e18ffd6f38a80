"""Tables of usable records split by day, what is computed from them, and the region mart.

A load adds the records that a table doesn't hold yet, so it can be repeated, also
after it stopped half-way. Late records join the day that they belong to. Only the
days that occur in a load are read again, and of those only the record keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions import columns as C
from feedtally.operators import orders as O
from feedtally.operators import recharge as R
from feedtally.operators import topups as T
from feedtally.operators.ipranges import RangeIndex, with_ip_province
from feedtally.operators.records import distinct_records
from feedtally.schemas import RECORD_KEY
from feedtally.session import checkpoint_root
from feedtally.streaming.sinks import path_exists

#: Buckets of a sketch of different phones, as a power of two: an error of 0.8%, in 16 kB.
SKETCH_SIZE = 14


def day_of_request(key: Column | str) -> Column:
    """The date of a yyyyMMdd key; NULL if it is none."""
    key = C.col_of(key)
    return F.when(key.rlike(r"\A[0-9]{8}\z"), F.try_to_date(key, "yyyyMMdd"))


def recharge_rows(feed: DataFrame) -> DataFrame:
    """Every recharge record with its outcome and the columns that are stored of a fact."""
    checked = R.with_outcome(R.classify(R.decode(feed, ["channelCode"])))
    return checked.select(*RECORD_KEY, "record_ts", "value", "outcome", day_of_request(C.time_key("requestId", 8)).alias("day"),
                          C.time_key("requestId", 10).alias("hour"), "requestId", "provinceCode", "channelCode", "amount", "success")


def topup_rows(feed: DataFrame) -> DataFrame:
    """Every top-up record with its outcome and the columns that are stored of a fact."""
    return T.classify(T.decode(feed)).select(
        *RECORD_KEY, "record_ts", "value", "outcome", C.normalized_day("date").alias("day"), "date",
        F.col("phoneNum").alias("phone"), C.to_money("money").alias("money"))


def order_rows(feed: DataFrame) -> DataFrame:
    """Every order line with its outcome and the columns that are stored of a fact."""
    field = lambda i: F.get(F.col("_f"), i)
    day = F.when(C.is_integer_text(field(0)), C.day_of_epoch_millis(field(0).try_cast("bigint")))
    return O.classify(feed).select(
        *RECORD_KEY, "record_ts", "value", "outcome", day.alias("day"), C.ip_number(field(1)).alias("ip_num"),
        field(2).alias("category"), field(4).try_cast("bigint").alias("money"))


def of_days(table: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of a table split by day that fall on ``days``, and those without a day. Files of other days aren't read."""
    return table.join(days.where("day IS NOT NULL"), "day", "left_semi").unionByName(table.where("day IS NULL"), allowMissingColumns=True)


def add_new(rows: DataFrame, table: str) -> None:
    """Append the records of ``rows`` (stored, each once) that the Parquet table doesn't hold yet, split by day."""
    spark = rows.sparkSession
    if path_exists(spark, table):
        stored = spark.read.schema(rows.schema).parquet(table).select(*RECORD_KEY, "day")
        rows = rows.join(of_days(stored, rows.select("day").distinct()).drop("day"), RECORD_KEY, "left_anti")
    # Rebalancing gives each day few files and splits a day that holds much of the load.
    rows.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(table)


def load_feed(rows: DataFrame, table: str) -> DataFrame:
    """Add a feed's facts to ``table`` and its rejected records to ``<table>_rejects``; returns the facts of this load.

    ``rows`` come from ``recharge_rows``, ``topup_rows`` or ``order_rows``. Each record
    is decoded once. Rejected records are split by the day of their arrival.
    """
    checkpoint_root(rows.sparkSession)
    fact = F.col("outcome") == "fact"
    kept = rows.where(F.col("outcome") != "filtered").withColumn("value", F.when(~fact, F.col("value")))
    kept = distinct_records(kept).checkpoint()
    facts = kept.where(fact).drop("outcome", "value")
    add_new(facts, table)
    add_new(kept.where(~fact).select(*RECORD_KEY, F.col("outcome").alias("reason"), "value", C.utc_date("record_ts").alias("day")),
            f"{table}_rejects")
    return facts


def refresh_topup_summaries(facts: DataFrame, table: str, summaries: str) -> None:
    """Replace the summaries of the days on which ``facts`` fall by new ones from the stored top-ups.

    A summary holds number, amount and a sketch of the different phones of one day.
    """
    spark = facts.sparkSession
    stored = of_days(spark.read.schema(facts.schema).parquet(table), facts.select("day").distinct())
    daily = stored.groupBy("day").agg(F.count(F.lit(1)).alias("topups"), F.sum("money").cast("decimal(38,2)").alias("amount"),
                                      F.hll_sketch_agg("phone", SKETCH_SIZE).alias("phones"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(summaries)


def topup_figures(summaries: DataFrame, *keys: Column) -> DataFrame:
    """Top-ups, amount and estimated different phones of all ``summaries`` with equal ``keys``."""
    return summaries.groupBy(*keys).agg(
        F.sum("topups").alias("topups"), F.sum("amount").cast("decimal(38,2)").alias("amount"),
        F.hll_sketch_estimate(F.hll_union_agg("phones")).alias("phones"))


def topup_period_figures(summaries: DataFrame) -> DataFrame:
    """``topup_figures`` of every day, week (from Monday) and month."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start")) for p in ("week", "month")],
                                F.struct(F.lit("day").alias("period"), F.col("day").alias("start"))))
    placed = summaries.withColumn("p", periods)
    return topup_figures(placed, F.col("p.period").alias("period"), F.col("p.start").alias("start"))


def region_mart(recharges: DataFrame, orders: DataFrame, index: RangeIndex) -> DataFrame:
    """Recharges and order sales side by side for each day and province.

    ``recharges`` need the yyyyMMdd key day, province and amount, ``orders`` day, ip_num
    and money. Orders are summed by address before it is looked up.
    """
    fees = recharges.groupBy(day_of_request("day").alias("day"), "province").agg(
        F.count(F.lit(1)).alias("recharges"), F.sum("amount").alias("fees"))
    addresses = orders.groupBy("day", "ip_num").agg(F.count(F.lit(1)).alias("orders"), F.sum("money").alias("sales"))
    sales = with_ip_province(addresses, index).groupBy("day", "province").agg(F.sum("orders").alias("orders"), F.sum("sales").alias("sales"))
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    return fees.unionByName(sales, allowMissingColumns=True).groupBy("day", "province").agg(
        total("recharges", "bigint"), total("fees", "decimal(38,2)"), total("orders", "bigint"), total("sales", "bigint"))
