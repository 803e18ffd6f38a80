"""The live jobs as Structured Streaming queries.

Every job reads a topic stream (``sources``) and writes through an idempotent
sink (``sinks``) with its own checkpoint, so a restart resumes from the saved
source position and state without loss or double counting.

* Per-batch reports (``recharge_hourly_job`` and the per-batch variants)
  aggregate each micro-batch inside ``foreachBatch`` and store the rows under
  the batch id; their sum over batches is the running report.
* Running counters (control counters, top-up and order counters, the hourly
  upsert table, word count) keep totals in Spark's state store and publish
  the changed keys' absolute values after each batch.
* Rejected records are quarantined with their reason by the same batch
  function, or by a stateless companion query where the main query is an
  aggregation.

The jobs expect a stream that gives each record once, as the sources do.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtally.functions import columns as C
from feedtally.operators import orders as O
from feedtally.operators import recharge as R
from feedtally.operators import text as X
from feedtally.operators import topups as TP
from feedtally.operators.ipranges import RangeIndex, with_ip_province
from feedtally.operators.lookups import CheckedLookup
from feedtally.schemas import RECORD_KEY, TOPUP_TOPIC
from feedtally.session import STATE_SETTINGS, settings
from feedtally.streaming.sinks import BatchTable, CounterStore, Writer, hash_sink
from feedtally.streaming.sources import TRIGGER_SECONDS

#: Default trigger of the live jobs.
TRIGGER = f"{TRIGGER_SECONDS} seconds"
#: Trigger value that processes everything available, then stops (backfills, tests).
AVAILABLE_NOW = "available-now"
#: State partitions that a query may have on any cluster, since one that grows with its load may start small.
MIN_STATE_PARTITIONS = 32
#: Seconds that a lookup may take to reach the executors, since it waits for the tasks of other queries.
BROADCAST_SECONDS = 3600

#: Columns of the quarantine tables and of the hourly report.
REJECTS_SCHEMA = "topic string, part_no int, record_offset bigint, reason string, value string"
HOURLY_SCHEMA = "hour string, orders bigint, amount decimal(38,2)"
FAILURES_SCHEMA = "hour string, province string, failures bigint"
#: Columns of the feed archive (partition columns last).
ARCHIVE_SCHEMA = ("part_no int, record_offset bigint, record_ts timestamp, value string, "
                  "topic string, day date")

#: Counter names of the recharge control counters: orders, fee total, successes.
ORDERS_FIELD = "订单数"
AMOUNT_FIELD = "充值金额"
SUCCESSES_FIELD = "充值成功数"
#: Hash and field names of the order sales counters: total sales, by category,
#: by province.
SALES_TOTAL_HASH = "问题1"
SALES_TOTAL_FIELD = "总成交量"
SALES_CATEGORY_HASH = "问题2"
SALES_PROVINCE_HASH = "问题3"
#: Name of the recharge control counters in a store that holds others too.
RECHARGE_HASH = "recharge"


@dataclass
class RunningJob:
    """Started queries and the stores they write."""

    queries: list[StreamingQuery]
    stores: dict = field(default_factory=dict)

    def await_all(self) -> None:
        for q in self.queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def state_partitions(spark: SparkSession) -> int:
    """Partitions of a new query's state: the session's shuffle partitions, but at most two for each core, or ``MIN_STATE_PARTITIONS``.

    Every batch opens and saves the state of every partition, however few rows it has, and
    each of these tasks reports figures for every partition, so that reports grow with the
    square of their number.
    """
    most = max(MIN_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), most)


def start(spark: SparkSession, writer, checkpoint: str, trigger: str | None, name: str | None = None) -> StreamingQuery:
    """Start a query with ``STATE_SETTINGS`` and ``state_partitions``; it keeps the settings that it starts with."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    with settings(spark, STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(state_partitions(spark)),
                                           "spark.sql.broadcastTimeout": str(BROADCAST_SECONDS)}):
        return writer.start()


def _quarantine(stream: DataFrame, classify: Callable[[DataFrame], DataFrame], reasons: list[str],
                out_dir: str, trigger: str | None) -> tuple[StreamingQuery, BatchTable]:
    """A stateless query storing rejected records with their reason, per batch."""
    table = BatchTable(f"{out_dir}/rejects", REJECTS_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        rejected = classify(batch).where(F.col("outcome").isin(*reasons))
        table.write(rejected.select(*RECORD_KEY, F.col("outcome").alias("reason"), "value"), batch_id)

    q = start(stream.sparkSession, stream.writeStream.foreachBatch(write), f"{out_dir}/checkpoint-rejects", trigger)
    return q, table


def _recharge_checked(batch: DataFrame) -> DataFrame:
    return R.classify(R.decode(batch))


# ------------------------------------------------------------ recharge jobs

def recharge_hourly_job(stream: DataFrame, dictionary: CheckedLookup | None, out_dir: str,
                        trigger: str | None = TRIGGER, publish: Writer | None = None) -> RunningJob:
    """The live recharge job: per batch, hourly attempts and fee total, plus rejects.

    Rows are stored under the batch id, so a replayed batch replaces its rows;
    summing the table over batches gives the running hourly report. ``publish``
    (such as ``sinks.jdbc_sink``) takes the rows in place of the job's own table.
    """
    report = BatchTable(f"{out_dir}/report", HOURLY_SCHEMA)
    rejects = BatchTable(f"{out_dir}/rejects", REJECTS_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        checked = _recharge_checked(batch).persist()
        try:
            rejects.write(checked.where(F.col("outcome").isin(*R.REJECT_REASONS))
                          .select(*RECORD_KEY, F.col("outcome").alias("reason"), "value"), batch_id)
            facts = R.facts_from_checked(checked, dictionary, dedup=False)
            (publish or report.write)(R.recharge_hourly(facts), batch_id)
        finally:
            checked.unpersist()

    q = start(stream.sparkSession, stream.writeStream.foreachBatch(per_batch),
              f"{out_dir}/checkpoint", trigger)
    return RunningJob([q], {"report": report, "rejects": rejects})


def hourly_from_batches(report: DataFrame) -> DataFrame:
    """The running hourly report from its per-batch rows."""
    return report.groupBy("hour").agg(F.sum("orders").cast("long").alias("orders"),
                                      F.sum("amount").cast("decimal(38,2)").alias("amount"))


def recharge_per_batch_job(stream: DataFrame, dictionary: CheckedLookup, out_dir: str,
                           report: Callable[[DataFrame], DataFrame],
                           trigger: str | None = TRIGGER,
                           schema: str | None = None) -> RunningJob:
    """Any recharge report computed per micro-batch and appended under the batch id.

    ``schema`` (DDL of the report's columns) is what the table reads back as
    before any batch wrote rows.
    """
    table = BatchTable(f"{out_dir}/report", schema)
    rejects = BatchTable(f"{out_dir}/rejects", REJECTS_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        checked = _recharge_checked(batch).persist()
        try:
            rejects.write(checked.where(F.col("outcome").isin(*R.REJECT_REASONS))
                          .select(*RECORD_KEY, F.col("outcome").alias("reason"), "value"), batch_id)
            table.write(report(R.facts_from_checked(checked, dictionary, dedup=False)), batch_id)
        finally:
            checked.unpersist()

    q = start(stream.sparkSession, stream.writeStream.foreachBatch(per_batch),
              f"{out_dir}/checkpoint", trigger)
    return RunningJob([q], {"report": table, "rejects": rejects})


def control_counter_rows(facts: DataFrame) -> DataFrame:
    """Each fact as its contributions to the control counters (field, value)."""
    one = F.lit(1).cast("decimal(38,2)")
    parts = F.array(
        F.struct(F.lit(ORDERS_FIELD).alias("field"), one.alias("value")),
        F.struct(F.lit(AMOUNT_FIELD).alias("field"), F.col("amount").cast("decimal(38,2)").alias("value")),
        F.struct(F.lit(SUCCESSES_FIELD).alias("field"),
                 F.col("success").cast("decimal(38,2)").alias("value")),
        F.struct(F.col("day").alias("field"), one.alias("value")))
    return facts.select(F.explode(parts).alias("c")).select("c.field", "c.value")


def sum_counters(rows: DataFrame, keys: list[str], value_type: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("value").cast(value_type).alias("value"))


def recharge_control_counters_job(stream: DataFrame, dictionary: CheckedLookup | None, out_dir: str,
                                  trigger: str | None = TRIGGER, publish: Writer | None = None,
                                  quarantine: bool = True) -> RunningJob:
    """All-time orders, fee total and successes, and orders per request day, as counters.

    ``publish`` (such as ``sinks.hash_sink``) takes the changed counters in place of the job's own store.
    Another job over the same topic may keep the ``quarantine``.
    """
    facts = R.facts_from_checked(_recharge_checked(stream), dictionary, dedup=False)
    counters = sum_counters(control_counter_rows(facts), ["field"], "decimal(38,2)")
    store = CounterStore(f"{out_dir}/counters", ["field"], schema="field string, value decimal(38,2)")
    q = start(stream.sparkSession, counters.writeStream.outputMode("update").foreachBatch(publish or store.write),
              f"{out_dir}/checkpoint", trigger)
    if not quarantine:
        return RunningJob([q], {"counters": store})
    rq, rejects = _quarantine(stream, _recharge_checked,
                              R.REJECT_REASONS, out_dir, trigger)
    return RunningJob([q, rq], {"counters": store, "rejects": rejects})


def recharge_hourly_upsert_job(stream: DataFrame, dictionary: CheckedLookup, out_dir: str,
                               trigger: str | None = TRIGGER) -> RunningJob:
    """Keep a keyed hourly table current: each batch writes the new totals of the hours that it changed."""
    facts = R.facts_from_checked(_recharge_checked(stream), dictionary, dedup=False)
    target = CounterStore(f"{out_dir}/hourly", ["hour"], ("orders", "amount"), HOURLY_SCHEMA)
    q = start(stream.sparkSession, R.recharge_hourly(facts).writeStream.outputMode("update").foreachBatch(target.write),
              f"{out_dir}/checkpoint", trigger)
    return RunningJob([q], {"target": target})


@dataclass
class ResumableReport:
    """An hourly report whose batches count once the positions after them are saved.

    The save is the last thing that a batch writes. If a job stops before it, readers
    leave the batch's rows out, and the records are read again by whoever goes on from
    the saved positions.
    """

    report: BatchTable
    positions: CounterStore

    def hourly(self, spark: SparkSession) -> DataFrame:
        """The report summed over the batches whose positions are saved."""
        saved = self.positions.table.read(spark).select("batch_id").distinct()
        return hourly_from_batches(self.report.read(spark).join(saved, "batch_id", "left_semi"))


def recharge_resume_job(stream: DataFrame, out_dir: str, group_id: str = "recharge-monitor",
                        trigger: str | None = TRIGGER) -> RunningJob:
    """The hourly recharge report of a consumer group that goes on where it stopped.

    ``stream`` starts at the group's saved positions (``sources.from_positions``, or
    ``sources.starting_offsets`` for Kafka). Each batch writes its rejects and hourly
    rows under its batch id and then the next position of each partition. Started again
    with the same ``out_dir``, the job repeats the batch that it was in, which replaces
    what that batch has written.
    """
    report = BatchTable(f"{out_dir}/report", HOURLY_SCHEMA)
    rejects = BatchTable(f"{out_dir}/rejects", REJECTS_SCHEMA)
    positions = CounterStore(f"{out_dir}/positions", ["group_id", "topic", "part_no"], ("next_offset", "saved_ts"),
                             "group_id string, topic string, part_no int, next_offset bigint, saved_ts timestamp")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        checked = _recharge_checked(batch).persist()
        try:
            rejects.write(checked.where(F.col("outcome").isin(*R.REJECT_REASONS))
                          .select(*RECORD_KEY, F.col("outcome").alias("reason"), "value"), batch_id)
            report.write(R.recharge_hourly(R.facts_from_checked(checked, None, dedup=False)), batch_id)
            read_to = checked.groupBy("topic", "part_no").agg((F.max("record_offset") + 1).alias("next_offset"))
            positions.write(read_to.select(F.lit(group_id).alias("group_id"), "*", F.current_timestamp().alias("saved_ts")), batch_id)
        finally:
            checked.unpersist()

    q = start(stream.sparkSession, stream.writeStream.foreachBatch(per_batch), f"{out_dir}/checkpoint", trigger)
    return RunningJob([q], {"hourly": ResumableReport(report, positions), "positions": positions, "rejects": rejects})


def recharge_reports_job(stream: DataFrame, dictionary: CheckedLookup, out_dir: str,
                         trigger: str | None = TRIGGER) -> RunningJob:
    """Decode the topic once per batch and feed all five recharge reports.

    The batch's facts are cached once and feed, each stored under the batch
    id: the control counters (the batch's contribution; their sum over
    batches is the all-time value), failures per hour and province, province
    success and hourly volume, and the quarantine.
    """
    tables = {name: BatchTable(f"{out_dir}/{name}", ddl) for name, ddl in (
        ("failures", FAILURES_SCHEMA),
        ("province_success", "province string, orders bigint, successes bigint, success_pct decimal(4,1)"),
        ("hourly", HOURLY_SCHEMA), ("rejects", REJECTS_SCHEMA),
        ("control", "field string, value decimal(38,2)"))}

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        checked = _recharge_checked(batch).persist()
        try:
            tables["rejects"].write(checked.where(F.col("outcome").isin(*R.REJECT_REASONS))
                                    .select(*RECORD_KEY, F.col("outcome").alias("reason"), "value"),
                                    batch_id)
            facts = R.facts_from_checked(checked, dictionary, dedup=False).persist()
            try:
                tables["control"].write(sum_counters(control_counter_rows(facts), ["field"],
                                                     "decimal(38,2)"), batch_id)
                tables["failures"].write(R.recharge_failures(facts), batch_id)
                tables["province_success"].write(R.province_success_counts(facts), batch_id)
                tables["hourly"].write(R.recharge_hourly(facts), batch_id)
            finally:
                facts.unpersist()
        finally:
            checked.unpersist()

    q = start(stream.sparkSession, stream.writeStream.foreachBatch(per_batch),
              f"{out_dir}/checkpoint", trigger)
    return RunningJob([q], tables)


def recharge_hourly_watermarked(stream: DataFrame, dictionary: CheckedLookup, out_dir: str,
                                lateness: str = "2 hours", trigger: str | None = TRIGGER) -> RunningJob:
    """Hourly attempts and fee total by request time, emitted once an hour closes.

    The watermark trails the latest request time by ``lateness``; an hour is
    written once the watermark passes its end, and records arriving later
    than that are left out. State is dropped with each closed hour.
    """
    checked = _recharge_checked(stream)
    facts = R.facts_from_checked(checked, dictionary, extra=["requestId"], dedup=False)
    timed = facts.withColumn("request_ts", F.timestamp_millis(C.millis_of_text("requestId"))) \
        .where(F.col("request_ts").isNotNull()) \
        .withWatermark("request_ts", lateness)
    hourly = timed.groupBy(F.window("request_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(38,2)").alias("amount"))
    closed = hourly.select(C.utc_hour_key("w.start").alias("hour"),
                           F.col("w.start").alias("hour_start"), "orders", "amount")
    table = BatchTable(f"{out_dir}/closed",
                       "hour string, hour_start timestamp, orders bigint, amount decimal(38,2)")

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    q = start(stream.sparkSession, closed.writeStream.outputMode("append").foreachBatch(write),
              f"{out_dir}/checkpoint", trigger)
    return RunningJob([q], {"closed": table})


# ---------------------------------------------------------- top-up and order jobs

def topup_counter_rows(facts: DataFrame, topic: str = TOPUP_TOPIC) -> DataFrame:
    """Daily totals under the topic's hash; whole-yuan sums per phone under the month's hash."""
    parts = F.array(
        F.struct(F.lit(topic).alias("hash"), F.col("day").alias("field"),
                 F.col("money").cast("decimal(38,2)").alias("value")),
        F.struct(F.col("month").alias("hash"), F.col("phone").alias("field"),
                 F.col("money").cast("long").cast("decimal(38,2)").alias("value")))
    return facts.select(F.explode(parts).alias("c")).select("c.hash", "c.field", "c.value")


def topup_counters_job(stream: DataFrame, out_dir: str, trigger: str | None = TRIGGER,
                       publish: Writer | None = None) -> RunningJob:
    """Daily top-up totals and monthly sums per phone, as running counters (to ``publish``, if given)."""
    checked = TP.classify(TP.decode(stream)).where(F.col("outcome") == "fact")
    facts = checked.select(F.col("phoneNum").alias("phone"), C.to_money("money").alias("money"),
                           C.time_key("date", 10).alias("day"), C.time_key("date", 7).alias("month"))
    counters = sum_counters(topup_counter_rows(facts), ["hash", "field"], "decimal(38,2)")
    store = CounterStore(f"{out_dir}/counters", ["hash", "field"],
                         schema="hash string, field string, value decimal(38,2)")
    q = start(stream.sparkSession, counters.writeStream.outputMode("update").foreachBatch(publish or store.write),
              f"{out_dir}/checkpoint", trigger)
    rq, rejects = _quarantine(stream,
                              lambda b: TP.classify(TP.decode(b)), TP.REJECT_REASONS, out_dir, trigger)
    return RunningJob([q, rq], {"counters": store, "rejects": rejects})


def order_counter_rows(located: DataFrame) -> DataFrame:
    parts = F.array(
        F.struct(F.lit(SALES_TOTAL_HASH).alias("hash"), F.lit(SALES_TOTAL_FIELD).alias("field"),
                 F.col("money").alias("value")),
        F.struct(F.lit(SALES_CATEGORY_HASH).alias("hash"), F.col("category").alias("field"),
                 F.col("money").alias("value")),
        F.struct(F.lit(SALES_PROVINCE_HASH).alias("hash"), F.col("province").alias("field"),
                 F.col("money").alias("value")))
    return located.select(F.explode(parts).alias("c")).select("c.hash", "c.field", "c.value")


def order_sales_counters_job(stream: DataFrame, index: RangeIndex, out_dir: str,
                             trigger: str | None = TRIGGER, publish: Writer | None = None) -> RunningJob:
    """Total sales, sales per category and per buyer province, as running counters (to ``publish``, if given).

    The range index is checked and built once at start; each batch joins it
    as a static (broadcast when small enough) side.
    """
    usable = O.classify(stream).where(F.col("outcome") == "fact")
    f = F.col("_f")
    facts = usable.select(C.ip_number(F.get(f, 1)).alias("ip_num"), F.get(f, 2).alias("category"),
                          F.get(f, 4).cast("bigint").alias("money"))
    located = with_ip_province(facts, index)
    counters = sum_counters(order_counter_rows(located), ["hash", "field"], "bigint")
    store = CounterStore(f"{out_dir}/counters", ["hash", "field"],
                         schema="hash string, field string, value bigint")
    q = start(stream.sparkSession, counters.writeStream.outputMode("update").foreachBatch(publish or store.write),
              f"{out_dir}/checkpoint", trigger)
    rq, rejects = _quarantine(stream, O.classify, O.REJECT_REASONS,
                              out_dir, trigger)
    return RunningJob([q, rq], {"counters": store, "rejects": rejects})


def live_publishing_job(recharges: Callable[[], DataFrame], topups: DataFrame, orders: DataFrame, index: RangeIndex, out_dir: str,
                        trigger: str | None = TRIGGER, report: Writer | None = None,
                        key_value_client: Callable | None = None) -> RunningJob:
    """Publish the hourly recharge report to a relational table and all running counters to a key-value store.

    ``report`` (such as ``sinks.jdbc_sink``) replaces the rows of a batch that comes
    again; ``key_value_client`` makes a client with ``hset(name, field, value)`` and gets
    absolute values, so neither store changes when a batch is replayed. Without them the
    rows go to tables below ``out_dir``. ``recharges`` opens the recharge stream, which two
    queries read. The recharge counters get the name 'recharge', others that of their hash.
    """
    def counters(name: str | None = None) -> Writer | None:
        return None if key_value_client is None else hash_sink(key_value_client, name)

    jobs = {
        "reports": recharge_hourly_job(recharges(), None, f"{out_dir}/reports", trigger, report),
        "recharge": recharge_control_counters_job(recharges(), None, f"{out_dir}/recharge", trigger, counters(RECHARGE_HASH), quarantine=False),
        "topups": topup_counters_job(topups, f"{out_dir}/topups", trigger, counters()),
        "orders": order_sales_counters_job(orders, index, f"{out_dir}/orders", trigger, counters())}
    return RunningJob([q for job in jobs.values() for q in job.queries],
                      {f"{name}-{store}": kept for name, job in jobs.items() for store, kept in job.stores.items()})


# ------------------------------------------------------------------- text and taps

def word_count_job(lines: DataFrame, out_dir: str, trigger: str | None = None,
                   console: bool = False) -> RunningJob:
    """Running token counts; the complete table is emitted after each trigger.

    Each trigger's complete table is stored under its batch id (the newest is
    the current result; the one before stays for its readers);
    ``console=True`` also prints it, as a development aid.
    """
    counts = X.word_count(X.word_tokens(lines))
    table = BatchTable(f"{out_dir}/counts", "word string, count bigint")

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
        table.drop_before(batch.sparkSession, batch_id - 1)
        if console:
            batch.show(truncate=False)

    q = start(lines.sparkSession, counts.writeStream.outputMode("complete").foreachBatch(write),
              f"{out_dir}/checkpoint", trigger)
    return RunningJob([q], {"counts": table})


def latest_batch(table: DataFrame) -> DataFrame:
    """Rows of the newest batch of a per-batch table."""
    newest = table.select(F.max("batch_id")).scalar()
    return table.where(F.col("batch_id") == newest).drop("batch_id")


def topic_tap_job(stream: DataFrame, out_dir: str, group_id: str = "topic-tap",
                  trigger: str | None = TRIGGER) -> RunningJob:
    """Pass raw records through and save the next position of each partition per batch."""
    tap = BatchTable(f"{out_dir}/records",
                     "topic string, part_no int, record_offset bigint, value string")
    positions = CounterStore(f"{out_dir}/positions", ["group_id", "topic", "part_no"], ("next_offset",),
                             "group_id string, topic string, part_no int, next_offset bigint")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tap.write(batch.select(*RECORD_KEY, "value"), batch_id)
            positions.write(batch.groupBy("topic", "part_no").agg(
                (F.max("record_offset") + 1).alias("next_offset"))
                .withColumn("group_id", F.lit(group_id)), batch_id)
        finally:
            batch.unpersist()

    q = start(stream.sparkSession, stream.writeStream.foreachBatch(per_batch),
              f"{out_dir}/checkpoint", trigger)
    return RunningJob([q], {"records": tap, "positions": positions})


def saved_positions(positions: CounterStore, spark) -> DataFrame:
    """Largest saved next position per (group, topic, partition) over all batches."""
    log = positions.table.read(spark)
    return log.groupBy("group_id", "topic", "part_no").agg(F.max("next_offset").alias("next_offset"))


def feed_archive_job(stream: DataFrame, out_dir: str, trigger: str | None = TRIGGER) -> RunningJob:
    """Archive each record once, in folders per topic and arrival day.

    The file sink commits each batch's files in its log, so a restarted job
    neither loses nor repeats files; readers of the folder see committed files
    only.
    """
    rows = stream.select(
        *RECORD_KEY, "record_ts", C.utc_date("record_ts").alias("day"), "value")
    writer = rows.writeStream.format("parquet").option("path", f"{out_dir}/archive") \
        .partitionBy("topic", "day").outputMode("append")
    q = start(stream.sparkSession, writer, f"{out_dir}/checkpoint", trigger)
    return RunningJob([q], {"archive": f"{out_dir}/archive"})
