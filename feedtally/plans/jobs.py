"""The live jobs run over the stored tables, and the batch jobs.

Stream jobs replay a stored feed as a stream with the available-now trigger
into a fresh folder under the session's checkpoint root, wait for the end of
the input, and return what the job's stores hold. Deployed, the same job
functions (``feedtally.streaming.jobs``) run on a Kafka source with a
3-second trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.operators import recharge as R
from feedtally.operators.positions import latest_saves
from feedtally.plans.recharge import load_dictionary
from feedtally.plans.sales import load_index
from feedtally.session import work_dir
from feedtally.sources.tables import read_feed, read_table
from feedtally.streaming import alarms as A
from feedtally.streaming import jobs as J
from feedtally.streaming.sources import from_positions, read_table_stream


def _run(job: J.RunningJob) -> J.RunningJob:
    job.await_all()
    return job


def recharge_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live recharge job; returns the running hourly report summed from its batches."""
    job = _run(J.recharge_hourly_job(read_table_stream(spark, tables_dir, "recharge_feed"),
                                     load_dictionary(spark, tables_dir),
                                     work_dir(spark, "recharge-hourly"), J.AVAILABLE_NOW))
    return J.hourly_from_batches(job.stores["report"].read(spark))


def recharge_hourly_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly attempts and fee total per micro-batch, as appended to the report table."""
    job = _run(J.recharge_per_batch_job(read_table_stream(spark, tables_dir, "recharge_feed"),
                                        load_dictionary(spark, tables_dir),
                                        work_dir(spark, "recharge-hourly-per-batch"),
                                        R.recharge_hourly, J.AVAILABLE_NOW,
                                        schema=J.HOURLY_SCHEMA))
    return job.stores["report"].read(spark).select("batch_id", "hour", "orders", "amount")


def recharge_failures_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts per hour and province per micro-batch, as appended to the report table."""
    job = _run(J.recharge_per_batch_job(read_table_stream(spark, tables_dir, "recharge_feed"),
                                        load_dictionary(spark, tables_dir),
                                        work_dir(spark, "recharge-failures-per-batch"),
                                        R.recharge_failures, J.AVAILABLE_NOW,
                                        schema=J.FAILURES_SCHEMA))
    return job.stores["report"].read(spark).select("batch_id", "hour", "province", "failures")


def recharge_control_counters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live job: all-time recharge counters and attempts per day, as keyed counters."""
    job = _run(J.recharge_control_counters_job(
        read_table_stream(spark, tables_dir, "recharge_feed"), load_dictionary(spark, tables_dir),
        work_dir(spark, "recharge-control-counters"), J.AVAILABLE_NOW))
    return job.stores["counters"].read(spark).select("field", "value")


def recharge_hourly_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live job: a keyed hourly table kept current by merging each batch."""
    job = _run(J.recharge_hourly_upsert_job(
        read_table_stream(spark, tables_dir, "recharge_feed"), load_dictionary(spark, tables_dir),
        work_dir(spark, "recharge-hourly-upsert"), J.AVAILABLE_NOW))
    return job.stores["target"].read(spark)


def recharge_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live job: the hourly report of what group 'recharge-monitor' had not read at its latest saves."""
    saves = read_table(spark, tables_dir, "stream_positions").where(F.col("group_id") == "recharge-monitor")
    stream = from_positions(read_table_stream(spark, tables_dir, "recharge_feed"), latest_saves(saves))
    job = _run(J.recharge_resume_job(stream, work_dir(spark, "recharge-resume"), trigger=J.AVAILABLE_NOW))
    return job.stores["hourly"].hourly(spark)


def live_publishing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live job: what the report table and the key-value store hold, one row for each value."""
    job = _run(J.live_publishing_job(
        lambda: read_table_stream(spark, tables_dir, "recharge_feed"), read_table_stream(spark, tables_dir, "topup_feed"),
        read_table_stream(spark, tables_dir, "order_feed"), load_index(spark, tables_dir),
        work_dir(spark, "live-publishing"), J.AVAILABLE_NOW))
    hourly = J.hourly_from_batches(job.stores["reports-report"].read(spark))
    reports = hourly.unpivot("hour", [F.col("orders").cast("decimal(38,2)").alias("orders"), "amount"], "name", "value") \
        .select(F.lit("reports").alias("store"), "name", F.col("hour").alias("field"), "value")
    counters = [job.stores["recharge-counters"].read(spark).withColumn("hash", F.lit(J.RECHARGE_HASH)),
                job.stores["topups-counters"].read(spark), job.stores["orders-counters"].read(spark)]
    for kept in counters:
        reports = reports.unionByName(kept.select(F.lit("counters").alias("store"), F.col("hash").alias("name"), "field",
                                                  F.col("value").cast("decimal(38,2)").alias("value")))
    return reports


def recharge_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs all five recharge reports from one decode; returns rows written per store and batch."""
    job = _run(J.recharge_reports_job(
        read_table_stream(spark, tables_dir, "recharge_feed"), load_dictionary(spark, tables_dir),
        work_dir(spark, "recharge-reports"), J.AVAILABLE_NOW))
    parts = [table.read(spark).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("report"), "batch_id", "rows")
             for name, table in job.stores.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recharge_hourly_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours emitted once closed by the request-time watermark (2 hours of lateness)."""
    job = _run(J.recharge_hourly_watermarked(
        read_table_stream(spark, tables_dir, "recharge_feed"), load_dictionary(spark, tables_dir),
        work_dir(spark, "recharge-hourly-watermarked"), trigger=J.AVAILABLE_NOW))
    return job.stores["closed"].read(spark).select("hour", "hour_start", "orders", "amount", "batch_id")


def topup_counters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live job: daily top-up totals and monthly whole-yuan sums per phone."""
    job = _run(J.topup_counters_job(read_table_stream(spark, tables_dir, "topup_feed"),
                                    work_dir(spark, "topup-counters"), J.AVAILABLE_NOW))
    return job.stores["counters"].read(spark).select("hash", "field", "value")


def order_sales_counters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live job: total sales, sales per category and per buyer province."""
    job = _run(J.order_sales_counters_job(read_table_stream(spark, tables_dir, "order_feed"),
                                          load_index(spark, tables_dir),
                                          work_dir(spark, "order-sales-counters"), J.AVAILABLE_NOW))
    return job.stores["counters"].read(spark).select("hash", "field", "value")


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live job: running token counts, complete table after each trigger."""
    job = _run(J.word_count_job(read_table_stream(spark, tables_dir, "chat_lines"),
                                work_dir(spark, "word-count"), J.AVAILABLE_NOW))
    return J.latest_batch(job.stores["counts"].read(spark)).select("word", "count")


def topic_tap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live job: raw records passed through, with saved positions per partition."""
    job = _run(J.topic_tap_job(read_table_stream(spark, tables_dir, "recharge_feed"),
                               work_dir(spark, "topic-tap"), trigger=J.AVAILABLE_NOW))
    return job.stores["records"].read(spark).select("topic", "part_no", "record_offset", "value")


def feed_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live job: every record archived once per topic and arrival day."""
    feeds = [read_table_stream(spark, tables_dir, name)
             for name in ("recharge_feed", "topup_feed", "order_feed")]
    stream = feeds[0].unionByName(feeds[1]).unionByName(feeds[2])
    job = _run(J.feed_archive_job(stream, work_dir(spark, "feed-archive"), J.AVAILABLE_NOW))
    archived = spark.read.schema(J.ARCHIVE_SCHEMA).parquet(job.stores["archive"])
    return archived.select("topic", "part_no", "record_offset", "record_ts", "day", "value")


def recharge_hourly_backfill(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Recompute the hourly report from the stored feed and write it split by request day.

    Dynamic partition overwrite replaces exactly the days present in this
    run's output, so a rerun gives the same table and other days stay.
    Rejected records are written beside it with their reason.
    """
    feed = read_feed(spark, tables_dir, "recharge_feed")
    hourly = R.recharge_hourly(R.fact_rows(feed, load_dictionary(spark, tables_dir)))
    out = hourly.withColumn("day", F.substring("hour", 1, 8))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{target}/hourly"))
    (R.recharge_rejects(feed).write.mode("overwrite").parquet(f"{target}/rejects"))
    schema = "hour string, orders bigint, amount decimal(38,2), day string"
    return spark.read.schema(schema).parquet(f"{target}/hourly").select("day", "hour", "orders", "amount")


def recharge_hourly_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: hourly report recomputed from history, split by day."""
    return recharge_hourly_backfill(spark, tables_dir, work_dir(spark, "recharge-hourly-backfill"))


#: Named warehouse queries the mart export can run, by name. Each reads the
#: stored tables registered as views under their own names.
MART_QUERIES = {
    "topup_daily_phone_counts": """
        SELECT substr(get_json_object(value, '$.date'), 1, 10) AS day,
               count(DISTINCT get_json_object(value, '$.phoneNum')) AS phones,
               count(DISTINCT topic, part_no, record_offset) AS records
        FROM topup_feed GROUP BY 1
    """,
    "feed_records_per_topic": """
        SELECT topic, count(DISTINCT part_no) AS partitions, count(*) AS rows
        FROM (SELECT topic, part_no, record_offset FROM recharge_feed UNION SELECT topic, part_no, record_offset FROM topup_feed
              UNION SELECT topic, part_no, record_offset FROM order_feed) GROUP BY topic
    """,
}


def named_query(spark: SparkSession, queries: dict[str, str], name: str) -> DataFrame:
    """Run the SQL registered under ``name``."""
    if name not in queries:
        raise KeyError(f"no query named {name!r}")
    return spark.sql(queries[name])


def register_tables(spark: SparkSession, tables_dir: str, names: list[str]) -> None:
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def mart_export(spark: SparkSession, tables_dir: str, name: str, target: str,
                jdbc_url: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Run a named query and append its result to a reporting table.

    With ``jdbc_url`` the rows go to that database table; otherwise to a
    Parquet table at ``target``. Returns the rows appended.
    """
    from feedtally.streaming.sinks import export_table
    register_tables(spark, tables_dir, ["recharge_feed", "topup_feed", "order_feed"])
    result = named_query(spark, MART_QUERIES, name)
    if jdbc_url:
        export_table(result, jdbc_url, target, properties)
        return result
    result.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def mart_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: a named warehouse query appended to a reporting table."""
    return mart_export(spark, tables_dir, "topup_daily_phone_counts",
                       work_dir(spark, "mart-export") + "/dm_topup_daily")


def publish_lines(lines: DataFrame, topic: str, servers: str | None = None,
                  folder: str | None = None) -> None:
    """Write each line as one keyless record of ``topic`` (Kafka, or a record folder)."""
    records = lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"))
    if servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", servers) \
            .option("topic", topic).save()
    else:
        records.write.mode("append").parquet(folder)


def publish_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: text lines loaded into a topic as keyless records."""
    folder = work_dir(spark, "publish-lines") + "/chat-lines"
    publish_lines(read_table(spark, tables_dir, "chat_lines"), "chat-lines", folder=folder)
    return spark.read.parquet(folder).select("topic", "value")


def recharge_live_alarm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live job: an alarm for each time that a payment channel kept failing, and when it was cleared.

    The files of a stored table are in no order of time, so they are taken in together.
    The job is then started again with a clock that has moved on, which clears what is open.
    """
    out_dir = work_dir(spark, "recharge-alarms")
    clock = f"{out_dir}/clock"
    end = read_feed(spark, tables_dir, "recharge_feed").agg((F.max("record_ts") + F.expr("INTERVAL 1 DAY")).alias("record_ts"))
    for times in (end.limit(0), end.where("record_ts IS NOT NULL")):
        A.tell_time(times, clock)
        job = _run(A.recharge_alarm_job(read_table_stream(spark, tables_dir, "recharge_feed", batches=1), A.read_clock(spark, clock),
                                        out_dir, trigger=J.AVAILABLE_NOW))
    return job.stores["alarms"].read(spark)
