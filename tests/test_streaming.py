"""Stream jobs: stream equals batch, per-batch rows sum to the running report,
restart from a checkpoint continues, and a replayed batch changes nothing."""

from __future__ import annotations

import os
import tempfile
import time
from decimal import Decimal
from feedtally.operators.lookups import province_dictionary
from feedtally.session import STATE_SETTINGS, work_dir
from feedtally.streaming import jobs as J
from feedtally.streaming.sinks import BatchTable, CounterStore
from tests.helpers import as_set, feed, provinces
from tests.test_recharge_golden import BATCH0, BATCH1


def write_batches(spark, folder, frames):
    """Write each frame as one Parquet file, with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, df in enumerate(frames):
        tmp = tempfile.mkdtemp(prefix="frame-")
        df.coalesce(1).write.mode("overwrite").parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        dest = os.path.join(folder, f"batch-{i:03d}.parquet")
        os.replace(os.path.join(tmp, part), dest)
        stamp = time.time() - 1000 + i * 10
        os.utime(dest, (stamp, stamp))


def golden_frames(spark):
    b0 = feed(spark, "recharge-notify", BATCH0 + ["{bad"], first_offset=0)
    b1 = feed(spark, "recharge-notify", BATCH1 + [BATCH1[0]], first_offset=100)
    # batch 1 also carries a second delivery of a batch-0 record
    b1 = b1.unionByName(b0.limit(1))
    return [b0, b1]


def dictionary(spark):
    return province_dictionary(provinces(spark, [("100", "北京"), ("200", "广东")]))


def test_batch_table_replay_replaces(spark):
    table = BatchTable(work_dir(spark, "test-batch-table"))
    df = spark.createDataFrame([("h", 1)], "hour string, orders long")
    table.write(df, 0)
    table.write(df, 1)
    table.write(df, 1)
    assert table.read(spark).count() == 2


def test_counter_store_latest_value(spark):
    s = CounterStore(work_dir(spark, "test-counters"), ["field"])
    s.write(spark.createDataFrame([("x", 1), ("y", 1)], "field string, value long"), 0)
    s.write(spark.createDataFrame([("x", 4)], "field string, value long"), 1)
    assert as_set(s.read(spark)) == {("x", 4), ("y", 1)}


def test_keyed_rows_with_several_values(spark):
    s = CounterStore(work_dir(spark, "test-hours"), ["hour"], ("orders", "amount"))
    schema = "hour string, orders long, amount long"
    s.write(spark.createDataFrame([("a", 1, None), ("b", 2, 5)], schema), 0)
    for _ in range(2):  # the second batch comes again
        s.write(spark.createDataFrame([("b", 5, None), ("c", 1, 1)], schema), 1)
    assert as_set(s.read(spark)) == {("a", 1, None), ("b", 5, None), ("c", 1, 1)}


def _note(request_id):
    import json
    return json.dumps({"serviceName": "reChargeNotifyReq", "bussinessRst": "0000", "chargefee": "100",
                       "provinceCode": "100", "requestId": request_id,
                       "receiveNotifyTime": request_id})


def test_backfill_rerun_replaces_only_its_days(spark):
    from feedtally.plans.jobs import recharge_hourly_backfill
    from tests.helpers import provinces as provinces_df
    root = work_dir(spark, "test-backfill")

    def tables(values, name):
        d = f"{root}/{name}"
        feed(spark, "recharge-notify", values).write.parquet(f"{d}/recharge_feed.parquet")
        provinces_df(spark, [("100", "北京")]).write.parquet(f"{d}/province_codes.parquet")
        return d

    first = tables([_note("20260301100000000"), _note("20260302100000000")], "first")
    second = tables([_note("20260302110000000"), _note("20260303100000000")], "second")
    target = f"{root}/target"
    recharge_hourly_backfill(spark, first, target)
    out = recharge_hourly_backfill(spark, second, target)
    assert as_set(out, "day", "hour", "orders") == {
        ("20260301", "2026030110", 1), ("20260302", "2026030211", 1), ("20260303", "2026030310", 1)}
    again = recharge_hourly_backfill(spark, second, target)
    assert again.count() == 3


def test_write_buffers_of_idle_state_fit_into_the_shared_memory():
    """The publishing job has six queries that remember records; write buffers have half of Spark's 500 MB."""
    size = int(STATE_SETTINGS.get("spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB", 64))
    assert 6 * J.MIN_STATE_PARTITIONS * size <= 250
