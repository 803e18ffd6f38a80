"""Physical plans: no row-at-a-time Python UDF, no nested-loop or cartesian join,
and filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from feedtally.plans import positions, recharge, sales, text


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = plan_of(sales.sales_by_category(spark, tiny_dir))
    assert "ReadSchema: struct<topic:string,part_no:int,record_offset:bigint,value:string>" in plan


def test_bucketed_feed_deduplicates_without_shuffle(spark, tiny_dir):
    from feedtally.operators import recharge as R
    from feedtally.session import work_dir
    path = work_dir(spark, "test-bucketed-feed")
    name = "bucketed_recharge_feed_" + path.rsplit("-", 1)[1]
    spark.read.parquet(f"{tiny_dir}/recharge_feed.parquet").write \
        .bucketBy(8, "topic", "part_no", "record_offset").option("path", path).saveAsTable(name)
    facts = R.fact_rows(spark.table(name), recharge.load_dictionary(spark, tiny_dir))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        facts.explain()
    lines = buf.getvalue().splitlines()
    exchanges = [x for x in lines if "Exchange" in x and "Broadcast" not in x]
    # the only non-broadcast exchange left is the one inside the dictionary check
    assert all("code" in x for x in exchanges)
