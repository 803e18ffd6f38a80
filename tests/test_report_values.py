"""Values of the reports that have no reference SQL."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from feedtally.operators import topups as TP
from feedtally.plans import jobs, recharge
from tests.helpers import as_set, feed


def test_batches_add_up_to_the_batch_reports(spark, tiny_dir):
    hourly = jobs.recharge_hourly_per_batch(spark, tiny_dir).groupBy("hour").agg(F.sum("orders"), F.sum("amount"))
    assert as_set(hourly) == as_set(recharge.recharge_hourly(spark, tiny_dir))
    failures = jobs.recharge_failures_per_batch(spark, tiny_dir).groupBy("hour", "province").agg(F.sum("failures"))
    assert as_set(failures) == as_set(recharge.recharge_failures(spark, tiny_dir))


def test_double_charges_compare_with_the_direct_predecessor(spark):
    def topup(time, money="10"):
        return f'{{"phoneNum": "1", "money": "{money}", "date": "2026-03-01 {time}"}}'

    values = [topup("10:00:00"), topup("10:05:00"), topup("10:05:00"), topup("10:10:01"), topup("10:10:02", "10.0"),
              topup("10:10:02", "11"), topup("10:10")]
    got = TP.topup_double_charges(feed(spark, "phone-topup", values, copies=(0,)))
    assert as_set(got, "record_offset", "gap_seconds", "same_message") == {(1, 300, False), (2, 0, True), (4, 1, False)}
