"""Hand-worked recharge cases: checks, success rules, province names, reports."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from feedtally.operators import recharge as R
from feedtally.operators.lookups import LookupCheckError, province_dictionary
from tests.helpers import as_set, feed, provinces


def note(service, result, fee, code, request_id, notify="20190828100001000"):
    body = {"serviceName": service, "bussinessRst": result, "chargefee": fee,
            "provinceCode": code, "requestId": request_id, "receiveNotifyTime": notify}
    return json.dumps({k: v for k, v in body.items() if v is not None})


# Notifications made up for the test: two batches of usable records plus
# rejected and filtered ones.
BATCH0 = [
    note("reChargeNotifyReq", "0000", "1000", "200", "20190828100000000"),
    note("reChargeNotifyReq", "9999", "5000", "200", "20190828101500000"),
    note("reChargeNotifyReq", "0000", "0", "100", "20190828102000000"),
    note("otherReq", "0000", "7000", "100", "20190828103000000"),
]
BATCH1 = [
    note("reChargeNotifyReq", "0000", "3000", "200", "20190828104500000"),
    note("reChargeNotifyReq", "0000", "2000", "999", "20190828110000000"),
    note("reChargeNotifyReq", "9999", "n/a", "100", "20190829000000000"),
]
REJECTED = {
    "{bad": "unparsable",
    "": "unparsable",
    None: "unparsable",
    '[1, 2]': "unparsable",
    json.dumps({"bussinessRst": "0000", "chargefee": "1", "requestId": "20190828100000000"}): "no_service",
    note("reChargeNotifyReq", None, "1", "100", "20190828100000000"): "no_result",
    note("reChargeNotifyReq", "0000", "1", "100", "2019082"): "bad_request_id",
    note("reChargeNotifyReq", "0000", "n/a", "100", "20190828100000000"): "bad_fee",
    note("reChargeNotifyReq", "0000", "1e3", "100", "20190828100000000"): "bad_fee",
}
OTHER_CASE = note("RECHARGENOTIFYREQ", "0000", "1", "100", "20190828100000000")


@pytest.fixture()
def dictionary(spark):
    return province_dictionary(provinces(spark, [("100", "北京"), ("200", "广东"), ("200", "广东")]))


@pytest.fixture()
def golden(spark):
    values = BATCH0 + BATCH1 + list(REJECTED) + [OTHER_CASE]
    return feed(spark, "recharge-notify", values, copies=(0, 4))


def test_rejects_first_reason(golden):
    got = {r["value"]: r["reason"] for r in R.recharge_rejects(golden).collect()}
    assert got == REJECTED


def test_facts_and_success_rules(golden, dictionary):
    facts = R.recharge_facts(golden, dictionary)
    rows = {r["record_offset"]: r for r in facts.collect()}
    assert len(rows) == 6
    assert rows[0]["amount"] == Decimal("1000.00") and rows[0]["success"] == 1
    assert rows[1]["amount"] == 0 and rows[1]["success"] == 0
    assert rows[2]["success"] == 0
    assert rows[5]["province"] == "无"
    assert rows[6]["amount"] == 0


def test_reports(golden, dictionary):
    facts = R.recharge_facts(golden, dictionary)
    totals = R.recharge_totals(facts).first()
    assert (totals["orders"], totals["amount"], totals["successes"]) == (6, Decimal("6000.00"), 3)
    assert as_set(R.recharge_daily_orders(facts)) == {("20190828", 5), ("20190829", 1)}
    assert as_set(R.recharge_failures(facts)) == {
        ("2019082810", "广东", 1), ("2019082810", "北京", 1), ("2019082811", "无", 0),
        ("2019082900", "北京", 1)}
    ranked = [tuple(r) for r in R.provinces_by_volume(R.province_success(facts))
              .orderBy("rank_no").collect()]
    assert ranked == [(1, "广东", 3, Decimal("66.7")), (2, "北京", 2, Decimal("0.0")),
                      (3, "无", 1, Decimal("100.0"))]
    assert as_set(R.recharge_hourly(facts)) == {
        ("2019082810", 4, Decimal("4000.00")), ("2019082811", 1, Decimal("2000.00")),
        ("2019082900", 1, Decimal("0.00"))}


def test_empty_totals_are_zero(spark, dictionary):
    empty = feed(spark, "recharge-notify", [])
    row = R.recharge_totals(R.recharge_facts(empty, dictionary)).collect()
    assert [tuple(r) for r in row] == [(0, Decimal("0.00"), 0)]


def test_percent_half_up(spark):
    from pyspark.sql import functions as F
    from feedtally.functions.columns import percent_half_up
    df = spark.createDataFrame([(2, 3), (23, 80), (1, 8), (0, 5), (5, 5)], "s long, n long")
    got = [r[0] for r in df.select(percent_half_up(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("66.7"), Decimal("28.8"), Decimal("12.5"), Decimal("0.0"), Decimal("100.0")]


def test_dictionary_conflict_stops(spark):
    with pytest.raises(LookupCheckError, match="'7'"):
        province_dictionary(provinces(spark, [("7", "A"), ("7", "B"), ("8", "C")]))
    with pytest.raises(LookupCheckError):
        province_dictionary(provinces(spark, [("9", None)]))


def test_latency_and_lateness(spark, dictionary):
    values = [
        note("reChargeNotifyReq", "0000", "1", "100", "20260301120000000", "20260301120001500"),
        note("reChargeNotifyReq", "0000", "1", "100", "20260301100000000", "20260230100000000"),
        note("reChargeNotifyReq", "0000", "1", "100", "2026030112", "20260301120001500"),
    ]
    facts = R.fact_rows(feed(spark, "recharge-notify", values), dictionary,
                        extra=["requestId", "receiveNotifyTime", "record_ts"])
    lat = {r["record_offset"]: r["latency_ms"] for r in R.recharge_latency(facts).collect()}
    assert lat == {0: 1500, 1: None, 2: None}
    bands = as_set(R.lateness_profile(facts))
    # arrival 12:00:00 for a 12:00 request, 12:00:01 for a 10:00 request
    assert bands == {("under_1m", 1), ("1h_to_1d", 1), ("unparsed", 1)}
    late = as_set(R.late_notifications(facts), "record_offset", "lag_seconds")
    assert late == {(1, 7201)}


def test_json_whitespace_and_trailing_text(spark):
    values = ['{"serviceName":"x"}\n', '\t{"serviceName":"x"} \r\n', '{"serviceName":"x"} junk',
              '{"serviceName":"x",}', '[{"serviceName":"x"}]']
    got = {r["record_offset"]: r["ok"] for r in R.recharge_decode(feed(spark, "t", values)).collect()}
    assert got == {0: True, 1: True, 2: False, 3: False, 4: False}
