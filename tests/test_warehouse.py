"""Repeated and late loads, figures of any period, and networks, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import ipaddress
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedtally.operators import networks as N
from feedtally.operators import warehouse as W
from feedtally.session import work_dir
from feedtally.streaming.sinks import in_one_transaction
from tests.helpers import as_set, feed


def topup(phone, money, date):
    return json.dumps({"phoneNum": phone, "money": money, "date": date})


DAY_1, DAY_2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)  # a Sunday and a Monday


def test_loads_can_be_repeated_and_late_records_join_their_day(spark):
    table = work_dir(spark, "test-warehouse") + "/topup"
    first = feed(spark, "phone-topup", [topup("1", "5.00", "2026-03-01 10:00:00"), "broken", topup("2", "1.50", "2026-13-01 10:00:00")], copies=(0, 1))
    late = feed(spark, "phone-topup", [topup("3", "7.00", "2026-3-1 9:05:00"), topup("1", "5.00", "2026-03-02 10:00:00")], first_offset=50)
    for load in (first, first, late.unionByName(first), late):
        W.load_feed(W.topup_rows(load), table)
    stored = spark.read.parquet(table)
    assert sorted(map(str, stored.select("day", "record_offset").collect())) == sorted(map(str, spark.createDataFrame(
        [(DAY_1, 0), (DAY_1, 50), (DAY_2, 51), (None, 2)], "day date, record_offset long").collect()))
    assert [tuple(r) for r in spark.read.parquet(f"{table}_rejects").select("record_offset", "reason", "value").collect()] == [(1, "unparsable", "broken")]


def test_period_figures_follow_from_the_summaries(spark):
    target = work_dir(spark, "test-summaries")
    loads = [feed(spark, "phone-topup", [topup(str(i % 700), "1.00", "2026-03-01 10:00:00") for i in range(1000)]),
             feed(spark, "phone-topup", [topup(str(i), "-2.00", "2026-03-02 10:00:00") for i in range(500)] + [topup("late", "1.00", "2026-03-01")], first_offset=5000)]
    for load in (*loads, loads[1]):
        facts = W.load_feed(W.topup_rows(load), f"{target}/topup")
        W.refresh_topup_summaries(facts, f"{target}/topup", f"{target}/daily")
    figures = {(r["period"], r["start"]): r for r in W.topup_period_figures(spark.read.parquet(f"{target}/daily")).collect()}
    exact = {("day", DAY_1): (1001, 1001, 701), ("day", DAY_2): (500, -1000, 500), ("week", dt.date(2026, 2, 23)): (1001, 1001, 701),
             ("week", DAY_2): (500, -1000, 500), ("month", DAY_1): (1501, 1, 701)}
    assert {k: (r["topups"], r["amount"]) for k, r in figures.items()} == {k: (n, Decimal(m)) for k, (n, m, _) in exact.items()}
    assert all(abs(figures[k]["phones"] - phones) <= 0.05 * phones for k, (_, _, phones) in exact.items())


def test_networks_are_the_fewest(spark):
    top = (1 << 32) - 1
    ranges = [(0, 0, "a"), (1, 6, "a"), (7, 7, "b"), (8, 300, None), (1000, 70_000, "a"), (3 << 30, top + 50, "c"), (top + 90, top + 99, "c")]
    joined = [(0, 6, "a"), (7, 7, "b"), (8, 300, None), (1000, 70_000, "a"), (3 << 30, top, "c")]
    expected = {(str(n), province) for lo, hi, province in joined
                for n in ipaddress.summarize_address_range(ipaddress.IPv4Address(lo), ipaddress.IPv4Address(hi))}
    networks = N.networks_of(spark.createDataFrame(ranges, "lo long, hi long, province string")).checkpoint()
    assert as_set(networks.select(N.network_text("bits", "prefix").alias("network"), "province")) == expected
    orders = [0, 5, 6, 7, 8, 300, 301, 65_536, 65_536, top]
    sold = N.sales_by_network(spark.createDataFrame([(ip, 2) for ip in orders], "ip_num long, money long"), networks)
    assert {(r["network"], r["orders"], r["amount"]) for r in sold.where("orders > 0").collect()} == {
        (str(n), hits, 2 * hits) for n in map(ipaddress.ip_network, [t for t, _ in expected])
        if (hits := sum(ipaddress.IPv4Address(ip) in n for ip in orders))}
    assert sold.count() == len(expected)


def test_everything_is_one_network(spark):
    whole = N.networks_of(spark.createDataFrame([(0, (1 << 32) - 1, "a")], "lo long, hi long, province string"))
    assert as_set(whole.select(N.network_text("bits", "prefix").alias("network"))) == {("0.0.0.0/0",)}
    assert N.networks_of(whole.select(F.lit(1).cast("long").alias("lo"), F.lit(1).cast("long").alias("hi"), "province").limit(0)).count() == 0


class Connection:
    """Stands in for a database connection, made up for the test: keeps what is run and committed."""

    def __init__(self, fails=None):
        self.run, self.committed, self.fails = [], None, fails

    def setAutoCommit(self, on):
        assert not on

    def createStatement(self):
        return self

    def executeUpdate(self, text):
        if text == self.fails:
            raise ValueError(text)
        self.run.append(text)

    def close(self):
        pass

    def commit(self):
        self.committed = list(self.run)

    def rollback(self):
        self.run = []


def test_statements_take_effect_together():
    good, bad = Connection(), Connection(fails="b")
    in_one_transaction(good, ["a", "b"])
    with pytest.raises(ValueError):
        in_one_transaction(bad, ["a", "b"])
    assert good.committed == ["a", "b"] and bad.committed is None and bad.run == []
