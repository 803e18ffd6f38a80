"""Alarms, recoveries, settlements and forecasts of payment channels, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import subprocess
import sys
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark import cloudpickle

from feedtally.operators import recharge as R
from feedtally.operators import settlement as S
from feedtally.operators.forecast import volume_forecast
from feedtally.operators.recovery import recharge_recovery
from feedtally.plans.jobs import recharge_live_alarm_job
from feedtally.plans.recharge import recharge_volume_forecast
from feedtally.schemas import FEED_SCHEMA
from feedtally.session import settings, work_dir
from feedtally.streaming import alarms as A
from feedtally.streaming.jobs import AVAILABLE_NOW

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)


def notification(channel, at, ok=True, phone="1", fee="5", number=0):
    """A made-up recharge notification."""
    fields = {"serviceName": "reChargeNotifyReq", "bussinessRst": "0000" if ok else "0001", "chargefee": fee, "phoneno": phone,
              "requestId": at.strftime("%Y%m%d%H%M%S") + f"{at.microsecond // 1000:03}{number:015}", "channelCode": channel}
    return json.dumps({k: v for k, v in fields.items() if v is not None})


def records(spark, rows, first=0):
    """A feed of (arrival, value)."""
    return spark.createDataFrame([("recharge-notify", 0, first + i, at, value) for i, (at, value) in enumerate(rows)], FEED_SCHEMA)


# ---------------------------------------------------------------------- alarms

def plain_alarms(rows):
    """(channel, raised, cleared, failures) from (arrival, channel, ok), interval by interval."""
    counts = defaultdict(lambda: [0, 0])
    for at, channel, ok in rows:
        counts[channel, int((at - DAY) / (10 * MINUTE))][0] += 1
        counts[channel, int((at - DAY) / (10 * MINUTE))][1] += not ok
    out = set()
    for channel in {c for _, c, _ in rows}:
        raised, calm, failures, since = None, 0, 0, 0
        for i in range(400):
            orders, failed = counts.get((channel, i), (0, 0))
            end = (DAY + (i + 1) * 10 * MINUTE).replace(tzinfo=None)
            if orders >= 10 and failed * 100 >= 25 * orders:
                failures, since, calm, raised = failures + since + failed, 0, 0, raised or end
            elif raised:
                calm, since = calm + 1, since + failed
                if calm == 3:
                    out.add((channel, raised, end, failures))
                    raised, failures, since = None, 0, 0
    return out


def channel_day(seed):
    rng = random.Random(seed)
    rows = []
    for channel in ("a", "b", None):
        for i in range(60):
            bad = rng.random() < 0.3
            rows += [(DAY + (10 * i + 10 * rng.random()) * MINUTE, channel, rng.random() > (0.5 if bad else 0.1)) for _ in range(rng.choice([0, 5, 9, 10, 14]))]
    return sorted(rows, key=lambda r: r[0])


def test_alarm_clears_by_time_alone():
    ten = 600_000
    alarm, seen = A.follow(None, [(ten, True, 4), (2 * ten, False, 1)], 2 * ten)
    assert seen == [(ten, None, 4)]
    assert A.follow(alarm, [], 4 * ten - 1)[0] == alarm
    assert A.follow(alarm, [], 4 * ten) == (None, [(ten, 4 * ten, 4)])
    # A bad interval right after the third calm one is a new alarm; one before joins it, with the failures between.
    assert A.follow(alarm, [(5 * ten, True, 2)], 5 * ten)[1] == [(ten, 4 * ten, 4), (5 * ten, None, 2)]


def test_alarm_code_runs_where_the_package_is_not_installed(tmp_path):
    (tmp_path / "processor").write_bytes(cloudpickle.dumps(A.ChannelAlarms()))
    code = "import pickle; p = pickle.load(open('processor', 'rb')); print(p._go_on.__func__.__globals__['follow'](None, [(600000, True, 4)], 0)[1])"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    found = subprocess.run([sys.executable, "-P", "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert found.stdout == "[(600000, None, 4)]\n", found.stderr


def test_alarms_run_whatever_the_session_keeps_state_in(spark, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    rows = [(DAY + i * dt.timedelta(seconds=1), notification("a", DAY, ok=False, number=i)) for i in range(12)]
    records(spark, rows).write.parquet(f"{tmp_path}/recharge_feed.parquet")
    with settings(spark, {key: in_memory}):
        alarms = recharge_live_alarm_job(spark, str(tmp_path)).select("channelCode", "failures", "cleared_at").collect()
        assert spark.conf.get(key) == in_memory
    assert [(r["channelCode"], r["failures"], r["cleared_at"] is None) for r in alarms] == [("a", 12, False)]


# -------------------------------------------------------------------- recoveries

def test_recoveries_equal_plain_version(spark):
    rng = random.Random(5)
    hour = 60 * MINUTE
    events = [(rng.choice(["a", "b", None]), DAY + rng.randrange(0, 200) * hour, rng.random() < 0.15, rng.choice(["1", "2", "3", None])) for _ in range(400)]
    events += [("a", DAY, False, "edge"), ("b", DAY + 24 * hour, True, "edge"), ("a", DAY, False, "late"), ("a", DAY + 24 * hour + dt.timedelta(milliseconds=1), True, "late"),
               ("a", DAY + 5 * hour, False, "same"), ("a", DAY + 5 * hour, True, "same"), ("a", DAY + hour, True, "before"), ("a", DAY + 2 * hour, False, "before")]
    broken = notification("a", DAY, False, "9").replace("20260301", "20261301")  # month 13
    feed = records(spark, [(DAY, notification(c, at, ok, phone, number=i)) for i, (c, at, ok, phone) in enumerate(events)] + [(DAY, broken)])
    facts = R.fact_rows(feed, None, ["requestId", "phoneno", "channelCode"], extra_fields=["phoneno", "channelCode"])
    groups = defaultdict(list)
    for c, at, ok, phone in events:
        if not ok and phone:
            good = any(o and p == phone and at <= t <= at + 24 * hour for _, t, o, p in events)
            groups[at.strftime("%Y%m%d"), c].append((phone, good))
    expected = {(*k, len(v), sum(g for _, g in v), len({p for p, g in v if not g})) for k, v in groups.items()}
    assert {tuple(r) for r in recharge_recovery(facts).collect()} == expected


# ------------------------------------------------------------------- settlements

def test_settled_days_never_change(spark):
    at = lambda day, minute=0: DAY + dt.timedelta(day) + minute * MINUTE
    table = work_dir(spark, "test-settlement")
    first = [(at(0, 1), notification("a", at(0), number=1, fee="5")), (at(0, 2), notification("b", at(0), number=1, fee="7")),  # differs
             (at(0, 3), notification("a", at(0), number=1, fee="5")),  # a plain repeat
             (at(1, 5), notification(None, at(0), number=2, fee="-3")), (at(1, 6), "broken"), (at(1, 6), notification("a", at(1), ok=False, number=3))]
    later = [(at(2, 1), notification("a", at(0), number=1, fee="9")), (at(2, 2), notification("a", at(2), number=4, fee="1.5"))]
    late_arrival = [(at(0, 0), notification("c", at(0), number=5))]  # comes into a settled day
    day = lambda n: at(n).date()
    S.settle(records(spark, first), table)
    settled = {(day(0), "a", 1, Decimal("5.00"), 0), (day(1), None, 1, Decimal("-3.00"), 1)}
    assert {tuple(r) for r in S.settlement_report(spark, table).collect()} == settled
    everything = records(spark, first + later + late_arrival)
    for _ in range(2):
        S.settle(everything, table)
        assert {tuple(r) for r in S.settlement_report(spark, table).collect()} == settled | {(day(2), "a", 1, Decimal("1.50"), 0)}
    differing = spark.read.parquet(f"{table}/differing").select("record_offset", "settled_channelCode", "settled_amount").collect()
    assert sorted(map(tuple, differing)) == [(1, "a", Decimal("5.00")), (6, "a", Decimal("5.00"))]
    assert [tuple(r) for r in spark.read.parquet(f"{table}/rejects").select("reason", "value").collect()] == [("unparsable", "broken")]


def test_settling_day_by_day_gives_the_same(spark):
    rng = random.Random(8)
    rows = [(DAY + rng.randrange(5 * 1440) * MINUTE, notification(rng.choice("ab"), DAY, fee=str(rng.randrange(1, 9)), number=rng.randrange(40))) for _ in range(150)]
    feed = records(spark, rows)
    whole, daily = work_dir(spark, "test-settle-whole"), work_dir(spark, "test-settle-daily")
    S.settle(feed, whole)
    for n in (0, 2, 3, 6):
        S.settle(feed, daily, (DAY + dt.timedelta(n)).date())
    report = lambda table: sorted(map(tuple, S.settlement_report(spark, table).collect()))
    assert report(whole) == report(daily) and sum(r[2] for r in report(whole)) == len({json.loads(v)["requestId"] for _, v in rows})


# --------------------------------------------------------------------- forecasts

def test_forecast_beats_last_week(spark, small_dir):
    rows = recharge_volume_forecast(spark, small_dir).collect()
    feed = spark.read.parquet(f"{small_dir}/recharge_feed.parquet")
    facts = R.fact_rows(feed, None, ["record_ts", "channelCode"], extra_fields=["channelCode"]).select("channelCode", "hour").collect()
    came = Counter(map(tuple, facts))
    week_before = lambda hour: (dt.datetime.strptime(hour, "%Y%m%d%H") - dt.timedelta(7)).strftime("%Y%m%d%H")
    assert len(rows) == 168 * len({r["channelCode"] for r in rows})
    assert all(r["orders"] == came[r["channelCode"], r["hour"]] and r["expected"] >= 0 for r in rows)
    error = sum((r["expected"] - r["orders"]) ** 2 for r in rows)
    assert error < sum((came[r["channelCode"], week_before(r["hour"])] - r["orders"]) ** 2 for r in rows)


@pytest.mark.parametrize("days", [1, 8, 10])
def test_forecast_of_short_histories(spark, days):
    """Every day alike: the forecast is exact from the first day of history on, and there is none without history."""
    rows = [(DAY + dt.timedelta(d, minutes=5), notification(None, DAY + dt.timedelta(d, hours=h), number=d)) for d in range(days) for h in (3, 3, 7)]
    facts = R.fact_rows(records(spark, rows), None, ["record_ts", "channelCode"], extra_fields=["channelCode"])
    found = volume_forecast(facts).collect()
    assert len(found) == (168 if days > 7 else 0)
    assert all(r["expected"] == pytest.approx(r["orders"]) == {3: 2, 7: 1}.get(int(r["hour"][8:]), 0) for r in found)
