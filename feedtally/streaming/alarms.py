"""Alarms for payment channels that keep failing, raised and cleared while the feed runs.

Records are counted by channel and 10-minute interval first, so the state of a
channel sees one row for each interval, however busy the channel is. The state
holds only the open alarm. A timer clears it when the channel sends nothing more.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from feedtally.operators import recharge as R
from feedtally.streaming.jobs import TRIGGER, RunningJob, start
from feedtally.streaming.sinks import CounterStore

INTERVAL_MINUTES = 10
#: Intervals in a row that must not be bad before an alarm is cleared.
CALM_INTERVALS = 3
CALM_MS = CALM_INTERVALS * INTERVAL_MINUTES * 60_000

ALARMS_SCHEMA = "channelCode string, raised_at timestamp, cleared_at timestamp, failures bigint"
CLOCK_SCHEMA = "record_ts timestamp"

# Spark also starts the processor in a worker of its own beside the driver, which does not
# see packages that only the driver's program has on its path. So its code goes along with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Alarm:
    """A channel's open alarm; times are ends of intervals in milliseconds since 1970."""

    raised: int
    last_bad: int
    failures: int  # up to the last bad interval
    since: int = 0  # after it

    @property
    def clears(self) -> int:
        return self.last_bad + CALM_MS


def follow(alarm: Alarm | None, intervals: Iterable[tuple[int, bool, int]], now: int) -> tuple[Alarm | None, list[tuple]]:
    """The open alarm after ``intervals`` (end, bad, failures; in order) at time ``now``, and (raised, cleared, failures) of each alarm seen.

    All intervals that end by ``now`` are known. Missing ones had no records.
    """
    seen = []

    def cleared_by(time: int) -> bool:
        if alarm is None or alarm.clears > time:
            return False
        seen.append((alarm.raised, alarm.clears, alarm.failures))
        return True

    for end, bad, failures in intervals:
        if cleared_by(end - INTERVAL_MINUTES * 60_000):
            alarm = None
        if alarm is None:
            alarm = Alarm(end, end, failures) if bad else None
        elif bad:
            alarm = Alarm(alarm.raised, end, alarm.failures + alarm.since + failures)
        else:
            alarm.since += failures
    if cleared_by(now):
        alarm = None
    if alarm:
        seen.append((alarm.raised, None, alarm.failures))
    return alarm, seen


class ChannelAlarms(StatefulProcessor):
    """Keeps each channel's open alarm, with a timer at the time when it is cleared unless a bad interval comes first."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("alarm", "raised long, last_bad long, failures long, since long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        return self._go_on(key, sorted((r["end_ms"], r["bad"], r["failures"]) for r in rows), timerValues)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        return self._go_on(key, [], timerValues)

    def _go_on(self, key: tuple, intervals: list[tuple], times: TimerValues) -> Iterator[Row]:
        known = Alarm(*self.open.get()) if self.open.exists() else None
        timer = known and known.clears
        alarm, seen = follow(known, intervals, times.getCurrentWatermarkInMs())
        if alarm:
            self.open.update((alarm.raised, alarm.last_bad, alarm.failures, alarm.since))
        elif known:
            self.open.clear()
        if timer != (alarm and alarm.clears):
            if timer:
                self.handle.deleteTimer(timer)
            if alarm:
                self.handle.registerTimer(alarm.clears)
        for raised, cleared, failures in seen:
            yield Row(channelCode=key[0], raised_ms=raised, cleared_ms=cleared, failures=failures)

    def close(self) -> None:
        pass


def recharge_alarm_job(stream: DataFrame, clock: DataFrame, out_dir: str, min_orders: int = 10, max_failure_pct: float = 25,
                       lateness: str = "10 minutes", trigger: str | None = TRIGGER) -> RunningJob:
    """Keep a table of alarms: one row for each, with cleared_at NULL while it is open.

    An interval is bad if the channel had at least ``min_orders`` records in it and at
    least ``max_failure_pct`` percent of them failed. It is judged once arrivals are
    ``lateness`` past its end; records that the topic's partitions deliver later than
    that are left out. ``clock`` is a stream of times (record_ts) that move on when the
    whole feed is silent, such as a heartbeat topic. Each batch writes whole rows under
    its batch id, so a restart neither loses nor repeats an alarm.
    """
    checked = R.classify(R.decode(stream, ["channelCode"]))
    facts = R.facts_from_checked(checked, None, ["record_ts", "channelCode"], dedup=False).select("record_ts", "channelCode", "success")
    intervals = (facts.unionByName(clock.select("record_ts"), allowMissingColumns=True)  # times of the clock have no success and count for nothing
                 .withWatermark("record_ts", lateness)
                 .groupBy(F.window("record_ts", f"{INTERVAL_MINUTES} minutes").alias("w"), "channelCode")
                 .agg(F.count("success").alias("orders"), F.count_if(F.col("success") == 0).alias("failures")))
    bad = (F.col("orders") >= min_orders) & (F.col("failures") * 100 >= F.lit(max_failure_pct) * F.col("orders"))
    judged = intervals.select("channelCode", F.window_time("w").alias("at"), F.unix_millis("w.end").alias("end_ms"), bad.alias("bad"), "failures")
    alarms = judged.groupBy("channelCode").transformWithState(
        ChannelAlarms(), "channelCode string, raised_ms long, cleared_ms long, failures long", "Append", "EventTime")
    rows = alarms.select("channelCode", F.timestamp_millis("raised_ms").alias("raised_at"), F.timestamp_millis("cleared_ms").alias("cleared_at"), "failures")
    store = CounterStore(f"{out_dir}/alarms", ["channelCode", "raised_at"], ("cleared_at", "failures"), ALARMS_SCHEMA)
    q = start(stream.sparkSession, rows.writeStream.outputMode("append").foreachBatch(store.write), f"{out_dir}/checkpoint", trigger)
    return RunningJob([q], {"alarms": store})


def tell_time(times: DataFrame, folder: str) -> None:
    """Add ``times`` (record_ts; may be none) to a folder that serves as a job's clock."""
    times.select(F.col("record_ts").cast("timestamp")).write.mode("append").parquet(folder)


def read_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The times told to ``folder``, as a stream."""
    return spark.readStream.schema(CLOCK_SCHEMA).parquet(folder)
