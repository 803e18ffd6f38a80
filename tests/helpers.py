"""Small builders for hand-made test inputs."""

from __future__ import annotations

import datetime as dt

from feedtally.schemas import CHAT_LINES_SCHEMA, FEED_SCHEMA, PROVINCE_CODES_SCHEMA

BASE_TS = dt.datetime(2026, 3, 1, 12, 0, 0)


def feed(spark, topic: str, values: list, part_no: int = 0, first_offset: int = 0,
         copies: tuple = ()):
    """A topic dump: one record per value, offsets counting up, one second apart.

    ``copies`` lists positions of records delivered a second time (exact copies).
    """
    rows = []
    for i, v in enumerate(values):
        rows.append((topic, part_no, first_offset + i, BASE_TS + dt.timedelta(seconds=i), v))
    for i in copies:
        rows.append(rows[i])
    return spark.createDataFrame(rows, FEED_SCHEMA)


def provinces(spark, pairs: list[tuple[str, str]]):
    return spark.createDataFrame(pairs, PROVINCE_CODES_SCHEMA)


def lines(spark, values: list[str], start: dt.datetime = BASE_TS):
    rows = [(start + dt.timedelta(minutes=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, CHAT_LINES_SCHEMA)


def as_set(df, *cols) -> set:
    cols = cols or df.columns
    return {tuple(r) for r in df.select(*cols).collect()}
