"""What counts as one JSON object, the fields found in the feeds, and runs of failures, against plain Python versions."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from feedtally.operators.outages import channel_outages
from feedtally.operators.records import END_MARK, decode_json, field_profile, json_entries
from feedtally.session import work_dir
from tests.helpers import as_set, feed

# Values made up for the test; most are deliberately broken.
ONE_OBJECT = ['{"a":"1"}', '{}', ' {"a":"1"} \n', '{"a":{"b":[1,{"c":2}]}}', '{"x":"}]"}']
NOT_ONE_OBJECT = [None, "", "null", "[]", "1", '{"a":"1"', '{"a":"1"}] junk }', '{"a":"1"}] [{"a":"2"}', '{"a":"1"}{"a":"2"}',
                  '{"a":"1"},{"a":"2"}', '{"a":"1"},', '[{"a":"1"}]', "{'a':'1'}", '{"a":"1"},{"%s":"5"}]}' % END_MARK]


def test_only_one_whole_object_is_accepted(spark):
    values = feed(spark, "t", ONE_OBJECT + NOT_ONE_OBJECT)
    ok = {r["record_offset"]: r["ok"] for r in decode_json(values, ["a"]).collect()}
    assert ok == {i: i < len(ONE_OBJECT) for i in range(len(ok))}


def test_field_profile(spark):
    values = ['{"a":"1","b":2,"c":null}', '{"b":2.5,"a":"x","d":[1],"e":{"a":1},"f":true}', '{"a":1,"a":"last"}', '{"A ":""}', '{"a":"1"}] }']
    rows = as_set(field_profile(feed(spark, "t", values, copies=(0,))), "field", "kind", "records")
    assert rows == {("a", "string", 3), ("b", "number", 2), ("c", "null", 1), ("d", "array", 1), ("e", "object", 1),
                    ("f", "boolean", 1), ("A ", "string", 1)}
    seen = as_set(field_profile(feed(spark, "t", values)).where("field = 'b'").select(
        (F.unix_seconds("last_seen") - F.unix_seconds("first_seen")).alias("s")))
    assert seen == {(1,)}


@pytest.fixture
def parsers(capsys):
    """Counts the parsers in a frame's optimized plan."""
    def count(df):
        df.explain("extended")
        return capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].count("from_json")

    return count


def test_fields_are_filtered_without_parsing_again(spark, parsers):
    stored = work_dir(spark, "test-decode")
    feed(spark, "t", ['{"a":"1"}', '{"a":"2"}', "{}", None]).write.parquet(stored)
    decoded = decode_json(spark.read.parquet(stored), ["a"])
    picked = decoded.where("ok AND a = '1'").select(F.concat("a", "a").alias("twice"))
    assert parsers(picked) == parsers(decoded)
    assert as_set(picked, "twice") == {("11",)}


def test_field_profile_parses_each_value_once(spark, parsers):
    stored = work_dir(spark, "test-profile")
    feed(spark, "t", ['{"a":"1"}', "{}", None]).write.parquet(stored)
    records = spark.read.parquet(stored)
    profile = field_profile(records)
    assert parsers(profile) == parsers(records.select(json_entries(F.col("value")).alias("e")))
    assert as_set(profile, "field", "kind", "records") == {("a", "string", 1)}


def plain_outages(rows, least):
    out = set()
    for channel in {r[0] for r in rows}:
        own = sorted((r[1], r[2]) for r in rows if r[0] == channel)
        for success, run in itertools.groupby(own, key=lambda r: r[1]):
            ids = [r[0] for r in run]
            if success == 0 and len(ids) >= least:
                out.add((channel, ids[0], ids[-1], len(ids)))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_outages_match_a_plain_version(spark, seed):
    rnd = random.Random(seed)
    times = ["2026030110", "20260301100", "202603011005", "20260301100559999", "20260301110000000", "20260302000000000", "not a time", "é-request-9"]
    rows = [(rnd.choice([None, "", "A", "B"]), rnd.choice(times) + rnd.choice(["", "1", "22"]), int(rnd.random() < 0.15)) for _ in range(600)]
    facts = spark.createDataFrame(rows, "channelCode string, requestId string, success int")
    assert as_set(channel_outages(facts, 3)) == plain_outages(rows, 3)


def test_outages_of_no_rows(spark):
    assert channel_outages(spark.createDataFrame([], "channelCode string, requestId string, success int")).count() == 0


