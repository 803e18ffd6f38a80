"""Source and sink adapters whose services are not available here, checked
against their option sets and a fake client; plus the mart export and line
publishing on files."""

from __future__ import annotations

import os

from feedtally.plans import jobs
from feedtally.session import work_dir
from feedtally.streaming.sinks import hash_sink, hash_writer
from tests.helpers import as_set, lines


class FakeHashes:
    """A stand-in for a key-value client, made up for the test."""

    store: dict = {}

    def hset(self, name, key, value):
        FakeHashes.store.setdefault(name, {})[key] = value


def test_hash_writer_sets_absolute_values(spark):
    df = spark.createDataFrame([("h", "a", 3), ("h", "b", 5), ("g", "a", 1)],
                               "hash string, field string, value long")
    write = hash_writer(FakeHashes)
    FakeHashes.store = {}
    write(iter(df.collect()))
    write(iter(df.collect()))
    assert FakeHashes.store == {"h": {"a": "3", "b": "5"}, "g": {"a": "1"}}


class HashFolder:
    """A stand-in for a key-value client that tasks and test both see: one file a field, made up for the test."""

    def __init__(self, folder):
        self.folder = folder

    def hset(self, name, key, value):
        with open(os.path.join(self.folder, f"{name}-{key}"), "w") as file:
            file.write(value)


def test_hash_sink_writes_counters_once_however_often_a_batch_comes(spark, tmp_path):
    folder = str(tmp_path)
    write = hash_sink(lambda: HashFolder(folder), "recharge")
    changed = spark.createDataFrame([("orders", 3), ("20260301", 2)], "field string, value long")
    write(changed, 0)
    write(changed, 0)
    assert {name: (tmp_path / name).read_text() for name in os.listdir(folder)} == {
        "recharge-orders": "3", "recharge-20260301": "2"}


def test_publish_lines_keeps_every_line(spark):
    folder = work_dir(spark, "test-publish")
    src = lines(spark, ["a", "", "a", "  x "])
    jobs.publish_lines(src, "chat-lines", folder=folder)
    out = spark.read.parquet(folder)
    assert sorted(r["value"] for r in out.collect()) == sorted(["a", "", "a", "  x "])
    assert as_set(out, "topic") == {("chat-lines",)}
    assert out.where("key IS NOT NULL").count() == 0


def test_named_query_export_appends(spark, tiny_dir):
    target = work_dir(spark, "test-mart")
    first = jobs.mart_export(spark, tiny_dir, "feed_records_per_topic", target).count()
    second = jobs.mart_export(spark, tiny_dir, "feed_records_per_topic", target).count()
    assert second == 2 * first
