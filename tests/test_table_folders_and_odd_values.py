"""Tables stored as folders of files, and values at the edge of what counts as usable."""

from __future__ import annotations

import pytest

from feedtally.operators import ipranges, records
from feedtally.functions import columns as C
from feedtally.plans import jobs
from feedtally.session import work_dir

TABLES = ["recharge_feed", "topup_feed", "order_feed", "province_codes", "ip_ranges", "chat_lines", "stream_positions"]


@pytest.fixture(scope="module")
def folders(spark, tiny_dir) -> str:
    """The small tables, each as a folder of four files."""
    target = work_dir(spark, "folders")
    for name in TABLES:
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").repartition(4).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("job", [jobs.recharge_hourly_job, jobs.recharge_control_counters_job, jobs.topup_counters_job,
                                 jobs.order_sales_counters_job, jobs.word_count_job, jobs.feed_archive_job])
def test_streams_read_every_file_of_a_table(spark, tiny_dir, folders, job):
    rows = lambda path: sorted(map(str, job(spark, path).collect()))
    expected = rows(tiny_dir)
    assert expected and rows(folders) == expected


def test_one_object_with_exact_numbers(spark):
    cases = {'{"a":10000000.5}': "10000000.5", '{"a":0.0001}': "0.0001", '{"a":"1e3"}': "1e3", ' {"a":null}\n': None,
             '{"a":1}{"a":2}': False, '{"a":1} junk}': False, '{"a":1},{"a":2}': False, '{"a":1': False, "[1]": False, "": False}
    frame = spark.createDataFrame([(v,) for v in cases], "value string")
    for r in records.decode_json(frame, ["a"]).collect():
        assert (r.a if r.ok else False) == cases[r.value]


def test_line_breaks_are_part_of_a_text(spark):
    frame = spark.createDataFrame([("5",), ("5\n",), ("5\r",)], "v string")
    assert [r[0] for r in frame.select(C.is_integer_text("v")).collect()] == [True, False, False]
    assert [r[0] for r in frame.select(C.is_decimal_text("v")).collect()] == [True, False, False]


def test_ranges_up_to_the_largest_number(spark):
    top = 2**63 - 1
    frame = spark.createDataFrame([(1, 5, "a"), (6, 9, "a"), (20, top, "a")], "lo long, hi long, province string")
    assert sorted(tuple(r) for r in ipranges.consolidate(frame).collect()) == [(1, 9, "a", 2), (20, top, "a", 1)]
