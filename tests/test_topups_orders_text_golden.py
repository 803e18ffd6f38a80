"""Hand-worked top-up, order, IP range and word-count cases."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from feedtally.operators import ipranges as I
from feedtally.operators import orders as O
from feedtally.operators import text as X
from feedtally.operators import topups as T
from feedtally.schemas import IP_RANGES_SCHEMA
from tests.helpers import as_set, feed, lines


def topup(phone, money, date):
    body = {"phoneNum": phone, "money": money, "date": date}
    return json.dumps({k: v for k, v in body.items() if v is not None})


# Top-ups made up for the test.
TOPUPS = [
    topup("13800000001", "10.60", "2019-08-29 09:00:00"),
    topup("13800000001", "20.60", "2019-08-29 10:00:00"),
    topup("13800000002", "5.90", "2019-08-29 11:00:00"),
    topup("13800000001", "30.00", "2019-09-01 08:00:00"),
]
TOPUP_REJECTS = {
    '{"phoneNum":"1380000': "unparsable",
    topup(None, "1.00", "2019-08-29 09:00:00"): "no_phone",
    topup("13800000003", "abc", "2019-08-29 09:00:00"): "bad_money",
    topup("13800000003", None, "2019-08-29 09:00:00"): "bad_money",
    topup("13800000003", "1.00", "2019-8-5"): "bad_date",
    topup("13800000003", "1.00", None): "bad_date",
}


def test_topup_reports(spark):
    df = feed(spark, "phone-topup", TOPUPS + list(TOPUP_REJECTS), copies=(1,))
    assert {r["value"]: r["reason"] for r in T.topup_rejects(df).collect()} == TOPUP_REJECTS
    facts = T.topup_facts(df)
    assert as_set(T.topup_daily_total(facts)) == {("2019-08-29", Decimal("37.10")),
                                                  ("2019-09-01", Decimal("30.00"))}
    assert as_set(T.topup_monthly_sum(facts)) == {("2019-08", "13800000001", 30),
                                                  ("2019-08", "13800000002", 5),
                                                  ("2019-09", "13800000001", 30)}
    avg = {(r[0], r[1]): round(r[2], 6) for r in T.topup_monthly_avg(facts).collect()}
    assert avg == {("2019-08", "13800000001"): 15.6, ("2019-08", "13800000002"): 5.9,
                   ("2019-09", "13800000001"): 30.0}


def test_normalized_day(spark):
    values = [topup("1", "1", d) for d in ["2019-8-5", "2019-08-05 10:00:00", "2019-02-30",
                                           "2019-3-5x", "2019-03-05 "]]
    got = {r["raw_date"]: r["day"] for r in T.topup_normalized_day(feed(spark, "t", values)).collect()}
    assert got == {"2019-8-5": dt.date(2019, 8, 5), "2019-08-05 10:00:00": dt.date(2019, 8, 5),
                   "2019-02-30": None, "2019-3-5x": None, "2019-03-05 ": dt.date(2019, 3, 5)}


def test_sessions(spark):
    times = ["2026-03-01 10:00:00", "2026-03-01 10:20:00", "2026-03-01 10:50:00",
             "2026-03-01 11:20:01", "2026-03-01 11:20:01", "2026-3-1 12:00:00"]
    values = [topup("A", "1.00", t) for t in times] + [topup("B", "2.00", "2026-03-01 10:10:00")]
    facts = T.topup_fact_rows(feed(spark, "t", values), keep_date=True)
    got = as_set(T.topup_sessions(facts))
    d = dt.datetime
    assert got == {("A", d(2026, 3, 1, 10), d(2026, 3, 1, 10, 50), 3, Decimal("3.00")),
                   ("A", d(2026, 3, 1, 11, 20, 1), d(2026, 3, 1, 11, 20, 1), 2, Decimal("2.00")),
                   ("B", d(2026, 3, 1, 10, 10), d(2026, 3, 1, 10, 10), 1, Decimal("2.00"))}


RANGE_LINES = [
    "1.0.1.0|1.0.3.255|16777472|16778239|x|x|福建",
    "1.0.8.0|1.0.15.255|16779264|16781311|x|x|广东",
    "start|end|lo|hi|a|b|province",
    "1.0.20.0|1.0.20.9|5|4|x|x|反",
    "short|line|1|2|x",
]
# Order lines made up for the test, with bounds, gaps and broken lines.
ORDER_LINES = ["t1 1.0.2.1 phone p1 100", "t2 1.0.9.9 book b1 30", "t3 1.0.5.0 book b2 20",
               "t4 1.0.1.0 phone p2 7", "t5 9.9.9.9 toy y1 3"]
ORDER_REJECTS = {None: "no_value", "": "too_few_fields", "   ": "too_few_fields",
                 "t 1.0.2.1 phone p": "too_few_fields", "t 1.0.2.1 phone p 12.50": "bad_money",
                 "t 1.0.2.1 phone p 9e2": "bad_money", "t 256.1.2.3 phone p 1": "bad_ip",
                 "t 10.0.0 phone p 1": "bad_ip", "t  1.0.2.1 phone p 1": "bad_money"}


def test_orders_and_ranges(spark):
    ranges_df = spark.createDataFrame([(x,) for x in RANGE_LINES], IP_RANGES_SCHEMA)
    table, rejects = I.checked_ranges(ranges_df)
    assert as_set(table) == {(16777472, 16778239, "福建"), (16779264, 16781311, "广东")}
    assert as_set(rejects) == {("start|end|lo|hi|a|b|province", "bad_number"),
                               ("1.0.20.0|1.0.20.9|5|4|x|x|反", "reversed"),
                               ("short|line|1|2|x", "too_few_fields")}
    index = I.block_index(table)
    df = feed(spark, "order-log", ORDER_LINES + list(ORDER_REJECTS), copies=(0,))
    assert {r["value"]: r["reason"] for r in O.order_rejects(df).collect()} == ORDER_REJECTS
    facts = O.order_facts(df)
    assert facts.count() == 5
    assert as_set(O.sales_total(facts)) == {(160,)}
    assert as_set(O.sales_by_category(facts)) == {("phone", 107), ("book", 50), ("toy", 3)}
    assert as_set(O.sales_by_province(facts, index)) == {("福建", 107), ("广东", 30), ("查找失败", 23)}
    located = O.order_ip_province(facts, index)
    assert located.count() == facts.count()


def test_word_count_rules(spark):
    df = lines(spark, ["a b a", "a  b ", "", "  ", "A\tb", " x"])
    assert as_set(X.word_count(X.word_tokens(df))) == {
        ("a", 3), ("b", 2), ("", 3), ("A\tb", 1), ("x", 1)}


def test_order_day_from_millis(spark):
    values = ["1772967975970 1.2.3.4 phone p 1", "-1 1.2.3.4 phone p 1", "abc 1.2.3.4 phone p 1",
              "9223372036854775807 1.2.3.4 phone p 1", "0 1.2.3.4 phone p 1"]
    facts = O.order_fact_rows(feed(spark, "order-log", values), with_day=True)
    got = {r["record_offset"]: r["day"] for r in facts.collect()}
    assert got == {0: dt.date(2026, 3, 8), 1: dt.date(1969, 12, 31), 2: None, 3: None,
                   4: dt.date(1970, 1, 1)}
