"""Brute-force and invariant checks: ordered scans, range checks and lookups,
sketches against exact answers, and report identities."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedtally.operators import ipranges as I
from feedtally.operators import orders as O
from feedtally.operators import positions as P
from feedtally.operators import text as X
from feedtally.operators import topups as T
from feedtally.operators.scans import ordered_scan
from feedtally.plans import recharge, sales, text
from feedtally.schemas import IP_RANGES_SCHEMA
from feedtally.sources.tables import read_feed, read_table


def test_ordered_scan_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.randrange(0, 300), i, rng.randrange(-50, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, k long, t long, v long")
    got = ordered_scan(df, "k", by=["g"], ties=["t"], prev_max="v", next_min="v",
                       shifts=(2, 4, 6)).collect()
    for r in got:
        same = sorted((x for x in rows if x[0] == r["g"]), key=lambda x: (x[1], x[2]))
        pos = [i for i, x in enumerate(same) if x[2] == r["t"]][0]
        before = [x[3] for x in same[:pos]]
        after = [x[3] for x in same[pos + 1:]]
        assert r["prev_max"] == (max(before) if before else None)
        assert r["next_min"] == (min(after) if after else None)


def _range_lines(rng, n):
    out = []
    for i in range(n):
        lo = rng.randrange(0, 5000)
        hi = lo + rng.randrange(0, 40)
        out.append(f"a|b|{lo}|{hi}|x|y|P{rng.randrange(3)}|z")
    out += ["bad|line", "a|b|x|1|c|d|P", "a|b|9|3|c|d|P", out[0], "a|b|99999999999999999999|1|c|d|P"]
    return out


def test_range_checks_match_brute_force(spark):
    rng = random.Random(5)
    lines = _range_lines(rng, 300)
    table, rejects = I.checked_ranges(spark.createDataFrame([(x,) for x in lines], IP_RANGES_SCHEMA))
    cands = set()
    for x in set(lines):
        f = x.split("|")
        if len(f) >= 7 and f[2].isdigit() and f[3].isdigit() and int(f[2]) < 2**63 \
                and int(f[3]) < 2**63 and int(f[2]) <= int(f[3]):
            cands.add((int(f[2]), int(f[3]), f[6]))
    bad = {c for c in cands for o in cands if o != c and o[0] <= c[1] and c[0] <= o[1]}
    assert {tuple(r) for r in table.collect()} == cands - bad
    reasons = Counter(r["reason"] for r in rejects.collect())
    assert reasons["too_few_fields"] == 1 and reasons["bad_number"] == 2 and reasons["reversed"] == 1


def test_consolidation_keeps_every_lookup(spark):
    rng = random.Random(9)
    rows, lo = [], 0
    for _ in range(200):
        hi = lo + rng.randrange(0, 5)
        rows.append((lo, hi, rng.choice(["A", "B"])))
        lo = hi + 1 + rng.choice([0, 0, 0, 2])
    ranges = spark.createDataFrame(rows, "lo long, hi long, province string")
    merged = [tuple(r) for r in I.consolidate(ranges).collect()]

    def owner(rs, x):
        hits = [p for lo, hi, p, *_ in rs if lo <= x <= hi]
        return hits[0] if hits else None

    for x in range(0, rows[-1][1] + 2):
        assert owner(rows, x) == owner(merged, x)
    by_p = sorted(merged, key=lambda r: (r[2], r[0]))
    for a, b in zip(by_p, by_p[1:]):
        assert not (a[2] == b[2] and a[1] + 1 == b[0])
    assert sum(r[3] for r in merged) == len(rows)


def test_block_lookup_equals_between_join(spark, small_dir):
    facts = O.order_facts(read_feed(spark, small_dir, "order_feed"))
    ranges = I.ip_range_table(read_table(spark, small_dir, "ip_ranges"))
    got = O.order_ip_province(facts, I.block_index(ranges))
    plain = facts.join(ranges, (facts["ip_num"] >= ranges["lo"]) & (facts["ip_num"] <= ranges["hi"]), "left") \
        .select("topic", "part_no", "record_offset", "ip_num",
                F.coalesce("province", F.lit(I.LOOKUP_MISS)).alias("province"))
    assert sorted(got.collect()) == sorted(plain.collect())
    assert got.count() == facts.count()


def test_sales_sum_to_total(spark, small_dir):
    total = sales.sales_total(spark, small_dir).first()[0]
    assert sales.sales_by_category(spark, small_dir).agg(F.sum("amount")).first()[0] == total
    assert sales.sales_by_province(spark, small_dir).agg(F.sum("amount")).first()[0] == total


def test_measures_sum_to_totals(spark, small_dir):
    t = recharge.recharge_totals(spark, small_dir).first()
    m = recharge.recharge_measures(spark, small_dir).agg(
        F.sum("orders"), F.sum("amount"), F.sum("successes")).first()
    assert tuple(m) == (t["orders"], t["amount"], t["successes"])


def test_frequent_words_law(spark, small_dir):
    tokens = X.word_tokens(read_table(spark, small_dir, "chat_lines"))
    exact = Counter(r[0] for r in tokens.collect())
    n = sum(exact.values())
    got = {r["word"]: r["count_est"] for r in text.frequent_words_approx(spark, small_dir).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, est in got.items():
        assert exact[w] - 0.0005 * n <= est <= exact[w]


def test_frequent_words_among_many_rare_ones(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(5000)}" for _ in range(20000)] + ["hot"] * 3000 + ["warm"] * 1200
    rng.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    got = {r["word"]: r["count_est"]
           for r in X.frequent_words_approx(df, support=0.05, tolerance=0.02).collect()}
    n = len(words)
    assert set(got) == {"hot", "warm"}
    assert 3000 - 0.02 * n <= got["hot"] <= 3000


def test_time_expressions_ignore_session_zone(spark):
    import datetime as dt
    from feedtally.functions import columns as C
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = []
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([("20260301120000123", "2026-03-01 12:30:00")], "r string, d string")
            t = C.utc_timestamp("d", "yyyy-MM-dd HH:mm:ss")
            rows.append(df.select(C.millis_of_text("r"), F.unix_seconds(t),
                                  F.unix_seconds(C.utc_floor(t, 3600)), C.utc_date(t),
                                  C.utc_hour_key(t)).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert all(tuple(r) == (1772366400123, 1772368200, 1772366400, dt.date(2026, 3, 1), "2026030112")
               for r in rows)


def test_lookup_reloads_when_file_changes(spark):
    import time
    from feedtally.session import work_dir
    from tests.helpers import provinces
    d = work_dir(spark, "test-lookup-reload")
    provinces(spark, [("100", "A")]).write.parquet(f"{d}/province_codes.parquet")
    first = recharge.load_dictionary(spark, d)
    assert recharge.load_dictionary(spark, d) is first
    time.sleep(1.1)
    provinces(spark, [("100", "A"), ("200", "B")]).write.mode("overwrite").parquet(f"{d}/province_codes.parquet")
    second = recharge.load_dictionary(spark, d)
    assert second is not first and second.rows == 2


@pytest.mark.parametrize("block_offsets", [1, 3, 1 << 16])
def test_consumer_lag_counts_each_record_once(spark, block_offsets):
    rng = random.Random(6)
    records = [("t", p, o) for p in (0, 1) for o in range(40) if rng.random() < 0.7]
    positions = [(g, "t", p, rng.randrange(45)) for g in ("a", "b", "c") for p in (0, 1, 2)] + [("d", "t", 0, None)]
    got = P.consumer_lag(
        spark.createDataFrame(positions, "group_id string, topic string, part_no int, start_offset long"),
        spark.createDataFrame(records + records[:9], "topic string, part_no int, record_offset long"), block_offsets=block_offsets)
    assert {(r.group_id, r.part_no, r.pending) for r in got.collect()} == {
        (g, p, sum(q == p and start is not None and o >= start for _, q, o in records)) for g, _, p, start in positions}


def test_sessions_match_one_by_one_comparison(spark):
    rng = random.Random(8)
    day = dt.datetime(2026, 3, 1)
    times = sorted((rng.choice("ab"), day + dt.timedelta(seconds=rng.choice([rng.randrange(90_000), 1800 * rng.randrange(50)]))) for _ in range(120))
    want: list[list] = []
    for phone, at in times:
        if want and want[-1][0] == phone and (at - want[-1][2]).total_seconds() <= 1800:
            want[-1][2:] = [at, want[-1][3] + 1]
        else:
            want.append([phone, at, at, 1])
    facts = spark.createDataFrame([(p, f"{at:%Y-%m-%d %H:%M:%S}", 1) for p, at in times], "phone string, date string, money int") \
        .withColumn("money", F.col("money").cast("decimal(18,2)"))
    got = T.topup_sessions(facts).select("phone", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "topups", "amount").collect()
    seconds = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    assert sorted(map(tuple, got)) == [(p, seconds(a), seconds(b), n, n) for p, a, b, n in want]
