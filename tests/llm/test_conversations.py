"""The conversation trie against one built from whole texts. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from feedtally.llm import conversations as C

SCHEMA = "conv_id long, turn int, role string, text string, node string, part int"


def plain_trie(rows) -> set[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    built = {}
    for c in turns:
        h = zlib.crc32(str(c).encode()) % 4
        built[c] = turns.get(c - c % 20, [])[:h] + turns[c][h:]
    nodes = defaultdict(list)
    for c in sorted(built):
        for d in range(len(built[c]) + 1):
            nodes[tuple(built[c][:d])].append(c)
    out = set()
    for seq, own in nodes.items():
        below = [s for s in nodes if s[:len(seq)] == seq]
        children = lambda s: [t for t in nodes if len(t) == len(s) + 1 and t[:len(s)] == s]
        saved = sum((len(nodes[s]) - 1) * len(re.findall(C.WORD, s[-1][1])) for s in below if s)
        ends = ",".join(str(c) for c in own if len(built[c]) == len(seq))
        out.add((own[0], len(seq), nodes[seq[:-1]][0] if seq else None, len(own), len(children(seq)), sum(not children(s) for s in below), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(70), 40):
        for turn in range(rng.choice([1, 1, 2, 3, 4, 6])):
            rows.append((conv, rng.choice([turn, turn, None]), rng.choice(["user", "user", None]), rng.choice(["a b", "a b", "c", None, "", " d\te "]), "x", 3))
    return rows + rows[:3] + [(None, 1, "user", "a b", None, None)]


@pytest.mark.parametrize("seed", range(2))
def test_trie_matches_a_plain_version(spark, seed):
    rows = made_up(seed)
    got = [tuple(r) for r in C.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(rows)


def test_a_long_conversation_is_split_and_equal_fingerprints_are_noticed(spark, monkeypatch):
    # With base 1 the order of turns doesn't matter, so different sequences get equal fingerprints.
    attempts = []
    monkeypatch.setattr(C, "bases_of", lambda attempt, real=C.bases_of: attempts.append(attempt) or ((1, 1) if attempt == 0 else real(attempt)))
    monkeypatch.setattr(C, "IDS_BITS", 2)
    long = [(c, i, "user", f"turn {i % 90}", None, None) for c in (20, 21) for i in range(700)]
    rows = long + [(40, 0, "user", "x", None, None), (40, 1, "user", "y", None, None), (60, 0, "user", "y", None, None), (60, 1, "user", "x", None, None)] + [
        (c, 0, "user", "same", None, None) for c in range(100, 130)]
    got = {tuple(r)[:7] for r in C.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(8)).collect()}
    assert attempts == [0, 1]
    deepest = max(got, key=lambda r: r[1])
    assert deepest[:5] == (20, 700, 20, 2 if zlib.crc32(b"21") % 4 <= 3 else 1, 0)
    assert sum(r[3] for r in got if r[1] == 0) == 34


def test_no_conversations(spark):
    assert C.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
