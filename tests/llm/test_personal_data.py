"""Patterns against plain ones, and the tagger on examples held out from training. All personal data is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from feedtally.llm import personal_data as P
from feedtally.llm.tagging import WINDOW, train

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
CARD = "4111 1111 1111 1111"


def plain_spans(text: str) -> list[tuple]:
    def kept(kind, found):
        number = [int(c) for c in found if c in "0123456789"]
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(number))]
            return 12 <= len(number) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(number) <= 15

    return sorted(((kind, *m.span()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if kept(kind, m.group())),
                  key=lambda s: (s[1], P.KINDS.index(s[0])))


def odd_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    parts = ["ann", "b.c", "@", "@x.org", "@@", ".", "..", "-", " ", "+", "(", ")", "é", "\n", "1", "12", "255", "256", "007", "1.2.3.4", "1.2.3.4.5",
             CARD, "+49 170 1234567", "+1 (555) 010-9999", "4111111111111111", "0000", "%", "日"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(count)]


def test_patterns_match_plain_ones():
    for text in odd_texts(1, 4000):
        assert P.pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_no_long_time():
    text = "a" * 300_000 + "@" + "1" * 300_000 + " " + "1." * 100_000 + "+" * 100_000 + "-1" * 100_000
    assert P.pattern_spans(text) is not None


@pytest.fixture(scope="module")
def tagger():
    return train(P.examples_from(["the quick brown fox jumps over a lazy dog and runs. " * 4, "Der schnelle Fuchs läuft über die Wiese, été déjà là. " * 4]), P.KINDS)


def test_tagger_on_held_out_examples(tagger):
    examples = P.examples_from(["Some other words, never seen before: who knows where they go? " * 4], 1200, seed=77)
    counts = Counter()
    for (text, spans), found in zip(examples, tagger.find([t for t, _ in examples])):
        whole = [s for s in spans if s[1] > 0 and s[2] < WINDOW]
        counts["labelled"] += len(whole)
        counts["hit"] += sum(any(k == f and a < e and s < b for f, a, b in found) for k, s, e in whole)
        counts["found"] += len(found)
        counts["right"] += sum(any(k == f and a < e and s < b for k, s, e in spans) for f, a, b in found)
    assert counts["hit"] > 0.85 * counts["labelled"] and counts["right"] > 0.85 * counts["found"], counts


def test_documents(spark, tagger):
    long = "word " * 30_000 + "call (555) 010-9999 now " + "word " * 10
    texts = [None, "", "nothing here", f"pay {CARD} or ann@mail.example.com", long, "write to ann (at) mail.example.org today"] + odd_texts(2, 60)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "1.2.3.4", None)] * 2, "doc_id long, text string, spans string")
    rows = P.find_personal_data(docs.select("doc_id", "text"), tagger).collect()
    assert len(rows) == len(texts) + 2
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["by_pattern"]) for s in r["spans"]] for r in rows}
    assert found[None] == [("ip", 0, 7, True)]
    for i, text in enumerate(texts):
        assert [s[:3] for s in found[i] if s[3]] == plain_spans(text or "")
        more = [s for s in found[i] if not s[3]]
        assert all(P.fits(k, text[a:b]) for k, a, b, _ in more)
        places = [x for _, a, b, by in found[i] if not by for x in range(a, b)]
        assert len(places) == len(set(places)) and not set(places) & {x for _, a, b, by in found[i] if by for x in range(a, b)}
    assert [s[0] for s in found[4]] == ["phone"] and long.index("555") - 1 <= found[4][0][1] <= long.index("555")
    assert [s[0] for s in found[5]] == ["email"]


def test_digest_of_no_finds_and_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert P.personal_data(spark, str(tmp_path)).count() == 0
    spark.createDataFrame([(1, None), (2, "a@b.c")], "doc_id long, text string").write.parquet(str(tmp_path / "some" / "documents.parquet"))
    rows = {r["doc_id"]: r for r in P.personal_data(spark, str(tmp_path / "some")).collect()}
    assert rows[1]["base_sha256"] == hashlib.sha256().hexdigest() and rows[1]["spans"] == ""
    assert rows[2]["n_email"] == 1 and rows[2]["spans"] == "email:0:5" and rows[2]["base_sha256"] == hashlib.sha256(b"email:0:5").hexdigest()
