"""Benchmark items in documents, against a comparison of all windows with all items."""

from __future__ import annotations

import random
from collections import Counter

from feedtally.llm import decontamination as D
from feedtally.session import work_dir

ITEM, DOC = "item_id long, text string", "doc_id long, text string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghik", k=6)) for _ in range(n)]


def similarity(text: list[str], item: list[str]) -> float:
    """The highest weighted Jaccard similarity of five-word shingles that a window of the item's length has."""
    cut = lambda own: [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
    own, sought = cut(text), Counter(cut(item))
    size, best = sum(sought.values()), 0.0
    for start in range(len(own) if size else 0):
        window = Counter(own[start:start + size])
        best = max(best, sum((window & sought).values()) / sum((window | sought).values()))
    return best


def edited(rng: random.Random, item: list[str]) -> list[str]:
    own = list(item)
    for _ in range(rng.choice([0, 1, 1, 2])):
        at = rng.randrange(len(own))
        own[at:at + rng.choice([0, 1, 1])] = words(rng, rng.choice([0, 1]))
    return own


def test_matches_equal_brute_force(spark):
    rng = random.Random(11)
    stem = words(rng, 15)
    items = [(stem if i % 2 else []) + words(rng, rng.randint(5, 60)) for i in range(24)]
    items += [["again"] * 30, ["one", "two"] * 12, items[0]]  # shingles that repeat, and an item that comes twice
    texts = [words(rng, rng.randint(0, 40)) + edited(rng, rng.choice(items)) + words(rng, rng.randint(0, 40)) for _ in range(80)]
    texts += [stem, ["again"] * 500, ["one", "two"] * 10, words(rng, 30_000) + items[3] + words(rng, 30_000), []]
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
                if set(text) & set(item) and similarity(text if len(text) < 1000 else text[29_900:30_100], item) >= 0.8}
    leaks = D.find_leaks(spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], DOC),
                         spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], ITEM))
    found = {(r.row_doc, r.item_id) for r in leaks.collect()}
    assert len(expected) > 40 and found <= expected and len(found) >= 0.95 * len(expected)


def test_a_shared_phrase_places_no_windows(spark):
    rng = random.Random(12)
    stem = words(rng, 20)
    items = [stem + words(rng, 20) for _ in range(100)]
    texts = [words(rng, 10) + stem + words(rng, 30) for _ in range(50)] + [items[7]]
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], DOC)
    sought = D.shingles(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], ITEM), "item_id")
    assert {(r.row_doc, r.start) for r in D.windows(docs, sought, 0.8).collect()} == {(50, 0)}


def test_missing_and_negative_ids_stay_apart(spark):
    item = " ".join(words(random.Random(13), 20))
    folder = work_dir(spark, "test-leaks")
    spark.createDataFrame([(-1, item), (None, item), (5, item), (6, None)], DOC).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], ITEM).write.parquet(f"{folder}/benchmark.parquet")
    assert sorted((r.doc_id for r in D.leaked_items(spark, folder).collect()), key=str) == [-1, 5, None]
