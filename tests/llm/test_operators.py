"""Corpus operators against plain Python on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from feedtally.llm import (chunking, components, decontamination, licences, packing, quality, sharding, simhash, suffixes,
                           tokens, warc)
from feedtally.session import work_dir

SCHEMA = "doc_id long, text string, lang string, row string, seed int, start int, n int"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    passage, base = " ".join(words(rng, 60)), words(rng, 150)
    found: list[str | None] = [" ".join(words(rng, rng.randint(1, 300))) for _ in range(20)]
    found += [f"{' '.join(words(rng, 40))} {passage} {' '.join(words(rng, 30))}" for _ in range(4)]
    for i in range(6):  # near copies
        own = list(base)
        own[20 * i + 3] = "changed"
        found.append(" ".join(own))
    found += [" ".join(base)] * 3 + [None, "", "   \n ", "x", "ab " * 200, "a" * 500, "Line one\nLine one\n\nLine  two * &   x",
                                     "Released under the MIT License. Licensed under CC BY-NC 4.0; under the mit license",
                                     "GNU General Public License, version 3 <|endoftext|> </s> ▁▁x", " two  blanks \t and\n more  "]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Also a repeated row, rows without an id, and columns named like the operators' own."""
    rows = [(i, t, "en" if i % 2 else None, "row", 1, None, i) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(docs) -> list[tuple[int | None, str]]:
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_quality_measures(spark, docs):
    def expected(text: str) -> tuple:
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        triples = Counter(zip(own, own[1:], own[2:]))
        repeated = {i + k for i in range(len(own) - 2) if triples[tuple(own[i:i + 3])] > 1 for k in range(3)}
        return (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
                len(own) < 50 or 100 * len(repeated) > 50 * len(own))

    got = quality.measure(docs).select("row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for text, *own in got.collect():
        assert tuple(own) == expected(text or "")


def test_cutoffs_hold_the_allowed_rejections(spark):
    rng = random.Random(1)
    good = [(i, " ".join(words(rng, 60)), "en") for i in range(1500)]
    bad = [(2000 + i, " ".join(w + "$|" for w in words(rng, 60)), "en") for i in range(50)]
    few = [(3000 + i, " ".join(w + "$|" for w in words(rng, 60)), "fr") for i in range(20)]
    docs = spark.createDataFrame(good + bad + few, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 1500)) for i, _, _ in good + bad] + [(None, 1), (1, None)], "doc_id long, quality int")
    measured = quality.measure(docs).checkpoint()
    kept = {r.doc_id for r in quality.judge(measured, quality.fit_cutoffs(measured, labels)).where("kept").select("row.doc_id").collect()}
    assert len(kept & {i for i, _, _ in good}) >= 0.98 * len(good)
    assert not kept & {i for i, _, _ in bad}
    assert kept >= {i for i, _, _ in few}  # no labels there, so no rule


def test_few_hundred_labels_certify_cutoffs(spark):
    """In each of four languages; texts with many symbols are made up as junk."""
    rng, rows = random.Random(8), []
    for lang in ("de", "en", "es", "fr"):
        rows += [(len(rows) + i, " ".join(words(rng, 60)), lang, 1) for i in range(220)]
        rows += [(len(rows) + i, " ".join(w + "$" * (i % 2) for i, w in enumerate(words(rng, 60))), lang, 0) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    measured = quality.measure(docs.drop("quality")).checkpoint()
    kept = quality.judge(measured, quality.fit_cutoffs(measured, docs.select("doc_id", "quality"))).where("kept").select("row.doc_id")
    assert {r.doc_id for r in kept.collect()} == {i for i, *_, good in rows if good}


def test_all_rules_together_stay_below_the_allowed_rate(spark):
    """Each rule alone would reject 1.5% of the good documents at its strictest cutoff."""
    def row(i: int) -> tuple:
        high = {rule: cuts[0] * 1.01 if i % 1000 // 15 == at else 0.0 for at, (rule, cuts) in enumerate(quality.RULES.items())}
        return ((i,), False, 1, *high.values())

    measured = spark.createDataFrame([row(i) for i in range(10_000)], "row struct<doc_id long>, base_failed boolean, stratum long, "
                                     + ", ".join(f"{rule} double" for rule in quality.RULES))
    cutoffs = quality.fit_cutoffs(measured, spark.range(10_000).selectExpr("id AS doc_id", "1 AS quality"))
    rejected = quality.judge(measured, cutoffs).where("not kept").count()
    assert 0 < rejected <= 200


def test_binomial_tail(spark):
    from math import comb

    frame = spark.createDataFrame([(k, n) for n in (1, 10, 300) for k in (0, 1, min(n, 7))], "k long, n long")
    for k, n, p in frame.select("k", "n", quality.binomial_cdf(frame.k, frame.n, 0.03)).collect():
        assert p == pytest.approx(sum(comb(n, i) * 0.03**i * 0.97**(n - i) for i in range(k + 1)))


def test_shards_are_even_and_keep_equal_texts_together(spark, docs):
    rows = sharding.into_shards(docs, 4).collect()
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted((len(t.encode()) + 1, zlib.crc32(t.encode())) for _, t in rows_of(docs))
    slots, loads, groups = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
        groups[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in groups.values())
    assert max(loads.values()) - min(loads.values()) <= max(r.size for r in rows)


def assert_repeats_gone(docs, length: int) -> None:
    """Compares with a search of every string in all texts."""
    rows = [(i, t.encode()) for i, t in rows_of(docs)]
    seen = Counter(t[i:i + length] for _, t in rows for i in range(len(t) - length + 1))

    def expected(text: bytes) -> tuple[int, int, bytes]:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        return sum(gone), sum(key for key, _ in itertools.groupby(gone)), bytes(b for b, g in zip(text, gone) if not g)

    got = suffixes.without_repeats(docs, length).select("row.doc_id", "rest.n_removed", "rest.n_spans", "rest.kept").collect()
    assert sorted((r[0] or -1, r[1], r[2], bytes(r[3])) for r in got) == sorted((i or -1, *expected(t)) for i, t in rows)


@pytest.mark.parametrize("per_shard", [10_000, 2])
def test_repeated_strings_match_brute_force(spark, docs, monkeypatch, per_shard):
    """Also when the segments of a seed are spread over several shards."""
    monkeypatch.setattr(suffixes, "SEGMENTS_PER_SHARD", per_shard)
    assert_repeats_gone(docs, 40)


@pytest.mark.parametrize("per_shard", [10_000, 1])
def test_repeated_rows_are_partners_of_other_texts(spark, monkeypatch, per_shard):
    """Each passage stands in a row that is there twice or more, with or without an id, and in one other text."""
    monkeypatch.setattr(suffixes, "SEGMENTS_PER_SHARD", per_shard)
    rng, rows = random.Random(6), []
    for i in range(12):
        passage = " ".join(words(rng, 20))[:45 + 5 * i]
        around = lambda: f"{' '.join(words(rng, 15))} {passage} {' '.join(words(rng, 15))}"
        rows += [(i if i % 2 else None, around())] * (2 + i % 3) + [(100 + i, around())]
    assert_repeats_gone(spark.createDataFrame(rows, "doc_id long, text string"), 40)


def test_suffix_array_orders_positions(spark):
    import numpy as np

    data = np.frombuffer(b"banana band bananas " * 3 + b"aaaaaaaaaaaaaaaa", np.uint8)
    text = data.tobytes()
    assert suffixes.suffix_array(data, len(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_packing_keeps_ids_and_wastes_little(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = sorted(((i or -1, tokenizer.encode(t, add_special_tokens=False).ids + [2]) for i, t in rows_of(docs)))
    rows = packing.pack_documents(docs, capacity=64).collect()
    crc = lambda ids: zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))
    pieces = Counter((i, start, n, crc(ids[start:start + n])) for i, ids in expected for start, n in packing.cut(len(ids), 64))
    assert Counter((r.doc_id or -1, r.start, r.length, r.ids_crc32) for r in rows) == pieces
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(parts)))
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) == best_fit([r.length for r in rows], 64)


def best_fit(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - n)
    return len(rooms)


def test_plan_equals_best_fit_one_by_one():
    rng = random.Random(2)
    for _ in range(50):
        counts = {rng.randint(1, 32): rng.randint(1, 9) for _ in range(rng.randint(1, 20))}
        rows = packing.plan(counts, 32)
        used = {s + i for _, low, high, s, _ in rows for i in range(high - low)}
        assert len(used) == best_fit([n for n, c in counts.items() for _ in range(c)], 32)


def test_licences(spark, docs):
    for r in licences.scan(docs.where("doc_id is not null")).collect():
        text = next(t for i, t in rows_of(docs) if i == r.doc_id)
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(own))
                  if own[i:i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base) == (len(own), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert ("gpl-3" in r.labels) == ("GNU General" in text)


def test_leaked_items(spark, docs, texts):
    rng = random.Random(9)
    items = [(1, " ".join(words(rng, 40))), (2, " ".join(words(rng, 25))), (3, "too short"), (4, None)]
    changed = items[0][1].split()
    changed[20] = "other"
    planted = [(900, f"{texts[0]} {items[0][1].upper()}, {texts[1]}", 1), (901, f"{texts[2]} {' '.join(changed)}", 1), (902, items[1][1], 2),
               (903, " ".join(items[0][1].split()[:20]), None)]
    more = spark.createDataFrame([p[:2] for p in planted], "doc_id long, text string")
    found = decontamination.find_leaks(docs.select("doc_id", "text").unionByName(more), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.row_doc, r.item_id) for r in found.collect()} == {(900, 1), (902, 2)}  # five of 36 shingles differ in 901: below 0.8
    found = decontamination.find_leaks(more, spark.createDataFrame(items, "item_id long, text string"), 0.7)
    assert {(r.row_doc, r.item_id) for r in found.collect()} == {(900, 1), (901, 1), (902, 2)}


def plain_fingerprint(text: str) -> int:
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 3]).encode(), 42) for i in range(max(1, len(own) - 2))] if own else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, docs, monkeypatch):
    monkeypatch.setattr(simhash, "COMPARED", 2)
    rows = [(i, plain_fingerprint(t)) for i, t in rows_of(docs)]
    printed = simhash.with_fingerprint(docs).select("row.doc_id", "fingerprint").checkpoint()
    assert sorted((r.doc_id or -1, r.fingerprint % 2**64) for r in printed.collect()) == sorted((i or -1, f) for i, f in rows)
    near = spark.createDataFrame([(i, f) for i, f in enumerate(near_prints())], "doc_id long, fingerprint long")
    for frame in (printed, near):
        prints = {r.fingerprint % 2**64 for r in frame.collect()}
        group = {f: f for f in prints}
        for a, b in itertools.combinations(prints, 2):
            if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
                group = {k: group[a] if v == group[b] else v for k, v in group.items()}
        first: dict = {}
        for r in frame.collect():
            if r.doc_id is not None:
                root = group[r.fingerprint % 2**64]
                first[root] = min(first.get(root, r.doc_id), r.doc_id)
        for r in simhash.near_groups(frame).collect():
            assert r.component_id == first.get(group[r.fingerprint % 2**64])


def test_large_keys_are_split_and_lose_no_link(spark, monkeypatch):
    """600 fingerprints with one lower half, and some next to them."""
    monkeypatch.setattr(simhash, "COMPARED", 100)
    rng, half = random.Random(8), 0x9ABCDEF0
    found = {rng.getrandbits(32) << 32 | half for _ in range(600)}
    for one in sorted(found)[:200]:
        found.add(one ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3))))
    frame = spark.createDataFrame([(f - (f >> 63 << 64),) for f in found], "fingerprint long").checkpoint()
    assert simhash.keyed(frame).groupBy("key").count().agg({"count": "max"}).first()[0] < 50
    linked = {frozenset((r.a % 2**64, r.b % 2**64)) for r in simhash.linked(frame).collect()}
    near = {frozenset(pair) for pair in itertools.combinations(found, 2) if (pair[0] ^ pair[1]).bit_count() <= 3}
    assert linked <= near
    joined = {r.node % 2**64: r.root for r in components.smallest_reachable(simhash.linked(frame)).collect()}
    assert all(joined[a] == joined[b] for a, b in near)


def near_prints() -> list[int]:
    """Chains and clouds of fingerprints that differ in a few bits."""
    rng, found = random.Random(3), []
    for _ in range(6):
        at = rng.getrandbits(64)
        for _ in range(40):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                at ^= 1 << bit
            found.append(at - (at >> 63 << 64))
    return found


def test_components_of_a_long_chain(spark):
    chain = list(range(100, 160))
    random.Random(0).shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(5, 6), (6, 7), (7, 7)]
    found = {r.node: r.root for r in components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{n: 100 for n in chain}, 5: 5, 6: 5, 7: 5}


def test_token_counts(spark, docs, monkeypatch):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = tokens.count_tokens(docs, model, 30).collect()
    expected = [(i or -1, len(t.encode()), len(library.encode(t)), len(library.encode(t)) > 30) for i, t in rows_of(docs)]
    assert sorted((r.doc_id or -1, *r[1:]) for r in got) == sorted(expected)
    monkeypatch.setattr(tokens, "CHUNK", 7)
    monkeypatch.setattr(tokens, "NEIGHBOURS", 16)
    by_chunks = tokens.count_tokens(docs.union(docs), model, 30).collect()
    assert sorted((r.doc_id or -1, *r[1:]) for r in by_chunks) == sorted(expected * 2)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 50])
def test_state_maps_compose_in_any_grouping(docs, size):
    counter = tokens.CountingTransducer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for _, text in rows_of(docs):
        text = " " + text
        maps = [counter.state_map(text[at:at + size]) for at in range(0, len(text), size)]
        while len(maps) > 1:
            maps = [counter.compose(*pair) if len(pair) > 1 else pair[0] for pair in (maps[at:at + 2] for at in range(0, len(maps), 2))]
        assert counter.total(maps[0]) == counter.total(counter.state_map(text))


def test_transducer_counts_like_the_library(monkeypatch):
    """Runs of one character, mixed scripts and cut words, also while the table of states starts anew."""
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, counter = sentencepiece.SentencePieceProcessor(model_file=model), tokens.CountingTransducer(model)
    monkeypatch.setattr(tokens, "STATES", 500)
    source, alphabet = random.Random(5), "aeinorstth   ,.-=0012\n\t\0<>/éß漢字かЖд😀▁"
    texts = [char * n for char in " a-=0.\n" for n in range(1, 70)]
    texts += ["".join(source.choices(alphabet, k=source.randint(1, 60))) for _ in range(2000)]
    for text in texts:
        assert counter.total(counter.state_map(" " + text.replace("▁", " "))) == len(library.encode(text)), repr(text)


def test_archives_round_trip(spark):
    import base64

    pages = [(1, "http://a.example/1", "<p>ä</p>\r\n\r\nWARC/1.1\r\n"), (2, None, "<p>ä</p>\r\n\r\nWARC/1.1\r\n"), (3, "u v", None), (4, "x", ""),
             (None, "y", "alone"), (6, "z", "x" * 100_000), (6, "z", "x" * 100_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = warc.read_archives(warc.normalise(warc.write_archives(frame, work_dir(spark, "archives")))).collect()
    largest = {}
    for i, _, html in pages:
        largest[html or ""] = max(i or -1, largest.get(html or "", -1))
    expected = []
    for i, _, html in pages:
        payload, first = (html or "").encode(), largest[html or ""]
        revisit = first not in (-1, i)
        expected.append((i or -1, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                         "revisit" if revisit else "response", first if revisit else None, None if revisit else payload))
    assert sorted(((r[0] or -1), *r[1:5], r[5] and bytes(r[5]) or (b"" if r[3] == "response" else None)) for r in got) == sorted(expected)
    assert warc.read_archives(warc.normalise(warc.write_archives(frame.limit(0), work_dir(spark, "archives")))).count() == 0


def test_later_copies_of_passages_go(spark, docs, texts):
    got = {r[0]: r for r in chunking.without_copies(docs).select("row.doc_id", "row.text", "rest.n_removed", "rest.kept").collect()}
    assert not any(got[i].n_removed for i in range(5, 20))  # texts of their own
    assert got[20].n_removed == 0 and all(got[i].n_removed > 150 for i in range(21, 24))  # one passage of 60 words
    assert all(bytes(got[i].kept) == b"" for i in (31, 32))  # copies


def test_passages_of_fifty_words_are_found_in_any_surroundings(spark):
    rng, rows = random.Random(7), []
    for i in range(400):
        passage = " ".join(words(rng, 60))[:300]
        rows += [(2 * i + k, f"{' '.join(words(rng, 20))} {passage} {' '.join(words(rng, 20))}") for k in range(2)]
    got = chunking.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "rest.n_removed").collect()
    removed = [r.n_removed for r in got if r.doc_id % 2]
    assert min(removed) > 0 and sum(removed) > 0.8 * 300 * len(removed)


def test_borders_move_with_the_text():
    import numpy as np

    text = " ".join(words(random.Random(5), 500)).encode()
    cut = lambda t: {bytes(t[a:b]) for a, b in itertools.pairwise([0, *chunking.borders(np.frombuffer(t, np.uint8))])}
    assert len(cut(text) & cut(b"inserted " + text)) >= len(cut(text)) - 3


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (quality.measure(none), sharding.into_shards(none), suffixes.without_repeats(none), packing.pack_documents(none),
                   licences.scan(none), decontamination.find_leaks(none, items), decontamination.find_leaks(docs, items),
                   simhash.near_groups(none.select("doc_id", docs.doc_id.alias("fingerprint"))), tokens.count_tokens(none, model),
                   chunking.without_copies(none)):
        assert result.count() == 0


@pytest.mark.parametrize("bucket_bytes", [8 << 20, 300])
def test_later_chunks_match_brute_force(spark, docs, monkeypatch, bucket_bytes):
    """Also when chunks are spread over many buckets and batches, and with a chunk that nearly all texts hold."""
    import numpy as np

    monkeypatch.setattr(chunking, "BUCKET_BYTES", bucket_bytes)
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(
        [(1000 + i, "a very common line of text that all hold\n" * 2 + " ".join(words(random.Random(i), 30))) for i in range(50)], "doc_id long, text string"))
    seen, expected = set(), {}
    keys = {tuple(r) for r in more.select(*chunking.row_id(), "text").collect()}
    for doc, text_hash, text in sorted(keys, key=lambda k: k[:2]):
        data = (text or "").encode()
        cuts = [0, *chunking.borders(np.frombuffer(data, np.uint8))] if data else []
        for a, b in itertools.pairwise(cuts):
            if data[a:b] in seen:
                expected.setdefault((doc, text_hash), set()).add((a, b))
            seen.add(data[a:b])
    got = {(r.row_doc, r.row_text): {tuple(s) for s in r.spans} for r in chunking.later_copies(more.repartition(7)).collect()}
    assert got == expected
