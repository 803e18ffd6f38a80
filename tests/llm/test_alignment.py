"""Aligned tokens against a plain version that looks at whole texts. Odd texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from feedtally.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = os.path.join(FOLDER, "byte_bpe_50k"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = [None, "", " ", "  ", "a", " a", "a ", "two  blanks", "line\nline\n\n  next", "tab\t x", "▁ sign", "<|endoftext|> </s> <s><unk>", "<0x41>",
       "naïve café — déjà", "日本語のテキスト", "emoji 👩‍👩‍👧 x", " hard blank 　wide", "x" * 3000, "1234567890 12.5%", "\r\n", "don't can't", "\0nul", "é"]


def plain(texts):
    """Tokens, groups and links of each text, straight from the libraries."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    a_side = Tokenizer.from_file(f"{PATHS[0]}.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}  # the byte that each letter of an entry stands for
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    assert set(letters) == set(ByteLevel.alphabet())
    out = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = a_side.encode(" " + (text or ""), add_special_tokens=False).ids, b_side.encode(text or "")
        a_parts = [bytes(letters[c] for c in a_side.id_to_token(t)) for t in a]
        b_parts = [bytes([int(b_side.id_to_piece(t)[3:5], 16)]) if b_side.is_byte(t) else b_side.id_to_piece(t).replace("▁", " ").encode() for t in b]
        if not text or b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            out.append(([], [], [], []))
            continue
        a_end, b_end = ([sum(map(len, parts[:i + 1])) for i in range(len(parts))] for parts in (a_parts, b_parts))
        links = [(x, y) for x, e in zip(a, a_end) for y, f in zip(b, b_end) if e == f]
        groups, last = [], 0
        for end in sorted(set(a_end) & set(b_end)):
            groups.append("|".join(",".join(str(t) for t, e in zip(ids, ends) if last < e <= end) for ids, ends in ((a, a_end), (b, b_end))))
            last = end
        out.append((a, b, groups, links))
    return out


def expected(texts) -> list[tuple]:
    found = plain(texts)
    counts = Counter(link for _, _, _, links in found for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[k] == highest[k[1]] for k in links), sum(counts[k] for k in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "") for a, b, groups, links in found]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    letters = "aab bcd eé\n  ß,.19'▁<>日\t"
    return ODD + ["".join(rng.choices(letters[:14], k=rng.randint(1, 60))) for _ in range(150)] + [
        "".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(60)] + ["the same text again"] * 40


def test_alignment_matches_a_plain_version(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)] + [(None, "a", None, None)], "doc_id long, text string, pairs string, copies int")
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_corpus(docs, *PATHS).collect()}
    want = expected([*texts, "a"])
    assert got == {**dict(enumerate(want[:-1])), None: want[-1]}


def test_no_documents(spark):
    assert alignment.align_corpus(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0
