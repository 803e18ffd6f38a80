"""Finds licence notices with a positional index of the rarest licence words.

Each notice is a template of words. The index holds, for the words with the
highest inverse document frequency among all templates, at which positions of
which template they stand. A file's words are looked up in it: rare words that
agree on where a template would start make a candidate. The template then has
to match there in most words, and in all words of its key phrases.

Odd input: a null text counts as empty and has no labels; notices may overlap
and repeat; repeated rows are scanned each; an empty table gives no rows. Only
``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.common import corpus_table, small_batches

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Phrases that name a licence by themselves, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: (label, notice, key phrase) of common licences; a key phrase must stand in full.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
            " documentation files the software to deal in the software without restriction", "free of charge to any person"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "with or without fee"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
            " the following conditions are met", "source and binary forms"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
     "except in compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
            " public license as published by the free software foundation", "gnu general public license"),
    ("gpl-2", "gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "attribution sharealike"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "attribution noncommercial"),
    ("cc0", "creative commons cc0 1 0 universal public domain dedication", "cc0 1 0 universal"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]

#: Indexed words of a template, and how many of them must agree on its start.
RARE, AGREEING = 3, 2
#: Share of a template's words that must match.
MATCHING = 0.8


class Template(NamedTuple):
    label: str
    words: list[bytes]
    key: range  # positions of the key phrase
    base: bool


def templates() -> list[Template]:
    found = [Template(label, phrase.encode().split(), range(len(phrase.split())), True) for phrase, label in PHRASES.items()]
    for label, notice, phrase in NOTICES:
        words, key = notice.encode().split(), phrase.encode().split()
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        found.append(Template(label, words, range(at, at + len(key)), False))
    return found


class LicenceIndex:
    """Positions of the rarest words of each template."""

    def __init__(self, found: list[Template]):
        self.templates = found
        frequency = Counter(word for t in found for word in set(t.words))
        rarity = {word: math.log(len(found) / n) for word, n in frequency.items()}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.agreeing = []
        for i, t in enumerate(found):
            rare = sorted(set(t.words), key=lambda w: (-rarity[w], w))[:RARE]
            self.agreeing.append(min(AGREEING, len(rare)))
            for at, word in enumerate(t.words):
                if word in rare:
                    self.postings[word].append((i, at))

    def matches(self, words: list[bytes]) -> Iterator[tuple[Template, int, float]]:
        """(template, start, share of its words that match) for each notice in a text."""
        votes: Counter = Counter()
        for at, word in enumerate(words):
            if word in self.postings:
                votes.update((i, at - position) for i, position in self.postings[word])
        for (i, start), n in votes.items():
            t = self.templates[i]
            if n < self.agreeing[i] or start + t.key.start < 0 or any(words[start + k:start + k + 1] != [t.words[k]] for k in t.key):
                continue
            share = sum(w == v for w, v in zip(words[max(0, start):start + len(t.words)], t.words[max(0, -start):])) / len(t.words)
            if share >= (1 if t.base else MATCHING):
                yield t, start, share


RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def scan(docs: DataFrame) -> DataFrame:
    """Licence labels of every document, with the places of base phrases."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenceIndex(templates())
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = WORD.findall((text or b"").lower())
                found = list(index.matches(words))
                places = [start for t, start, _ in found if t.base]
                rows.append((doc_id, len(words), len(places), min(places, default=None), max(places, default=None),
                             ",".join(sorted({t.label for t, _, _ in found if t.base})),
                             ",".join(sorted({t.label for t, _, _ in found})), max((share for _, _, share in found), default=0.0)))
            types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, types)],
                                             names=[f.split()[0] for f in RESULT.split(", ")])

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, RESULT)


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan(corpus_table(spark, tables_dir, "documents"))
