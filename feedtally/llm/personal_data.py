"""Finds personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the usual forms. A tagger (see ``tagging``) adds forms that they leave
out, such as 'ann (at) mail.example.com', phone numbers without a country code, and card
numbers with dots between the groups.

1. The tagger is trained once for each run. Its examples are pieces of at most
   ``TRAINING_TEXTS`` texts of the corpus into which rules write labelled personal data and
   look-alikes (dates, times, prices, versions, tokens, counters).
2. All of these forms hold a digit, an at-sign or an 'at' in brackets. Windows around such
   places are read by the tagger; they overlap by half, so what one window cuts off is
   whole in the next.
3. The finds of all windows of a text are reconciled: overlapping finds of one kind are
   joined, of two kinds the longer one stays. Each must then have the digits or parts that its
   kind requires, and none may overlap what the patterns have found.

Odd input: a null text counts as empty; repeated rows are searched each; a table without
texts trains on blanks; an empty one gives no rows. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.common import corpus_table, small_batches
from feedtally.llm.tagging import STEP, WINDOW, Span, Tagger, train

KINDS = ["email", "ip", "card", "phone"]
#: Texts of the corpus that lend a piece to the training examples, and the examples made of them.
TRAINING_TEXTS, EXAMPLES = 2_000, 8_000

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Patterns that never look at a character more than a few times, however long a run of digits is.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = r"[0-9@]|[(\[][Aa][Tt][)\]]"
PLACES = re.compile(TRIGGER)


def digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(map(int, number[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fits(kind: str, text: str) -> bool:
    """Whether a find has what its kind requires."""
    if kind == "ip":
        parts = re.split(r"[^0-9]+", text)
        return len(parts) == 4 and all(p and len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "email":
        return re.search(r"\w.*(@|\bat\b).*\w.*(\.|\bdot\b).*\w", text, re.I | re.S) is not None
    number = digits(text)
    return 12 <= len(number) <= 19 and passes_luhn(number) if kind == "card" else 9 <= len(number) <= 15


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, in order of start and then kind."""
    out: list[Span] = []
    last = 0
    for found in DOMAIN.finditer(text):
        start = found.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < found.start():
            out.append(("email", start, found.end()))
            last = found.end()
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        out += [(kind, *m.span()) for m in pattern.finditer(text) if fits(kind, m.group())]
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def window_starts(text: str) -> list[int]:
    """Starts of the windows that hold a place where personal data can be."""
    starts: dict[int, None] = {}
    for found in PLACES.finditer(text):
        at = found.start() // STEP
        starts.update(dict.fromkeys(range(max(0, at - WINDOW // STEP + 1), at + 1)))
    return [s * STEP for s in starts]


def reconciled(found: list[Span], text: str, taken: list[Span]) -> list[Span]:
    """One set of spans from the finds of overlapping windows, without those that overlap ``taken``."""
    joined: list[Span] = []
    for kind, start, end in sorted(found, key=lambda s: (s[1], -s[2])):
        if joined and start < joined[-1][2]:
            last = joined[-1]
            if kind == last[0]:
                joined[-1] = kind, last[1], max(end, last[2])
            elif end - start > last[2] - last[1]:
                joined[-1] = kind, start, end
        else:
            joined.append((kind, start, end))
    out = []
    covered = {i for _, start, end in taken for i in range(start, end)}
    for kind, start, end in joined:
        start, end = end - len(text[start:end].lstrip()), start + len(text[start:end].rstrip())
        if fits(kind, text[start:end]) and covered.isdisjoint(range(start, end)):
            out.append((kind, start, end))
    return out


def made_up(kind: str, rng: random.Random) -> str:
    """Personal data of a kind in one of its forms, or a look-alike of none."""
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(2, 9)))
    if kind == "email":
        user = word() + rng.choice(["", rng.choice("._-+") + word(), number(2), "." + number(2)])
        at, dot = rng.choice([("@", "."), ("@", "."), (" (at) ", "."), (" [at] ", "."), ("(at)", "."), (" (at) ", " (dot) "), (" [at] ", " [dot] ")])
        return user + at + dot.join([word() + rng.choice(["", number(1)]) for _ in range(rng.randint(1, 2))] + [rng.choice(["com", "org", "net", "de", "example"])])
    if kind == "ip":
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == "card":
        sep = rng.choice(["", "", " ", "-", ".", "/"])
        return sep.join([rng.choice("3456") + number(3), number(4), number(4), number(4)])
    if kind == "phone":
        sep = rng.choice(" -.")
        return rng.choice([f"+{number(2)} {number(3)}{sep}{number(4)}{sep}{number(3)}", f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}",
                           f"({number(3)}) {number(3)}{sep}{number(4)}", f"{number(3)}{sep}{number(3)}{sep}{number(4)}",
                           f"0{number(3)}{sep}{number(3)}{sep}{number(4)}", f"0{number(3)}/{number(7)}"])
    return rng.choice([
        f"20{number(2)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}", f"{rng.randint(0, 23)}:{number(2)}:{number(2)}", f"{number(3)},{number(3)}.{number(2)}",
        f"v{rng.randint(0, 9)}.{number(2)}.{rng.randint(0, 9)}", f"{number(rng.randint(1, 11))}", f"@{word()}", f"{number(2)}%", f"{word()}@{word()}",
        'token = "' + "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40]))) + '"', f"version {rng.randint(1, 9)}.", f"(at) {word()}",
        f"{number(3)}-{number(2)}", f"20{number(2)}{number(10)}", f"{rng.randint(1, 12)}.{rng.randint(1, 28)}.20{number(2)}", f"{word()}{number(3)}"])


def examples_from(pieces: list[str], count: int = EXAMPLES, seed: int = 5) -> list[tuple[str, list[Span]]]:
    """Windows of text into which personal data and look-alikes are written, with the spans of the former."""
    rng, out = random.Random(seed), []
    for _ in range(count):
        text, spans = "", []
        context = re.sub(TRIGGER, "x", rng.choice(pieces))
        at = rng.randint(0, max(0, len(context) - WINDOW))
        for kind in rng.choices([*KINDS, None, None], k=rng.randint(1, 2)):
            text += context[at:at + rng.randint(0, 50)] + rng.choice([" ", " ", " ", ": ", "\n", ".", ""])
            at += 50
            data = made_up(kind, rng)
            if kind:
                spans.append((kind, len(text), len(text) + len(data)))
            text += data + rng.choice([" ", " ", ". ", ", ", "\n", ""])
        text += context[at:at + WINDOW]
        moved = rng.choice([0, 0, rng.randint(0, 30)])  # windows may begin and end inside a span
        out.append((text[moved:moved + WINDOW], [(k, max(0, s - moved), min(WINDOW, e - moved)) for k, s, e in spans if s - moved < WINDOW and e > moved]))
    return out


def trained_on(docs: DataFrame) -> Tagger:
    """The tagger, trained on pieces of texts that a hash picks."""
    start = F.pmod(F.xxhash64("text"), F.length("text")).cast("int") + 1
    pieces = docs.where("text <> ''").select(F.substring("text", start, F.lit(2 * WINDOW)).alias("piece"))
    hashed = F.xxhash64("piece")  # one piece of each hash bucket, so no task and not the driver gets more than that
    picked = pieces.groupBy(F.pmod(hashed, F.lit(TRAINING_TEXTS))).agg(F.min(F.struct(hashed, "piece"))["piece"].alias("piece"))
    return train(examples_from(sorted(r["piece"] for r in picked.collect()) or [" "]), KINDS)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Each row's doc_id with the spans (kind, start, end, by_pattern) of its text in characters."""
    schema = "doc_id long, spans array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, windows = [], []
            texts = batch.column(1).to_pylist()
            for row, text in enumerate(texts):
                spans.append(pattern_spans(text) if text else [])
                windows += [(row, start) for start in (window_starts(text) if text else ())]
            found: dict[int, list[Span]] = {}
            for i in range(0, len(windows), 512):
                part = windows[i:i + 512]
                for (row, start), own in zip(part, tagger.find([texts[row][start:start + WINDOW] for row, start in part])):
                    found.setdefault(row, []).extend((k, start + s, min(start + e, len(texts[row]))) for k, s, e in own if start + s < len(texts[row]))
            rows = []
            for row, own in enumerate(spans):
                more = reconciled(found[row], texts[row], own) if row in found else []
                both = [(*s, True) for s in own] + [(*s, False) for s in more]
                rows.append([dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in sorted(both, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kinds)], names=["doc_id", "spans"])

    small_batches(docs.sparkSession)
    # Texts that can't hold any are not sent to Python.
    return docs.select(F.col("doc_id").cast("long"), F.when(F.col("text").rlike(TRIGGER), F.col("text"))).mapInArrow(run, schema)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, trained_on(docs))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    usual = F.filter("spans", lambda s: s["by_pattern"])
    number = lambda kind: F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS),
                        F.sha2(listed(usual), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
