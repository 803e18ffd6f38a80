"""Byte spans taken out of texts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def merged(spans) -> list[list[int]]:
    """Sorted spans that neither touch nor overlap, covering the same bytes."""
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _without(texts: pd.Series, spans: pd.Series, least: pd.Series) -> pd.DataFrame:
    rows = []
    for text, own, shortest in zip(texts, spans, least):
        at, kept, removed, count = 0, [], 0, 0
        for start, end in merged(own) if own is not None else ():
            if end - start >= shortest:
                kept.append(text[at:start])
                at, removed, count = end, removed + end - start, count + 1
        rows.append((text if not count else b"".join([*kept, text[at:]]), removed, count))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def without(text: Column, spans: Column, least: int = 1) -> Column:
    """The UTF-8 bytes of ``text`` outside its ``spans`` (start, end), merged and at least ``least`` bytes long.

    A struct of kept (binary), n_removed and n_spans; a null text counts as empty.
    """
    cut = F.pandas_udf(_without, "kept binary, n_removed long, n_spans long")
    return cut(F.coalesce(text, F.lit("")).cast("binary"), spans, F.lit(least))


def as_text(kept: Column) -> Column:
    """Kept bytes as text, without the halves of characters that a cut has left."""
    @F.pandas_udf("string")
    def decoded(parts: pd.Series) -> pd.Series:
        return parts.map(lambda b: b.decode("utf-8", "ignore"))

    return decoded(kept)
