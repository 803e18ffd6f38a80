"""Word counts over text lines.

Tokens are the pieces of a line between single space characters, with no
case folding or Unicode normalization (see ``columns.tokens_of``). Counting is
a hash aggregation with map-side combining, so a very common token (or the
empty token) is pre-counted in every task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions import columns as C
from feedtally.session import checkpoint_root


def word_tokens(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per token of every line (repeats included)."""
    return lines.select(F.explode(C.tokens_of(value_col)).alias("word"))


def word_count(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_hourly(lines: DataFrame) -> DataFrame:
    """Token counts per hour of arrival (``received_ts`` cut to the hour, UTC)."""
    hourly = lines.select(C.utc_floor("received_ts", 3600).alias("hour_start"),
                          F.explode(C.tokens_of("value")).alias("word"))
    return hourly.groupBy("hour_start", "word").agg(F.count(F.lit(1)).alias("count"))


def frequent_words_approx(tokens: DataFrame, support: float = 0.001,
                          tolerance: float = 0.0005) -> DataFrame:
    """Tokens making up at least ``support`` less half of ``tolerance`` of all tokens, with their counts.

    A mergeable frequent-items sketch, of a size that depends on ``tolerance``
    (below ``support``) alone, names the candidates: its estimates are off by
    at most a quarter of it, so fewer than 1 / (``support`` - ``tolerance``)
    tokens can rank before one that qualifies. Only the candidates are then
    counted, found by their hashes. No state grows with the number of distinct
    tokens.
    """
    names = math.ceil(1 / (support - tolerance))
    tracked = math.ceil(4 * 3.5 / tolerance)  # the sketch errs by at most 3.5 / size of all tokens
    checkpoint_root(tokens.sparkSession)
    sketch = tokens.agg(F.count(F.lit(1)).alias("total"),
                        F.expr(f"approx_top_k(word, {names}, {tracked})").alias("top")).checkpoint(eager=True)
    candidates = sketch.select("total", F.explode("top.item").alias("word")) \
        .select("total", F.xxhash64("word").alias("_hash")).distinct()
    counts = tokens.withColumn("_hash", F.xxhash64("word")).join(F.broadcast(candidates), "_hash") \
        .groupBy("word", "total").agg(F.count(F.lit(1)).alias("count_est"))
    return counts.where(F.col("count_est") >= F.lit(support - tolerance / 2) * F.col("total")).select("word", "count_est")
