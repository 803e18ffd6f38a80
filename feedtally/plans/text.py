"""Word-count reports over the stored ``chat_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtally.operators import text as X
from feedtally.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chat_lines")


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every space-separated token of every line, as the word count sees it."""
    return X.word_tokens(_lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token over all lines (byte-for-byte tokens)."""
    return X.word_count(X.word_tokens(_lines(spark, tables_dir)))


def chat_word_count_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per hour of arrival."""
    return X.word_count_hourly(_lines(spark, tables_dir))


def frequent_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least 0.1% of all tokens, with estimated counts."""
    return X.frequent_words_approx(X.word_tokens(_lines(spark, tables_dir)))
