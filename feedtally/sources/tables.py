"""Batch readers for the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtally.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    Known tables are read with their declared schema so that a missing or
    retyped column fails at once; column pruning and filters still reach the
    Parquet scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the topic dumps: topic, part_no, record_offset, record_ts, value."""
    return read_table(spark, tables_dir, name)
