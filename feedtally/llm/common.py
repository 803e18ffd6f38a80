"""Helpers the corpus operators share: inputs, checkpoints, joins of checked size, numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.session import checkpoint_root
from feedtally.sources.tables import table_path

#: Most rows of fixed-width columns that one join side may have to be broadcast
#: (under 64 bytes a row, so at most about 32 MB).
BROADCAST_ROWS = 500_000

#: Rows that one task ranks at a time when rows are numbered.
ROWS_PER_SLICE = 100_000


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` with the columns its files have."""
    return spark.read.parquet(table_path(tables_dir, name))


def small_batches(spark: SparkSession) -> None:
    """From now on Python tasks get 1,000 rows at a time, since whole texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def sized_for_join(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` (stored, fixed-width columns) marked for broadcast if its rows allow it.

    Beyond ``BROADCAST_ROWS`` the join is left to Spark, which shuffles both sides.
    """
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


#: A key is heavy if it has more than one in so many rows, so there are fewer heavy keys than that.
HEAVY_SHARE = 10_000
#: Tasks over which the rows of a heavy key are dealt.
SALTS = 64


def join_by_weight(rows: DataFrame, table: DataFrame, keys: list[str], weight: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row for each key, however unevenly ``rows`` are spread.

    ``weight`` is the column of ``table`` (stored, since it is read twice) that says how many
    of the ``total`` rows have the key. Heavy keys are fewer than ``HEAVY_SHARE``, so they can
    be broadcast to mark their rows, which are then dealt over ``SALTS`` copies of the key.
    """
    heavy = F.col(weight) * HEAVY_SHARE > total
    marked = rows.join(F.broadcast(table.where(heavy).select(*keys, F.lit(True).alias("_heavy"))), keys, "left")
    salt = F.when(F.col("_heavy"), F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int")).otherwise(F.lit(0))
    copies = F.when(heavy, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return marked.withColumn("_salt", salt).drop("_heavy").join(table.withColumn("_salt", F.explode(copies)), [*keys, "_salt"]).drop("_salt")


def text_hash(text: str = "text") -> Column:
    """64-bit hash of a text; null counts as an empty text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def row_id() -> list[Column]:
    """Two longs that tell rows of documents apart: the id (null: -1) and the text's hash.

    Rows that share both are copies of one row and get the same results.
    """
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("row_doc"), text_hash().alias("row_text")]


def numbered(df: DataFrame, key: str, name: str, rows: int) -> DataFrame:
    """Adds ``name``: numbers from 0 without gaps within each value of ``key``.

    A key may hold any share of the rows: its rows are dealt into slices by
    their hash, ranked within each slice, and moved up by the sizes of the
    slices before. ``df`` must be stored, since it is read twice; ``rows`` is
    its number of rows.
    """
    slices = max(1, -(-rows // ROWS_PER_SLICE)) * 4
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(*df.columns), F.lit(slices)).cast("int"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(key, "_slice").agg(F.count("*").alias("_n"))
              .select(key, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    rank = F.row_number().over(Window.partitionBy(key, "_slice").orderBy(*[c for c in df.columns if c != key]))
    return (dealt.withColumn("_rank", rank).join(starts, [key, "_slice"])
            .withColumn(name, F.col("_start") + F.col("_rank") - 1).drop("_slice", "_rank", "_start"))
