"""From raw documents to packed training sequences.

Each stage applies one corpus operator to what the stage before has kept. Stages
take (spark, docs, tables_dir) and return the columns of ``docs``, except the
last, which returns the packed pieces. ``run`` writes each stage's result as
Parquet below the shared checkpoint folder and reads it again for the next.

Columns beyond doc_id, text, lang and labels are carried along; repeated rows
and null values are handled as each operator's module describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm import decontamination, packing, quality, simhash, suffixes
from feedtally.llm.common import corpus_table, row_id, sized_for_join, stored
from feedtally.llm.spans import as_text
from feedtally.session import work_dir


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Each text is measured once."""
    measured = quality.measure(docs)
    row_doc, row_text = row_id_of_row()
    small = stored(measured.withColumn("row", F.struct(row_doc.alias("row_doc"), row_text.alias("row_text"), "row.doc_id", "row.lang")))
    judged = quality.judge(small, quality.fit_cutoffs(small, corpus_table(spark, tables_dir, "labels")))
    rejected = stored(judged.where("not kept").select("row.row_doc", "row.row_text", F.struct("row.lang").alias("row_lang")).distinct())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *row_id(), F.struct("lang").alias("row_lang"))
    return rows.join(sized_for_join(rejected), ["row_doc", "row_text", "row_lang"], "left_anti").select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id (then text hash) of each near-duplicate group."""
    printed = simhash.with_fingerprint(docs)
    small = stored(printed.select(*[c.alias(n) for c, n in zip(row_id_of_row(), ("row_doc", "row_text"))], "row.doc_id", "fingerprint"))
    groups = simhash.near_groups(small.select("doc_id", "fingerprint"))
    first = (small.groupBy("fingerprint").agg(F.min(F.struct("row_doc", "row_text")).alias("first"))
             .join(groups, "fingerprint").groupBy("root").agg(F.min("first").alias("first")))
    kept = stored(first.select("first.*").distinct())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *row_id())
    return rows.join(sized_for_join(kept), ["row_doc", "row_text"], "left_semi").dropDuplicates(["row_doc", "row_text"]).select("row.*")


def row_id_of_row():
    """The row id of documents that are packed in ``row``."""
    return F.coalesce(F.col("row.doc_id").cast("long"), F.lit(-1)), F.xxhash64(F.coalesce(F.col("row.text"), F.lit("")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that occur more than once; those with nothing left go."""
    left = suffixes.without_repeats(docs)
    text = F.when(F.col("rest.n_removed") > 0, as_text(F.col("rest.kept"))).otherwise(F.col("row.text"))
    cut = left.withColumn("row", F.col("row").withField("text", text)).where((F.col("rest.n_removed") == 0) | (F.trim("row.text") != ""))
    return cut.select("row.*")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = stored(decontamination.find_leaks(docs, corpus_table(spark, tables_dir, "benchmark")).select("row_doc", "row_text").distinct())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *row_id())
    return rows.join(sized_for_join(leaks), ["row_doc", "row_text"], "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents with their place in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", good_quality),
    ("near_duplicates", one_of_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_items", without_benchmark_items),
    ("packed_sequences", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs, folder = corpus_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
