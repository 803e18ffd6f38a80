"""Checked lookup tables and the joins against them.

Joins carry no broadcast hint. Spark knows a stored lookup's size in bytes and
broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold``; a lookup that
grows beyond it is shuffled, with adaptive skew handling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Name given to a recharge whose province code is missing or unknown ("none").
UNKNOWN_PROVINCE = "无"


class LookupCheckError(ValueError):
    """A lookup table failed its load-time check."""


@dataclass
class CheckedLookup:
    """A validated lookup table together with its exact row count."""

    df: DataFrame
    rows: int


def province_dictionary(codes: DataFrame) -> CheckedLookup:
    """Load and check the province dictionary (code -> province name).

    Identical lines count once. A code listed with two different names, or
    with no name, makes the load fail with an error naming the code, since a
    join against it would multiply or lose facts. One small aggregation job
    checks the table and counts it.
    """
    pairs = codes.select("code", "province").distinct()
    per_code = pairs.groupBy("code").agg(
        F.count(F.lit(1)).alias("names"),
        F.sum(F.col("province").isNull().cast("int")).alias("null_names"))
    bad = (F.col("names") > 1) | (F.col("null_names") > 0)
    summary = per_code.agg(
        F.coalesce(F.sum("names"), F.lit(0)).alias("rows"),
        F.count(F.when(bad, 1)).alias("bad_codes"),
        F.min(F.when(bad, F.col("code"))).alias("first_bad"),
    ).first()
    if summary["bad_codes"]:
        raise LookupCheckError(
            f"province dictionary: code {summary['first_bad']!r} has two names or none "
            f"({summary['bad_codes']} such codes)")
    return CheckedLookup(pairs, int(summary["rows"]))


def with_province(df: DataFrame, dictionary: CheckedLookup, code_col: str = "provinceCode",
                  out_col: str = "province", miss_label: str = UNKNOWN_PROVINCE) -> DataFrame:
    """Left-join a province name by exact code; a missing or unknown code gets ``miss_label``."""
    dim = dictionary.df.select(F.col("code").alias("_dict_code"),
                                       F.col("province").alias("_dict_province"))
    joined = df.join(dim, df[code_col] == dim["_dict_code"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_dict_province"), F.lit(miss_label))) \
        .drop("_dict_code", "_dict_province")
