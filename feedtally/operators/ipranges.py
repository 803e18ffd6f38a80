"""The IP range file: parsing, checks, consolidation and the address lookup join.

Checks: a line is a candidate range when it has at least seven '|'-separated
fields, fields 2 and 3 are digits that fit a 64-bit integer, and lo <= hi.
Identical (lo, hi, province) candidates count once. Candidates that share an
address with another candidate are set aside, both of them, because a join
against overlapping ranges would count an order twice. The result is a set of
disjoint ranges, independent of line order.

Lookup: Spark has no range join, and ``ip BETWEEN lo AND hi`` alone plans as a
nested-loop join. Each range is therefore listed under every /16 block it
covers (``ip >> 16``); disjoint IPv4 ranges add at most 65,536 such rows over
the range count. Orders join on the block with a hash join and then test the
bounds, so each order meets only the few ranges of its block. Where blocks are
split into many small ranges, a smaller ``block_bits`` keeps them few. The index
is a Parquet table, so Spark knows its size and chooses the join by it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions import columns as C
from feedtally.operators.records import first_reason
from feedtally.operators.scans import WIDE_SHIFTS, ordered_scan
from feedtally.session import work_dir

#: Province given to an address in no range ("lookup failed").
LOOKUP_MISS = "查找失败"
#: Width of a lookup block, in bits of the address.
BLOCK_BITS = 16


def parse_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``lo``, ``hi``, ``province`` and ``status``.

    ``status`` is 'candidate' or the first problem: 'too_few_fields',
    'bad_number' or 'reversed'.
    """
    fields = F.split(F.col("line"), r"\|", -1)
    f2, f3 = F.get(fields, 2), F.get(fields, 3)

    def number(c):
        return F.when(c.rlike(C.DIGITS_TEXT), c.try_cast("bigint"))

    parsed = lines.select("line").distinct().select(
        "line", F.size(fields).alias("n_fields"),
        number(f2).alias("lo"), number(f3).alias("hi"), F.get(fields, 6).alias("province"))
    status = first_reason(
        (F.col("n_fields") < 7, "too_few_fields"),
        (F.col("lo").isNull() | F.col("hi").isNull(), "bad_number"),
        (F.col("lo") > F.col("hi"), "reversed"),
        default="candidate")
    return parsed.withColumn("status", status)


def flag_overlaps(candidates: DataFrame) -> DataFrame:
    """Add ``overlaps``: true when the range shares an address with another candidate.

    In (lo, hi, province) order a range overlaps an earlier one exactly when
    the largest earlier ``hi`` reaches its ``lo``, and a later one exactly when
    the next ``lo`` is within its ``hi``.
    """
    scanned = ordered_scan(candidates, "lo", ties=["hi", "province"], prev_max="hi",
                           next_min="lo", out_prev="_prev_hi", out_next="_next_lo",
                           shifts=WIDE_SHIFTS)
    overlaps = F.coalesce(F.col("_prev_hi") >= F.col("lo"), F.lit(False)) \
        | F.coalesce(F.col("_next_lo") <= F.col("hi"), F.lit(False))
    return scanned.withColumn("overlaps", overlaps).drop("_prev_hi", "_next_lo")


def checked_ranges(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ranges, rejects): disjoint ranges and the unused lines with their reason."""
    parsed = parse_lines(lines)
    candidates = parsed.where(F.col("status") == "candidate") \
        .select("lo", "hi", "province").distinct()
    flagged = flag_overlaps(candidates)
    ranges = flagged.where(~F.col("overlaps")).select("lo", "hi", "province")
    overlapping = flagged.where(F.col("overlaps")).select("lo", "hi", "province")
    bad = parsed.where(F.col("status") != "candidate") \
        .select("line", F.col("status").alias("reason"))
    cand_lines = parsed.where(F.col("status") == "candidate")
    over = cand_lines.join(overlapping, on=[cand_lines["lo"] == overlapping["lo"],
                                            cand_lines["hi"] == overlapping["hi"],
                                            cand_lines["province"].eqNullSafe(overlapping["province"])],
                           how="left_semi").select("line", F.lit("overlap").alias("reason"))
    return ranges, bad.unionByName(over)


def ip_range_table(lines: DataFrame) -> DataFrame:
    return checked_ranges(lines)[0]


def ip_range_rejects(lines: DataFrame) -> DataFrame:
    return checked_ranges(lines)[1]


@dataclass
class RangeIndex:
    """Disjoint IPv4 ranges listed under each block of addresses that they cover."""

    df: DataFrame
    block_bits: int = BLOCK_BITS


def block_index(ranges: DataFrame, block_bits: int = BLOCK_BITS) -> RangeIndex:
    """List each range under the blocks of 2^``block_bits`` addresses it covers inside the IPv4 space.

    The index is stored in the session's checkpoint folder, so a long-running
    stream reads it instead of re-deriving it per batch.
    """
    v4 = ranges.where(F.col("lo") <= C.IPV4_MAX)
    hi = F.least(F.col("hi"), F.lit(C.IPV4_MAX))
    index = v4.select(
        F.explode(F.sequence(F.shiftright("lo", block_bits), F.shiftright(hi, block_bits)))
        .alias("_block"),
        F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), F.col("province").alias("_province"))
    folder = work_dir(index.sparkSession, "ip-ranges")
    index.write.parquet(folder)
    return RangeIndex(index.sparkSession.read.schema(index.schema).parquet(folder), block_bits)


def with_ip_province(df: DataFrame, index: RangeIndex, ip_col: str = "ip_num",
                     out_col: str = "province", miss_label: str = LOOKUP_MISS) -> DataFrame:
    """Left-join the province of the range holding ``ip_col``; a miss gets ``miss_label``.

    Ranges are disjoint, so every row keeps exactly one province.
    """
    dim = index.df
    ip = df[ip_col]
    cond = (F.shiftright(ip, index.block_bits) == dim["_block"]) & (ip >= dim["_lo"]) & (ip <= dim["_hi"])
    joined = df.join(dim, cond, "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_province"), F.lit(miss_label))) \
        .drop("_block", "_lo", "_hi", "_province")


def consolidate(ranges: DataFrame) -> DataFrame:
    """Merge chains of touching ranges (hi + 1 = next lo) of the same province.

    A range starts a chain when no range of its province ends right before
    it. Ranges are disjoint, so the members of a chain are adjacent in address
    order, and the chain of a range is the last chain start at or before it.
    """
    prior = ranges.select(F.col("province").alias("_p"), F.col("hi").alias("_hi"))
    heads = ranges.join(prior, (ranges["province"].eqNullSafe(prior["_p"]))
                        & (ranges["lo"] - 1 == prior["_hi"]), "left_anti") \
        .select("lo", F.lit(True).alias("_head"))
    marked = ranges.join(heads, "lo", "left") \
        .withColumn("_head_lo", F.when(F.col("_head"), F.col("lo")))
    scanned = ordered_scan(marked, "lo", prev_max="_head_lo", out_prev="_prev_head",
                           shifts=WIDE_SHIFTS)
    chain = F.coalesce(F.col("_head_lo"), F.col("_prev_head"))
    return scanned.groupBy(chain.alias("_chain"), "province").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.count(F.lit(1)).alias("ranges")) \
        .select("lo", "hi", "province", "ranges")
