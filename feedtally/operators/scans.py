"""Ordered scans without funnelling a whole table (or a hot key) into one task.

``ordered_scan`` gives each row the largest value of a column over all rows
before it and the smallest over all rows after it, in the order of a numeric
key. That is what overlap checks and gap-and-island merging need. A plain window ordered by the key would send every row of a group to one
task; here the key is cut into buckets at several widths:

* level 0 windows run per finest bucket (rows of one narrow key span),
* level j windows run over the per-bucket summaries of level j-1, grouped by
  the bucket one step coarser,
* the top level orders the coarsest summaries of each group, whose number is
  bounded by the key width over the coarsest shift.

Each row's prefix is then the combination of its own bucket's prefix and the
prefixes of the enclosing buckets, joined back by bucket id. Every window
partition is bounded by the bucket width, not by the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.session import checkpoint_root

#: Bucket shifts for 63-bit keys (IP numbers, offsets): level 0 windows run per
#: 2**24-wide block, level 1 per 2**48-wide block, and the top level orders at
#: most 2**15 summaries per group.
WIDE_SHIFTS = (24, 48)


def ordered_scan(df: DataFrame, key: str, *, by: Sequence[str] = (), ties: Sequence[str] = (),
                 prev_max: str | None = None, next_min: str | None = None,
                 out_prev: str = "prev_max", out_next: str = "next_min",
                 shifts: Sequence[int] = WIDE_SHIFTS, materialize: bool = True) -> DataFrame:
    """Add ``out_prev`` (max of ``prev_max`` over strictly earlier rows) and
    ``out_next`` (min of ``next_min`` over strictly later rows).

    Rows are ordered within each ``by`` group by ``key`` (a long) and then by
    ``ties``; give ties that make the order total for repeatable results.

    Every level reads the input again, so by default the input is written
    once to the session's checkpoint folder (``checkpoint``), which also cuts
    its lineage; the levels then read that copy instead of recomputing it.
    """
    by = list(by)
    ties = list(ties)
    buckets = [f"_b{j}" for j in range(len(shifts))]
    base = df
    if materialize:
        checkpoint_root(df.sparkSession)
        base = base.checkpoint(eager=True)
    for name, s in zip(buckets, shifts):
        base = base.withColumn(name, F.shiftright(F.col(key).cast("long"), s))

    after = Window.unboundedFollowing
    before = Window.unboundedPreceding

    def frame_aggs(w, mx: str | None, mn: str | None, suffix: str) -> list:
        cols = []
        if mx is not None:
            cols.append(F.max(mx).over(w.rowsBetween(before, -1)).alias(f"_p{suffix}"))
        if mn is not None:
            cols.append(F.min(mn).over(w.rowsBetween(1, after)).alias(f"_n{suffix}"))
        return cols

    # Level 0: rows inside their finest bucket.
    w0 = Window.partitionBy(*by, buckets[0]).orderBy(F.col(key), *[F.col(t) for t in ties])
    out = base.select("*", *frame_aggs(w0, prev_max, next_min, "0"))
    prev_parts = ["_p0"] if prev_max else []
    next_parts = ["_n0"] if next_min else []

    # Levels 1..L: summaries of bucket j-1 ordered inside bucket j (or the group).
    for j in range(1, len(buckets) + 1):
        child = buckets[j - 1]
        parent = buckets[j] if j < len(buckets) else None
        group_cols = by + ([parent] if parent else []) + [child]
        aggs = []
        if prev_max:
            aggs.append(F.max(prev_max).alias("_mx"))
        if next_min:
            aggs.append(F.min(next_min).alias("_mn"))
        summary = base.groupBy(*group_cols).agg(*aggs)
        part = by + ([parent] if parent else [])
        w = (Window.partitionBy(*part) if part else Window.partitionBy()).orderBy(child)
        summary = summary.select(*by, child, *frame_aggs(w, "_mx" if prev_max else None,
                                                         "_mn" if next_min else None, str(j)))
        out = out.join(summary, on=by + [child], how="left")
        if prev_max:
            prev_parts.append(f"_p{j}")
        if next_min:
            next_parts.append(f"_n{j}")

    if prev_max:
        out = out.withColumn(out_prev, F.greatest(*[F.col(c) for c in prev_parts])
                             if len(prev_parts) > 1 else F.col(prev_parts[0]))
    if next_min:
        out = out.withColumn(out_next, F.least(*[F.col(c) for c in next_parts])
                             if len(next_parts) > 1 else F.col(next_parts[0]))
    return out.drop(*buckets, *prev_parts, *next_parts)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence, k: int,
                    rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), numbered 1..k.

    The filter on ``row_number`` lets Spark insert a partial window-group limit
    before the shuffle, so each task forwards at most ``k`` rows per group and
    a large group never reaches one reducer whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
