"""The prefix trie of conversations that share their first turns, without rebuilding any text.

A conversation is rebuilt from the first turns of its family's base and its own later
turns. The trie has a node for each distinct sequence of first turns, with what serving
all conversations from it would save.

1. Turns are sorted by ranges, so a conversation of any length is split over partitions.
   Only hashes, word counts and places of the turns are kept.
2. The fingerprint of a sequence is the sum of turn hashes times powers of a base, modulo
   a prime. Fingerprints of neighbouring sequences combine: the later one is moved up by
   the length of the earlier. So the prefixes of a rebuilt conversation follow from stored
   sums of its base and of its own turns.
3. Rows with equal depth and fingerprint are a node. Its members must refer to equal last
   turns and to the same parent; if some node's don't, all starts again with other bases.
4. A node belongs to its smallest member, whose nodes form one chain down to its end. What
   lies below a node is the part of its own chain from there on and the whole chains of its
   other members, so sums over subtrees need no walk through the trie.

Odd input: rows without conv_id belong to no conversation; turns without a number come
first, and turns with equal numbers are ordered by role and text; null roles and texts
count as empty; repeated rows are turns of their own; an empty table gives no nodes. Only
conv_id, turn, role and text are read.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.llm.common import corpus_table, join_by_weight, small_batches, stored

PRIME = (1 << 31) - 1
#: Conversations of a family; the first of them is the base.
FAMILY = 20
#: Most turns that are taken from the base.
MOST_SHARED = 3
#: Ids that go into one piece of text when the ids of a node are hashed.
IDS_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def bases_of(attempt: int) -> tuple[int, int]:
    """The two bases of an attempt's fingerprints."""
    rng = random.Random(attempt)
    return rng.randrange(1 << 20, PRIME), rng.randrange(1 << 20, PRIME)


def power(base: int, n: Column) -> Column:
    """``base`` to the power of ``n`` (below 2^30) modulo the prime, from tables for ten bits each."""
    found = None
    for shift in (0, 10, 20):
        table = F.split(F.lit(" ".join(str(pow(base, i << shift, PRIME)) for i in range(1024))), " ").cast("array<bigint>")  # a constant
        part = F.get(table, F.shiftright(n, shift).bitwiseAND(F.lit(1023)).cast("int"))
        found = part if found is None else found * part % PRIME
    return found


def sorted_turns(conversations: DataFrame, bases: tuple[int, int]) -> DataFrame:
    """Each turn with its place ``i`` in its conversation's rows of a partition and the running sums there."""
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # The start of a text is enough to tell where partitions begin.
    placed = turns.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 20)).sortWithinPartitions("conv_id", "turn", "role", "text")
    kept = placed.select("conv_id", F.monotonically_increasing_id().alias("row"), F.xxhash64("role", "text").alias("ref_a"),
                         F.xxhash64(F.lit("second"), "role", "text").alias("ref_b"), F.regexp_count("text", F.lit(WORD)).alias("words"))
    part = Window.partitionBy("conv_id", "part")
    kept = kept.withColumn("part", F.shiftright("row", 33).cast("int")).withColumn("i", F.col("row") - F.min("row").over(part)).drop("row")
    running = part.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    for k, (base, ref) in enumerate(zip(bases, ("ref_a", "ref_b"))):
        kept = kept.withColumn(f"t{k}", F.pmod(ref, F.lit(PRIME)) * power(base, F.col("i")) % PRIME)
        kept = kept.withColumn(f"q{k}", F.sum(f"t{k}").over(running) % PRIME)
    return kept


def parts_of(turns: DataFrame, bases: tuple[int, int]) -> DataFrame:
    """For each conversation and partition: turns and sums that come ``before``, and all turns (``length``)."""
    parts = turns.groupBy("conv_id", "part").agg(F.count("*").alias("n"), F.max(F.struct("i", "q0", "q1")).alias("last"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn("length", F.sum("n").over(whole))
    sums = [F.coalesce(F.sum(F.col(f"last.q{k}") * power(base, F.col("before")) % PRIME).over(earlier) % PRIME, F.lit(0)).alias(f"e{k}")
            for k, base in enumerate(bases)]
    return parts.select("conv_id", "part", "before", "length", *sums)


def members(conversations: DataFrame, bases: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """(rows, parts): every rebuilt conversation at every depth, with its node's fingerprint."""
    turns = stored(sorted_turns(conversations, bases))
    parts = stored(parts_of(turns, bases))
    here = ["conv_id", "part"]

    def moved(sums: str, k: int) -> Column:  # a sum within the partition as one over the whole conversation
        return (F.col(f"e{k}") + F.expr(sums) * power(bases[k], F.col("before"))) % PRIME

    first = turns.where(F.col("i") < MOST_SHARED).join(parts, here).withColumn("at", F.col("before") + F.col("i")).where(F.col("at") < MOST_SHARED)
    heads = first.groupBy("conv_id").agg(
        F.min("part").alias("part"), F.max("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("at", moved("q0", 0).alias("q0"), moved("q1", 1).alias("q1"), "ref_a", "ref_b", "words"))).alias("head"))
    base = heads.select(F.col("conv_id").alias("base_id"), F.col("head").alias("shared"))
    shared = (F.crc32(F.col("conv_id").cast("string")) % (MOST_SHARED + 1)).cast("int")
    rebuilt = heads.withColumn("base_id", F.col("conv_id") - F.col("conv_id") % FAMILY).join(base, "base_id", "left") \
        .withColumn("asked", shared).withColumn("taken", F.least("asked", F.coalesce(F.size("shared"), F.lit(0)))) \
        .withColumn("shared", F.slice(F.coalesce("shared", F.array().cast("array<struct<at:bigint,q0:bigint,q1:bigint,ref_a:bigint,ref_b:bigint,words:int>>")), F.lit(1), F.col("taken")))

    def sum_at(turns_: str, n: str, k: int) -> Column:  # the sum of the first n turns
        return F.coalesce(F.get(turns_, F.col(n) - 1)[f"q{k}"], F.lit(0))

    rebuilt = stored(rebuilt.select("conv_id", "part", "length", "asked", "taken", "shared", *[sum_at("shared", "taken", k).alias(f"s{k}") for k in (0, 1)],
                                    *[sum_at("head", "asked", k).alias(f"o{k}") for k in (0, 1)]))

    def node(q0: Column, q1: Column) -> Column:
        return F.shiftleft(q0, 31).bitwiseOR(q1)

    # Shared turns, below the root.
    root = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("node"), F.lit(None).cast("long").alias("parent"),
                    F.lit(0).cast("long").alias("ref_a"), F.lit(0).cast("long").alias("ref_b"), F.lit(0).alias("words"))
    above = lambda i: F.when(i == 0, F.lit(0).cast("long")).otherwise(node(F.get("shared", i - 1)["q0"], F.get("shared", i - 1)["q1"]))
    steps = F.transform("shared", lambda t, i: F.struct((t["at"] + 1).alias("depth"), node(t["q0"], t["q1"]).alias("node"), above(i).alias("parent"),
                                                        t["ref_a"].alias("ref_a"), t["ref_b"].alias("ref_b"), t["words"].alias("words")))
    top = rebuilt.select("conv_id", "part", F.explode(F.concat(F.array(root), steps)).alias("e"),
                         F.when(F.col("length") <= F.col("asked"), F.col("taken")).alias("end")) \
        .select("conv_id", "part", "e.*", F.coalesce(F.col("e.depth") == F.col("end"), F.lit(False)).alias("ends"))

    # Own turns after the shared ones. Fewer shared turns than asked for move them down.
    placed = parts.join(rebuilt.drop("part", "length", "shared"), "conv_id")
    own = turns.join(placed, here).withColumn("at", F.col("before") + F.col("i")).where(F.col("at") >= F.col("asked"))

    def rebuilt_sum(sums: str, k: int) -> Column:
        down = F.get(F.array(*[F.lit(pow(bases[k], -i, PRIME)) for i in range(MOST_SHARED + 1)]), F.col("asked") - F.col("taken"))
        return (F.col(f"s{k}") + F.pmod(moved(sums, k) - F.col(f"o{k}"), F.lit(PRIME)) * down) % PRIME

    own = own.select(*here, (F.col("taken") + F.col("at") - F.col("asked") + 1).alias("depth"), node(rebuilt_sum("q0", 0), rebuilt_sum("q1", 1)).alias("node"),
                     node(rebuilt_sum(f"(q0 - t0 + {PRIME}) % {PRIME}", 0), rebuilt_sum(f"(q1 - t1 + {PRIME}) % {PRIME}", 1)).alias("parent"),
                     "ref_a", "ref_b", "words", (F.col("at") == F.col("length") - 1).alias("ends"))
    return stored(top.unionByName(own)), parts


def nodes_of(rows: DataFrame) -> DataFrame:
    """Each node with its smallest member; ``mixed`` where members don't have equal turns."""
    same = ["parent", "ref_a", "ref_b"]
    differ = [F.min(c) != F.max(c) for c in same]
    return rows.groupBy("depth", "node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"), F.min("parent").alias("parent"),
        (F.max("words") * (F.count("*") - 1)).alias("saved"), F.coalesce(differ[0] | differ[1] | differ[2], F.lit(False)).alias("mixed"))


def hashed_ends(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in order.

    Ids are first joined into pieces of text, so that a node where very many
    conversations end is a short run of rows for the task that hashes it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for depth, node, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (depth, node) == last:
                    digest.update(b"," + ids.encode())
                else:
                    if last:
                        done.append((*last, digest.hexdigest()))
                    last, digest = (depth, node), hashlib.sha256(ids.encode())
            yield hashes(done)
        if last:
            yield hashes([(*last, digest.hexdigest())])

    def hashes(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          names=["depth", "node", "ends_sha256"])

    small_batches(rows.sparkSession)
    text = F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")))
    pieces = rows.where("ends").groupBy("depth", "node", F.shiftright("conv_id", IDS_BITS).alias("piece")).agg(text.alias("ids"))
    return pieces.repartition("depth", "node").sortWithinPartitions("depth", "node", "piece").mapInArrow(run, "depth long, node long, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie of rebuilt conversations."""
    attempt, mixed = 0, True
    while mixed:
        rows, parts = members(conversations, bases_of(attempt))
        nodes = stored(nodes_of(rows))
        total, mixed = nodes.agg(F.count("*"), F.coalesce(F.max("mixed"), F.lit(False))).first()
        attempt += 1
    at = ["depth", "node"]
    # What the chain of a conversation saves in all, and whether it ends in a node without children.
    chains = nodes.groupBy("conv_id").agg(F.sum("saved").alias("below"), F.max((F.col("n_ends") == F.col("n_convs")).cast("int")).alias("leaf"))
    chains = parts.select("conv_id", "part").join(chains, "conv_id")
    below = rows.select("conv_id", "part", *at).join(chains, ["conv_id", "part"]).select(*at, "below", "leaf")
    # Nodes of one conversation save nothing; only in the others the part of the chain above is taken off.
    higher = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    several = nodes.where("n_convs > 1").withColumn("above", F.coalesce(F.sum("saved").over(higher), F.lit(0)))
    own = nodes.where("n_convs = 1").withColumn("above", F.lit(None).cast("long")).unionByName(several).select(*at, "conv_id", "n_convs", "parent", "above")
    children = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node"), F.lit(1).alias("child"))
    summed = own.unionByName(below, True).unionByName(children, True).groupBy(*at).agg(
        F.max("conv_id").alias("conv_id"), F.max("n_convs").alias("n_convs"), F.max("parent").alias("parent"),
        F.coalesce(F.sum("child"), F.lit(0)).alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.when(F.max("above").isNull(), F.lit(0)).otherwise(F.sum("below") - F.max("above")).alias("saved_tokens"))
    full = stored(summed.join(hashed_ends(rows), at, "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))))
    parents = full.where("n_children > 0").select(F.col("depth").alias("above"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                  F.col("n_children").alias("weight"))
    lower = full.where("depth > 0").withColumn("above", F.col("depth") - 1)
    placed = join_by_weight(lower, parents, ["above", "parent"], "weight", total).unionByName(full.where("depth = 0"), True)
    return placed.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared beginnings of all conversations, and the words that each would save."""
    return prefix_trie(corpus_table(spark, tables_dir, "conversations"))
