"""Address prefixes: ranges cut into the fewest networks, and addresses looked up by prefix.

A network is a block of 2^k address numbers that starts at a multiple of 2^k. A
range falls into at most two networks of each size. As networks don't overlap, an
address has at most one, found by an equality join on size and prefix. That join
never compares an address with the other networks around it, however small and
many they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions import columns as C
from feedtally.operators.ipranges import consolidate


def networks_of(ranges: DataFrame) -> DataFrame:
    """The fewest networks (bits, prefix, province) that cover the disjoint ``ranges`` (lo, hi, province).

    ``bits`` is k and ``prefix`` the first address over 2^k. Touching ranges of a
    province act as one; numbers above the last IPv4 address are left out.
    """
    v4 = ranges.where(F.col("lo") <= C.IPV4_MAX).withColumn("hi", F.least("hi", F.lit(C.IPV4_MAX)))

    def inside(bits: int) -> tuple[Column, Column]:
        """First prefix of whole networks inside the range, and the one after the last."""
        return F.shiftright(F.col("lo") + ((1 << bits) - 1), bits), F.shiftright(F.col("hi") + 1, bits)

    found = []
    for bits in range(33):
        (first, end), (above, above_end) = inside(bits), inside(bits + 1)

        def free(prefix: Column) -> Column:  # no larger network holds it
            return (first < end) & ((above >= above_end) | (prefix < above * 2) | (prefix >= above_end * 2))

        for prefix, here in ((first, free(first)), (end - 1, free(end - 1) & (end - 1 != first))):
            found.append(F.when(here, F.struct(F.lit(bits).alias("bits"), prefix.alias("prefix"))))
    return consolidate(v4).select("province", F.explode(F.array_compact(F.array(*found))).alias("n")).select("n.bits", "n.prefix", "province")


def network_text(bits: Column | str, prefix: Column | str) -> Column:
    """The a.b.c.d/p form of a network."""
    bits, prefix = C.col_of(bits), C.col_of(prefix)
    first = (prefix * F.pow(F.lit(2.0), bits)).cast("bigint")  # exact: below 2^32
    return F.concat(C.dotted_ip(first), F.lit("/"), (32 - bits).cast("string"))


def with_prefixes(df: DataFrame, networks: DataFrame, ip_col: str = "ip_num") -> DataFrame:
    """``df`` once for each network size that occurs, with the address's prefix of that size."""
    sizes = sorted(r["bits"] for r in networks.select("bits").distinct().collect())  # 33 at most
    prefixes = F.array(*[F.struct(F.lit(b).alias("bits"), F.shiftright(ip_col, b).alias("prefix")) for b in sizes])
    return df.withColumn("_p", F.explode(prefixes.cast("array<struct<bits:int,prefix:bigint>>"))).select("*", "_p.bits", "_p.prefix").drop("_p")


def sales_by_network(facts: DataFrame, networks: DataFrame) -> DataFrame:
    """Orders and amount of each network; ``networks`` should be stored, since they are read twice."""
    addresses = facts.groupBy("ip_num").agg(F.count(F.lit(1)).alias("orders"), F.sum("money").alias("amount"))
    sums = with_prefixes(addresses, networks).join(networks.select("bits", "prefix"), ["bits", "prefix"], "left_semi") \
        .groupBy("bits", "prefix").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    return networks.join(sums, ["bits", "prefix"], "left").select(
        network_text("bits", "prefix").alias("network"), "province", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("amount", F.lit(0)).cast("bigint").alias("amount"))
