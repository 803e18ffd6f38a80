"""Order sales reports over ``order_feed`` and the IP range file ``ip_ranges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtally.operators import ipranges as I
from feedtally.operators import networks as N
from feedtally.operators import orders as O
from feedtally.session import LoadedOnce, checkpoint_root
from feedtally.sources.tables import read_feed, read_table, table_path


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, tables_dir, "order_feed")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ip_ranges")


_INDEXES = LoadedOnce()


def load_index(spark: SparkSession, tables_dir: str) -> I.RangeIndex:
    """Check the range file and build the /16 block index, once per application
    and file version (the index is checkpointed, so later reports reuse it)."""
    return _INDEXES.get(spark, table_path(tables_dir, "ip_ranges"),
                        lambda: I.block_index(I.ip_range_table(_lines(spark, tables_dir))))


def order_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable order lines with the first reason."""
    return O.order_rejects(_feed(spark, tables_dir))


def order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact per usable order line: address, its number, category, amount."""
    return O.order_facts(_feed(spark, tables_dir))


def ip_range_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checked, disjoint IP ranges with their province."""
    return I.ip_range_table(_lines(spark, tables_dir))


def ip_range_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the IP range file that are not used, with the reason."""
    return I.ip_range_rejects(_lines(spark, tables_dir))


def ip_range_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Touching ranges of one province merged into maximal blocks."""
    return I.consolidate(I.ip_range_table(_lines(spark, tables_dir)))


def order_ip_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The buyer province of each order, found from its address."""
    return O.order_ip_province(O.order_facts(_feed(spark, tables_dir)), load_index(spark, tables_dir))


def sales_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount of all usable orders."""
    return O.sales_total(O.order_facts(_feed(spark, tables_dir)))


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total order amount per category."""
    return O.sales_by_category(O.order_facts(_feed(spark, tables_dir)))


def sales_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total order amount per buyer province."""
    return O.sales_by_province(O.order_facts(_feed(spark, tables_dir)), load_index(spark, tables_dir))


def sales_by_province_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and amount per buyer province and category."""
    return O.sales_by_province_category(O.order_facts(_feed(spark, tables_dir)),
                                        load_index(spark, tables_dir))


def top_categories_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-selling categories in each buyer province."""
    return O.top_categories_per_province(sales_by_province_category(spark, tables_dir))


def sales_daily_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and amount per order day and category."""
    return O.sales_daily_by_category(O.order_fact_rows(_feed(spark, tables_dir), with_day=True))


def order_hot_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty buyer addresses with the most orders."""
    return O.order_hot_addresses(O.order_facts(_feed(spark, tables_dir)), load_index(spark, tables_dir))


def unmatched_ip_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and amount per /16 block of addresses found in no range."""
    return O.unmatched_ip_blocks(O.order_facts(_feed(spark, tables_dir)), load_index(spark, tables_dir))


def distinct_order_ips_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyer addresses per order day."""
    return O.distinct_order_ips_daily_approx(O.order_fact_rows(_feed(spark, tables_dir), with_day=True))


def sales_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The province ranges as the fewest address prefixes, each with its orders and sales."""
    checkpoint_root(spark)
    networks = N.networks_of(I.ip_range_table(_lines(spark, tables_dir))).checkpoint()
    return N.sales_by_network(O.order_facts(_feed(spark, tables_dir)), networks)
