"""Repeatable sinks for micro-batch output.

``foreachBatch`` may run a batch again after a failure, so every writer here
is idempotent per batch id:

* ``BatchTable`` keeps one folder per batch; rewriting a batch replaces its
  rows (dynamic partition overwrite), so replays never add rows.
* ``CounterStore`` keeps keyed rows with absolute values; the current values of a
  key are those written by the latest batch that changed it, so replaying a
  batch rewrites the same values.

``jdbc_sink`` and ``hash_sink`` write to JDBC databases and Redis-style hashes by
the same rule: delete-then-append by batch id, and absolute ``HSET`` values. The
live jobs take them, or any function of (rows, batch id), in place of their own store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Writes a batch's rows under its batch id; the same batch may come again.
Writer = Callable[[DataFrame, int], None]

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Integer values of the ``column=value`` folders directly under ``path``."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(column + "="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _has_batches(spark: SparkSession, path: str) -> bool:
    return bool(partition_values(spark, path, "batch_id"))


class BatchTable:
    """Rows of each micro-batch, stored under ``batch_id=N``; a rewrite replaces the batch.

    ``schema`` (a DDL string or StructType, without ``batch_id``) is what an
    empty table reads back as, before any batch has written rows.
    """

    def __init__(self, path: str, schema: T.StructType | str | None = None):
        self.path = path
        self.schema = schema
        self.made: set[int] = set()  # batches written by this run

    def write(self, df: DataFrame, batch_id: int) -> None:
        rows = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if self.schema is None:
            self.schema = df.schema
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))
        self.made.add(batch_id)

    def drop_before(self, spark: SparkSession, batch_id: int) -> None:
        """Remove this run's batches below ``batch_id``."""
        for old in [b for b in self.made if b < batch_id]:
            p, fs = _fs_path(spark, f"{self.path}/batch_id={old}")
            fs.delete(p, True)
            self.made.discard(old)

    def read(self, spark: SparkSession) -> DataFrame:
        if _has_batches(spark, self.path):
            return spark.read.parquet(self.path)
        schema = self.schema
        if isinstance(schema, str):
            return spark.createDataFrame([], f"{schema}, batch_id bigint")
        fields = list((schema or T.StructType()).fields) + [T.StructField("batch_id", T.LongType())]
        return spark.createDataFrame([], T.StructType(fields))


class CounterStore:
    """Keyed rows with absolute values: each batch adds the keys that it changed, reading takes the newest of each key.

    Batches pile up with the stream's age; gather old ones as any other Parquet table.
    """

    def __init__(self, path: str, keys: list[str], values: tuple[str, ...] = ("value",),
                 schema: T.StructType | str | None = None):
        self.table = BatchTable(path, schema)
        self.keys = keys
        self.values = values

    def write(self, changed: DataFrame, batch_id: int) -> None:
        self.table.write(changed.select(*self.keys, *self.values), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Each key with the values of the latest batch that wrote it."""
        newest = F.max_by(F.struct(*self.values), "batch_id").alias("_newest")
        return self.table.read(spark).groupBy(*self.keys).agg(newest).select(*self.keys, "_newest.*")


def jdbc_replace_batch(df: DataFrame, url: str, table: str, batch_id: int,
                       properties: dict[str, str] | None = None) -> None:
    """Append a batch's rows to a JDBC table after deleting rows of the same batch id.

    The table must have a ``batch_id`` column. Settings (URL, user, password,
    driver) come from the caller; nothing is built by concatenating data.
    """
    properties = dict(properties or {})
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        meta = conn.getMetaData()
        if meta.getTables(None, None, table.upper(), None).next() or \
                meta.getTables(None, None, table, None).next():
            stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE batch_id = ?")
            stmt.setLong(1, batch_id)
            stmt.executeUpdate()
            stmt.close()
    finally:
        conn.close()
    df.withColumn("batch_id", F.lit(batch_id).cast("long")) \
        .write.jdbc(url, table, mode="append", properties=properties)


def in_one_transaction(connection, statements: list[str]) -> None:
    """Run ``statements`` over a JDBC connection; all take effect, or none does."""
    connection.setAutoCommit(False)
    try:
        for text in statements:
            statement = connection.createStatement()
            statement.executeUpdate(text)
            statement.close()
        connection.commit()
    except Exception:
        connection.rollback()
        raise


def jdbc_replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace the rows of a JDBC table by ``df``, so that an export can be repeated.

    All tasks fill a staging table first. Its rows then take the place of the old ones in
    one transaction, so readers see the old rows or the new ones, never a part.
    """
    properties, staging = dict(properties or {}), f"{table}_staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties)
    df.limit(0).write.jdbc(url, table, mode="append", properties=properties)  # creates the table if there is none
    jvm = df.sparkSession.sparkContext._jvm
    settings = jvm.java.util.Properties()
    for key, value in properties.items():
        settings.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        columns = ", ".join(df.columns)
        in_one_transaction(connection, [f"DELETE FROM {table}", f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"])
    finally:
        connection.close()


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append a batch result to a JDBC table."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def hash_writer(client_factory, hash_col: str = "hash", field_col: str = "field",
                value_col: str = "value"):
    """A ``foreachPartition`` function that stores absolute counter values as hash fields.

    ``client_factory()`` returns a client with ``hset(name, key, value)`` (for
    example a Redis client); it is called once per partition on the executors,
    so connections are not shipped from the driver.
    """
    def write_partition(rows):
        client = None
        for row in rows:
            if client is None:
                client = client_factory()
            client.hset(row[hash_col], row[field_col], str(row[value_col]))
    return write_partition


def jdbc_sink(url: str, table: str, properties: dict[str, str] | None = None) -> Writer:
    """A writer of batches to a JDBC table."""
    return lambda rows, batch_id: jdbc_replace_batch(rows, url, table, batch_id, properties)


def hash_sink(client_factory, name: str | None = None) -> Writer:
    """A writer of changed counters to a key-value store's hashes.

    Counters without a ``hash`` column go to the hash ``name``. Values are
    absolute, so a batch that comes again changes nothing.
    """
    def write(changed: DataFrame, batch_id: int) -> None:
        rows = changed if name is None else changed.withColumn("hash", F.lit(name))
        rows.select("hash", "field", "value").foreachPartition(hash_writer(client_factory))

    return write
