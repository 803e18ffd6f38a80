"""Session settings and shared working folders.

Every job in this package runs on a caller's ``SparkSession``. ``build_session``
gives one with the settings the jobs assume (UTC, adaptive execution, no web UI);
``work_dir`` hands out a fresh folder for checkpoints, report tables and stream
state under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

#: Stream state lives in RocksDB so that unbounded keys (hours, phones, record
#: keys) go to disk instead of executor memory, of which all state partitions of
#: an executor share a fixed part; changelog checkpointing uploads only each
#: batch's changes. Alarms need RocksDB for their timers. Write buffers are small:
#: idle partitions keep theirs, and once these fill the shared memory, busy ones
#: write a file every few rows. Rows of the state are not counted, which would look
#: up each key once more when it is written.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "1",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

#: Settings every job relies on. Time keys are cut from UTC text, and adaptive
#: execution coalesces small shuffles and splits skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **STATE_SETTINGS,
    # A nested JSON object may name a field twice.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "feedtally", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Apply ``values`` to the session for a while; its own settings come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, S3, ...).
    Only when the session names none (a local run or a test) is a private
    folder created and registered, with a warning.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors reach")
    if not root:
        root = tempfile.mkdtemp(prefix="feedtally-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def file_signature(spark: SparkSession, path: str) -> tuple:
    """The path with name, modification time and length of each of its files, to notice changes."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return path, *sorted((f.getPath().getName(), f.getModificationTime(), f.getLen()) for f in files)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any file system that Spark reaches."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


class LoadedOnce:
    """Keeps one loaded value per Spark application and input signature.

    Lookup tables are loaded and checked once at the start of a job; when an
    application runs several reports over the same lookup file, they share
    that load. A changed file (new modification time or length) or a new
    application loads again.
    """

    def __init__(self):
        self._values: dict = {}

    def get(self, spark: SparkSession, path: str, load):
        key = (spark.sparkContext.applicationId,) + file_signature(spark, path)
        if key not in self._values:
            self._values[key] = load()
        return self._values[key]
