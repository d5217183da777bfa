"""Spark session setup, shared scratch storage, and size guards for collects and broadcasts."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from giftloom.errors import GiftloomError

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.nonEmptyPartitionRatioForBroadcastJoin": "0",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Use RocksDB because streaming state has one row per account, which is too large for the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maximum number of keys (one or two numeric columns each) to broadcast when filtering a large table.
MAX_BROADCAST_KEYS = "spark.giftloom.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 2_000_000

# Maximum micro-batch size when a stream processes a backlog of files.
BYTES_PER_BATCH = 64 * 2**30

# By default, a file stream skips and stops tracking files a week older than its latest file, such as restored ones.
MAX_FILE_AGE = "36500d"


def build_session(
    app_name: str = "giftloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list((SESSION_SETTINGS | (settings or {})).items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it if needed.

    On a cluster, it must be configured through ``spark.checkpoint.dir``. Only local mode, which runs on a single
    machine, falls back to a temporary directory that is removed on exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise GiftloomError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="giftloom-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for a broadcast join if it is local or within ``max_rows``; otherwise return it unchanged.

    Assumes a few narrow columns. Spark estimates an aggregate's size from its input, so without the hint it would
    shuffle the large side of the join before the actual size is known.
    """
    if df.isLocal():
        return F.broadcast(df)
    table = collect_if_small(df, max_rows)
    return (
        df
        if table is None
        else F.broadcast(df.sparkSession.createDataFrame(table, df.schema))
    )


def get_max_broadcast_keys(spark: SparkSession) -> int:
    """Return the maximum number of keys that may be broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_KEYS, str(DEFAULT_MAX_BROADCAST_KEYS)))


def can_broadcast(keys: DataFrame) -> bool:
    """Return whether the row count of ``keys`` is within the broadcast limit."""
    return keys.count() <= get_max_broadcast_keys(keys.sparkSession)


def prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` with a broadcast semi join on ``keys``, or return it unchanged if there are too many keys.

    This is only an optimization to reduce downstream work. It never shuffles ``df``, so key skew is harmless.
    """
    return (
        df.join(F.broadcast(keys), keys.columns, "left_semi").select(df.columns)
        if can_broadcast(keys)
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a run summary, embedded in the query plan as a local relation."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
