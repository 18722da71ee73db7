"""Session configuration, shared scratch storage and helpers to avoid recomputing DataFrames."""

import functools
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.functions.json_typing import JSON_SETTINGS
from tillroll.schema import to_struct_type
from tillroll.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 4

# Let AQE coalesce cached plans; otherwise even a tiny aggregate keeps every shuffle partition, each costing a task.
_COALESCE_PARTITIONS_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def build_session(master: str | None = None) -> SparkSession:
    """Build the SparkSession for the CLI. Cluster sizing and directories come from the standard Spark configuration."""
    builder = (
        SparkSession.builder.appName("tillroll")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config(map=JSON_SETTINGS)
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set explicitly on the session.

    Contexts may overlap across threads: each setting is reference-counted and unset when the last one using it exits.
    """
    with _defaults_lock:
        managed_keys = [
            key
            for key in settings
            if _default_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in managed_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillroll-")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage, which survives executor loss."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        root = _get_local_scratch_dir().name
    return f"{root.rstrip('/')}/tillroll-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back.

    Consumers then share one computation, executor loss triggers no recomputation, and the planner
    has accurate size statistics for broadcast decisions. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    Folder(spark, path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path)


def enable_shuffle_reuse(aggregated_df: DataFrame) -> DataFrame:
    """Let multiple branches of a query share an aggregate, so its input is scanned and shuffled only once.

    Spark reuses an exchange only if the child plans are identical, and per-branch predicate pushdown and column
    pruning make them diverge. Wrapping each row in a struct and inlining it blocks those optimizations.
    """
    return aggregated_df.selectExpr("inline(array(struct(*)))")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame in memory or on disk until the context exits, preserving its lineage."""
    with session_defaults(rows.sparkSession, _COALESCE_PARTITIONS_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Run independent Spark jobs concurrently, so one job's straggler tasks do not leave the cluster idle.

    The threads inherit the caller's job group, so they are cancelled with it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it requires no Python workers."""
    schema = to_struct_type(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
