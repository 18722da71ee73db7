"""DataFrame utilities shared by several operators."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillroll.runtime import materialize, new_scratch_path, session_defaults
from tillroll.sources.files import Folder

MAX_HOT_KEYS = 1 << 17
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Shuffle files are never reread once a result is written, so clean them up without waiting for garbage collection.
_LOW_DISK_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB for the rest of the session, unless a limit is already configured.

    A task holds several off-heap copies of a batch, in the JVM and in Python, and Spark's default is 64 MB.
    The limit is only read at execution time, so it cannot be scoped to a single operator call.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "8m")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a job's Parquet input table and apply `limit_arrow_batch_size` to the session."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new directory as Parquet and read it back."""
    with session_defaults(rows.sparkSession, _LOW_DISK_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame) -> DataFrame:
    """Truncate lineage by materializing to the shared scratch directory. The copy lasts until the application ends."""
    with session_defaults(rows.sparkSession, _LOW_DISK_SETTINGS):
        return materialize(rows)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a new path in the shared scratch directory for large intermediate tables, and delete it on exit."""
    path = new_scratch_path(spark, "work")
    try:
        yield path
    finally:
        Folder(spark, path).remove()


def deduplicate_by_id(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep one row per key, with the greatest `order_col` value. Rows with a null key are all kept.

    Only the keys are shuffled, unless duplicates are found.
    """
    keyed_rows = rows.filter(col(key).isNotNull())
    if keyed_rows.groupBy(key).count().filter("count > 1").count() == 0:
        return rows
    deduplicated = keyed_rows.groupBy(key).agg(
        max_by(struct("*"), struct(order_col)).alias("row")
    )
    return deduplicated.select("row.*").unionByName(rows.filter(col(key).isNull()))


def bounded_sample(
    rows: DataFrame, key: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample at most `max_rows` of the `total_rows` rows by key hash, so the sample is deterministic across retries."""
    uniform_hash = shiftrightunsigned(xxhash64(key), 11) / 2.0**53
    return (
        rows.filter(uniform_hash * total_rows < 1.2 * max_rows + 100)
        .orderBy(uniform_hash, key)
        .limit(max_rows)
    )


def find_hot_keys(
    counts: DataFrame, key: str, count_col: str, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to MAX_HOT_KEYS keys whose total count is at least `min_count`, along with their totals.

    The list only affects partitioning. Results are still exact for keys that are not on it.
    """
    totals = (
        counts.groupBy(key)
        .agg(F.sum(count_col).alias("total"))
        .filter(col("total") >= min_count)
    )
    top_keys = totals.orderBy(desc("total"), key).limit(MAX_HOT_KEYS).toArrow()
    return top_keys[key].to_numpy(), top_keys["total"].to_numpy()
