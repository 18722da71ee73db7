"""Helpers for reading and writing partitioned tables."""

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import quote_plus

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, unix_date, url_encode
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions.dates import parse_business_date
from tillroll.runtime import session_defaults, create_small_dataframe
from tillroll.schema import to_struct_type

UNDATED_PARTITION = "undated"
DAY_BUCKETS = 1024

# File creation dominates the cost of writing small files, so even small writes should use every core.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}


def day_partition(day: Column) -> Column:
    """Return the partition value for a date or TIMESTAMP_NTZ column. Nulls map to `UNDATED_PARTITION`."""
    return coalesce(day.cast("date").cast("string"), lit(UNDATED_PARTITION))


def day_bucket(day: Column) -> Column:
    """Bucket dates so outliers cannot create unbounded partitions. Only dates years apart share a bucket."""
    return coalesce(
        pmod(unix_date(day.cast("date")), lit(DAY_BUCKETS)), lit(DAY_BUCKETS)
    )


def business_day_partition() -> Column:
    """Return the partition value for `Date`. Invalid dates share one partition, so bad data cannot create more."""
    return day_partition(parse_business_date(col("Date")))


def site_partition() -> Column:
    """Return `site_id` URL-encoded, so it is path-safe on every file system."""
    return url_encode("site_id")


def site_glob(site: str | None) -> str:
    """Return a glob for a site's `site_partition` value as Spark escapes it in paths. None matches all sites."""
    if site is None:
        return "*"
    return (
        quote_plus(site, safe="*")
        .replace("~", "%7E")
        .replace("%", "%25")
        .replace("*", "%2A")
    )


def glob_any_of(names: Iterable[str]) -> str:
    """Return a glob pattern that matches any of the given names, which are not escaped."""
    return "{" + ",".join(names) + "}"


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Mapping[str, Column],
    mode: str = "errorifexists",
    file_format: str = "parquet",
    shuffle: bool = True,
    order: Sequence[str] = (),
) -> None:
    """Write a partitioned table, rebalancing so that small partitions get few files and large ones get many.

    `mode` accepts Spark's save modes plus 'replace_folders', which performs a dynamic partition overwrite.
    Disable `shuffle` if each task already holds rows for only a few partitions. Each file is sorted by `order`.
    """
    output_df = df.withColumns(dict(partition_cols))
    if shuffle:
        output_df = output_df.hint("rebalance", *partition_cols)
    if order:
        output_df = output_df.sortWithinPartitions(*partition_cols, *order)
    with session_defaults(df.sparkSession, _PARALLEL_WRITE_CONF):
        (
            output_df.write.partitionBy(*partition_cols)
            .mode("overwrite" if mode == "replace_folders" else mode)
            .option(
                "partitionOverwriteMode",
                "dynamic" if mode == "replace_folders" else "static",
            )
            .save(path, file_format)
        )


def read_partitions(
    spark: SparkSession,
    path: str,
    patterns: Sequence[str],
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the partitions that match glob patterns such as 'table=*/site=*'.

    A partition column is returned, and available for partition pruning, only if it is in the schema.
    """
    schema = to_struct_type(schema)
    if not patterns:
        return create_small_dataframe(spark, [], schema)
    partition_cols = [segment.partition("=")[0] for segment in patterns[0].split("/")]
    extra_fields = [
        StructField(name, StringType())
        for name in partition_cols
        if name not in schema.names
    ]
    # Parallel partition discovery launches a job, which only pays off with many directories overall and per task.
    discovery_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    paths = [f"{path}/{pattern}" for pattern in patterns]
    with session_defaults(spark, discovery_conf):
        return spark.read.load(
            paths, file_format, StructType([*schema, *extra_fields]), basePath=path
        ).select(schema.names)


def read_partitions_or_empty(
    spark: SparkSession,
    path: str,
    pattern: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Like `read_partitions`, but return no rows if nothing matches, since Spark never writes empty partitions."""
    try:
        return read_partitions(spark, path, [pattern], schema, file_format)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_small_dataframe(spark, [], schema)
