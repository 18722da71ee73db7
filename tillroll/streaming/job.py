"""Base class and helpers for streaming jobs: output location, checkpointing and backfill from a stored table."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillroll.operators.lines import get_source_paths
from tillroll.runtime import new_scratch_path, session_defaults
from tillroll.schema import DOCUMENT_SCHEMA, REVISION_SCHEMA, prune_schema
from tillroll.sources.files import Folder
from tillroll.sources.partitions import write_partitioned


def project_document_schema(*columns: str) -> StructType:
    """Prune the document schema to `site_id`, `loaded_at` and the source fields of the given flattened columns."""
    return prune_schema(
        DOCUMENT_SCHEMA, get_source_paths(["site_id", "loaded_at", *columns])
    )


def project_revision_schema(*columns: str) -> StructType:
    """Prune the revision schema's ticket struct to the source fields of the given flattened columns."""
    metadata_columns = [name for name in REVISION_SCHEMA.names if name != "trans"]
    return prune_schema(
        REVISION_SCHEMA, get_source_paths([*metadata_columns, *columns])
    )


class StreamJob(ABC):
    """Base class for streaming jobs that maintain output tables and checkpoints under `target`.

    A job can be stopped or fail at any point. When restarted with the same target, it resumes from its checkpoints.

    Attributes:
        input_schema: Fields the job reads. The input stream may contain additional fields.
        arrival_time: Name of the input column that holds the ingestion timestamp.
        settings: Spark configuration applied when the queries start, unless already set on the session.
    """

    input_schema: ClassVar[StructType]
    arrival_time: ClassVar[str] = "loaded_at"
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        self.target = target or new_scratch_path(spark, "stream")

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name, fully configured except for checkpoint location and trigger."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def settle(self) -> None:
        """Persist any output held only in the state store after the job stops. Does nothing by default."""

    def checkpoint(self, name: str) -> str:
        return f"{self.target}/checkpoints/{name}"

    def start(self, stream: DataFrame, **trigger_options) -> list[StreamingQuery]:
        """Start or resume the job on a stream. Keyword arguments are passed to `DataStreamWriter.trigger`."""
        with session_defaults(self.spark, self.settings):
            return [
                writer.trigger(**trigger_options).start(
                    checkpointLocation=self.checkpoint(name)
                )
                for name, writer in self.writers(stream).items()
            ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all new data available in the stream, then stop."""
        self._drain(stream)
        self.settle()

    def replay(self, df: DataFrame, num_chunks: int = 3) -> DataFrame:
        """Backfill a new job from a stored table and return its output.

        The table is split by arrival time into chunks of roughly equal size, in one pass without a shuffle. The job
        stops after each chunk and resumes from its checkpoint for the next, so it never reads a partial chunk.
        """
        if Folder(self.spark, self.target).holds("checkpoints"):
            raise FileExistsError(
                f"The job in {self.target} has run before; a backfill could count rows twice."
            )
        staging_path = new_scratch_path(self.spark, "inbox")
        write_partitioned(
            df,
            staging_path,
            {"waiting": time_quantile_bucket(df, self.arrival_time, num_chunks)},
            shuffle=False,
        )

        staging_dir = Folder(self.spark, staging_path)
        stream = self.spark.readStream.schema(df.schema).parquet(
            f"{staging_path}/delivered-*"
        )
        for chunk_id in range(num_chunks):
            if staging_dir.holds(f"waiting={chunk_id}"):
                staging_dir.rename(f"waiting={chunk_id}", f"delivered-{chunk_id}")
                self._drain(stream)
        self.settle()
        staging_dir.remove()
        return self.read()

    def _drain(self, stream: DataFrame) -> None:
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def time_quantile_bucket(df: DataFrame, time_column: str, num_buckets: int) -> Column:
    """Return the zero-based quantile bucket of each row's timestamp. Buckets have roughly equal row counts."""
    quantiles = [i / num_buckets for i in range(1, num_buckets + 1)]
    upper_bounds = (
        df.agg(
            percentile_approx(time_column, quantiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    return sum(
        (
            (col(time_column) > lit(bound).cast("timestamp_ntz")).cast("int")
            for bound in upper_bounds[:-1]
        ),
        lit(0),
    )
