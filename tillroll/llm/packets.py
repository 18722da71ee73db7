"""Helpers for shuffling large numbers of very small records.

The overhead of a Spark row exceeds the size of a hash and an id, so each task packs its records for a bucket into one
row (a packet) with a binary column per field. The bucket count scales with the data, so that a bucket always fits in
a task's memory.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.arrays import from_binaries, mix64, run_offsets, to_binaries

RECORDS_PER_BUCKET = 1_000_000
# Each task buffers this many bytes of packets so it can merge those with the same destination.
_MAX_BUFFER_BYTES = 24 << 20

Batches = Iterator[pa.RecordBatch]


def bucket_count(
    spark: SparkSession, n_records: int, bucket_size: int = RECORDS_PER_BUCKET
) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-n_records // bucket_size),
    )


def hash_to_bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((mix64(keys) >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )


def packet_schema(*fields: str) -> str:
    return ", ".join(["bucket long", *(f"{field} binary" for field in fields)])


def scatter(bucket_ids: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack records into one packet per non-empty bucket, preserving their order within each bucket."""
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    packed = {
        name: to_binaries(values.take(order, axis=0), offsets)
        for name, values in fields.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64), **packed}
    )


def build_packets(
    df: DataFrame, to_packets: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Convert rows to packets, merging those with equal non-binary columns to keep large bucket counts cheap."""

    def buffer_and_merge(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for packets in to_packets(batches):
            buffer.append(packets)
            buffered_bytes += packets.nbytes
            if buffered_bytes >= _MAX_BUFFER_BYTES:
                yield _merge_packets(pa.Table.from_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _merge_packets(pa.Table.from_batches(buffer))

    return df.mapInArrow(buffer_and_merge, schema)


def _merge_packets(packets: pa.Table) -> pa.RecordBatch:
    key_columns = {
        field.name: packets[field.name].to_numpy()
        for field in packets.schema
        if field.type != pa.binary()
    }
    order = np.lexsort(list(key_columns.values()))
    group_offsets = run_offsets(*(column[order] for column in key_columns.values()))

    def merge_column(name: str) -> np.ndarray | pa.Array:
        if name in key_columns:
            return key_columns[name][order[group_offsets[:-1]]]
        data, offsets = from_binaries(packets[name].take(order))
        return to_binaries(data, offsets[group_offsets])

    return pa.record_batch({name: merge_column(name) for name in packets.column_names})


def gather(
    packets: pa.Table | pa.RecordBatch, **dtypes: np.typing.DTypeLike
) -> list[np.ndarray]:
    """Unpack each named field of the packets into one array of the given dtype."""
    return [
        from_binaries(packets[name])[0].view(dtype) for name, dtype in dtypes.items()
    ]
