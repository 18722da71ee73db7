"""Persistent, LSM-style suffix array index for finding duplicate text in each new batch of documents.

Each level is the sparse suffix array of 1, 2, 4, ... batches, sharded by a hash of each suffix's prefix (its head).
A new batch is sorted into its own array and merge-scanned against all levels. Levels of equal size are then
compacted, as in a binary counter, so each entry is rewritten only a logarithmic number of times.

Input rows are excerpts (doc_id, start, bytes): either full texts or the parts that may contain a match.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.llm.arrays import (
    merge_spans,
    mix64,
    lookup_indices,
    row_sums,
    run_offsets,
    run_starts,
    to_binaries,
    to_lists,
    to_structs,
)
from tillroll.llm.frames import find_hot_keys, save
from tillroll.llm.packets import (
    bucket_count,
    hash_to_bucket,
    gather,
    packet_schema,
    scatter,
    build_packets,
)
from tillroll.llm.suffix_arrays import Spans, SuffixArrays
from tillroll.sources.files import Folder

SHARD_ENTRIES = 200_000
SPANS_TYPE = "array<struct<start int, end int>>"

_METADATA_FILE = "_index.json"
_PAGE_ENTRIES = 4096
_SPAN_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), ("end", "i4")])
# A packet's level is either the number of batches in its array or one of these sentinel values.
_NEW, _MATCHES = 0, -1
_LEVEL_PACKET_SCHEMA = f"{packet_schema('records')}, level long"


def to_full_text_excerpts(docs: DataFrame) -> DataFrame:
    """Return one full-text excerpt per document, dropping rows with a null doc_id or text."""
    excerpts = docs.selectExpr(
        "cast(doc_id AS long) AS doc_id", "0 AS start", "cast(text AS binary) AS bytes"
    )
    return excerpts.dropna()


def count_repeated_prefixes(excerpts: DataFrame, window: int) -> DataFrame:
    """Count occurrences (`uses`) and additional distinct contexts (`variants`) of prefixes that recur in a chunk."""
    arrays = SuffixArrays(window)

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, anchors in arrays.anchored(batches):
            prefixes, counts = np.unique(hashes[anchors.at], return_counts=True)
            prefixes = prefixes[counts > 2]
            counts = counts[counts > 2]
            is_recurring = lookup_indices(hashes[anchors.at], prefixes) >= 0
            pos, near, far = (column[is_recurring] for column in anchors[:3])
            contexts = _hash_context(hashes, pos - far, pos - near + arrays.reach)
            order = np.lexsort((contexts, hashes[pos]))
            variants = (
                row_sums(
                    run_starts(hashes[pos][order], contexts[order]),
                    run_offsets(hashes[pos][order]),
                )
                - 1
            )
            yield pa.record_batch(
                {"head": prefixes, "uses": counts, "variants": variants}
            )

    return excerpts.mapInArrow(count_prefixes, "head long, uses long, variants long")


def _hash_context(
    hashes: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    return mix64(hashes[first]).view(np.int64) ^ hashes[last]


def _merge_to_span_records(spans: Spans) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(merge_spans(*spans), _SPAN_DTYPE))


def _unpack_span_records(records: np.ndarray) -> Spans:
    return records["doc_id"], records["start"], records["end"]


def build_span_packets(spans: Spans, n_buckets: int) -> pa.RecordBatch:
    """Merge the spans and hash-partition them by doc_id into shuffle packets."""
    records = _merge_to_span_records(spans)
    return scatter(hash_to_bucket(records["doc_id"], n_buckets), records=records)


def merge_spans_by_document(packets: DataFrame) -> DataFrame:
    """Return doc_id and `spans`, merging each document's spans into sorted, maximal contiguous ranges."""

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = np.zeros(0, _SPAN_DTYPE)
        for batch in batches:
            merged = _merge_to_span_records(
                _unpack_span_records(
                    np.concatenate([merged, *gather(batch, records=_SPAN_DTYPE)])
                )
            )
        offsets = run_offsets(merged["doc_id"])
        spans = to_lists(
            to_structs(start=merged["start"].copy(), end=merged["end"].copy()), offsets
        )
        yield pa.record_batch(
            {"doc_id": merged["doc_id"][offsets[:-1]], "spans": spans}
        )

    return packets.groupBy("bucket").applyInArrow(
        merge_bucket, f"doc_id long, spans {SPANS_TYPE}"
    )


class SuffixIndex:
    """Single-writer suffix index stored in a directory that all executors can access.

    Each batch is written to a new subdirectory and committed by replacing a small metadata file, so failed batches
    are safe to retry. Subdirectories no longer referenced by `levels` are needed only for their match results.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._note = Folder(spark, path).read_note(_METADATA_FILE)
        if not self._note:
            raise FileNotFoundError(f"There is no suffix index in {path}.")

    @classmethod
    def create(
        cls,
        path: str,
        prefix_counts: DataFrame,
        capacity: int,
        window: int = 50,
        hot_uses: int = 4096,
    ) -> "SuffixIndex":
        """Create an empty index with enough shards for `capacity` bytes of excerpts.

        `prefix_counts` is the output of `count_repeated_prefixes` on representative input. A prefix with at least
        `hot_uses` variants, such as a common short line, is a hot key that would overload its shard. To avoid skew,
        its windows are indexed individually and sharded by a hash of all their bytes.
        """
        spark = prefix_counts.sparkSession
        if Folder(spark, path).read_note(_METADATA_FILE):
            raise FileExistsError(f"There is a suffix index in {path} already.")
        metadata = {
            "window": window,
            "shards": bucket_count(
                spark, capacity // SuffixArrays(window).spacing, SHARD_ENTRIES
            ),
            "crowded": find_hot_keys(prefix_counts, "head", "variants", hot_uses)[
                0
            ].tolist(),
            "last_doc_id": None,
            "levels": [],
        }
        Folder(spark, path).write_note(_METADATA_FILE, metadata)
        return cls(spark, path)

    @property
    def levels(self) -> dict[int, str]:
        """Mapping from each level's batch count to its subdirectory."""
        return dict(self._note["levels"])

    def add(self, excerpts: DataFrame) -> DataFrame:
        """Add a batch to the index and return its `matches`."""
        return self._scan(excerpts, enter=True)

    def matches(self, excerpts: DataFrame) -> DataFrame:
        """Return doc_id and the byte `spans` of windows also found under a smaller doc_id in the index or the batch.

        Documents without matches are omitted. All ids must be greater than those already indexed. The batch should be
        read from files, so that a retried task sees its rows in the same order.
        """
        return self._scan(excerpts, enter=False)

    def _scan(self, excerpts: DataFrame, enter: bool) -> DataFrame:
        min_id, max_id = excerpts.agg(F.min("doc_id"), F.max("doc_id")).first()
        if min_id is None:
            return excerpts.select("doc_id", lit(None).cast(SPANS_TYPE).alias("spans"))
        if self.levels and min_id <= self._note["last_doc_id"]:
            raise ValueError(
                f"Document {min_id} does not come after those in the index."
            )

        levels, target_level = self.levels, 1
        while target_level in levels:
            target_level *= 2
        level_dfs = [
            self._spark.read.schema(_LEVEL_PACKET_SCHEMA)
            .parquet(f"{self._path}/{subdir}")
            .filter(col("level") == level)
            for level, subdir in levels.items()
        ]
        arrays = SuffixArrays(self._note["window"])
        n_shards = self._note["shards"]
        packets = reduce(
            DataFrame.union,
            level_dfs,
            _build_sorted_runs(excerpts, arrays, n_shards, self._note["crowded"]),
        )
        subdir = f"batch-{uuid.uuid4().hex}"
        scanned_df = save(
            _merge_and_scan(
                packets, arrays, n_shards, min_id, target_level if enter else None
            ),
            f"{self._path}/{subdir}",
        )
        if enter:
            higher_levels = [
                level for level in levels.items() if level[0] > target_level
            ]
            metadata = self._note | {
                "last_doc_id": max_id,
                "levels": [*higher_levels, (target_level, subdir)],
            }
            Folder(self._spark, self._path).write_note(_METADATA_FILE, metadata)
            self._note = metadata
        return merge_spans_by_document(
            _route_to_document_buckets(
                scanned_df.filter(col("level") == _MATCHES), n_shards
            )
        )


def _with_level(packets: pa.RecordBatch, level: int) -> pa.RecordBatch:
    return packets.append_column("level", pa.array(np.full(len(packets), level)))


def _build_match_packet(spans: Spans, n_shards: int) -> pa.RecordBatch:
    """Pack matches into a single packet that can go to any shard. Partitioning by doc_id is deferred to the end."""
    records = _merge_to_span_records(spans)
    return _with_level(
        scatter(
            hash_to_bucket(records["doc_id"][:1], n_shards).repeat(len(records)),
            records=records,
        ),
        _MATCHES,
    )


def _route_to_document_buckets(matches: DataFrame, n_buckets: int) -> DataFrame:
    def partition_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_span_packets(
                _unpack_span_records(*gather(batch, records=_SPAN_DTYPE)), n_buckets
            )
            for batch in batches
        )

    return build_packets(matches, partition_spans, packet_schema("records"))


def _build_sorted_runs(
    excerpts: DataFrame, arrays: SuffixArrays, n_shards: int, hot_keys: list[int]
) -> DataFrame:
    """Build and shard each chunk's suffix array. Repeats within a chunk are emitted directly as matches."""
    broadcast_hot_keys = excerpts.sparkSession.sparkContext.broadcast(
        np.array(hot_keys, np.int64)
    )

    def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, hashes, anchors in arrays.anchored(batches):
            anchors, is_hot = anchors.split(
                lookup_indices(hashes[anchors.at], broadcast_hot_keys.value) >= 0
            )
            starts = anchors.at - anchors.far
            keys = np.where(
                is_hot,
                _hash_context(hashes, starts, starts + arrays.reach),
                hashes[anchors.at],
            )
            entries = arrays.entries(data, anchors)
            order = arrays.order(entries)
            is_repeat = arrays.repeats(entries.take(order))
            yield _build_match_packet(
                arrays.spans(entries.take(order[is_repeat])), n_shards
            )
            array = entries.take(order[~is_repeat])
            keys = keys[order[~is_repeat]]
            keep_idx = arrays.fold_periods(array)
            yield _with_level(
                scatter(
                    hash_to_bucket(keys[keep_idx], n_shards),
                    records=array.take(keep_idx),
                ),
                _NEW,
            )

    return build_packets(excerpts, build_runs, _LEVEL_PACKET_SCHEMA)


def _merge_and_scan(
    packets: DataFrame,
    arrays: SuffixArrays,
    n_shards: int,
    min_id: int,
    target_level: int | None,
) -> DataFrame:
    """Find the new batch's matches per shard. If `target_level` is set, compact the batch and lower levels into it."""

    def pack_matches(spans: list[Spans]) -> pa.RecordBatch:
        doc_ids, starts, ends = map(np.concatenate, zip(*spans))
        is_new = doc_ids >= min_id
        return _build_match_packet(
            (doc_ids[is_new], starts[is_new], ends[is_new]), n_shards
        )

    def scan_shard(
        shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        levels = defaultdict(lambda: np.zeros(0, arrays.entry))
        for batch in batches:
            yield batch.filter(pc.field("level") == _MATCHES)
            for level in set(batch["level"].unique().to_pylist()) - {_MATCHES}:
                runs = gather(
                    batch.filter(pc.field("level") == level), records=arrays.entry
                )
                levels[level] = arrays.merge(levels[level], *runs)
            # Emit and drop repeats after each record batch, so a passage found in every chunk uses no extra memory.
            is_repeat = arrays.repeats(levels[_NEW])
            yield pack_matches([arrays.spans(levels[_NEW].compress(is_repeat))])
            levels[_NEW] = levels[_NEW].compress(~is_repeat)

        new_entries = levels.pop(_NEW)
        if len(new_entries):
            merged = arrays.merge(
                new_entries,
                *(arrays.meeting(level, new_entries) for level in levels.values()),
            )
            is_repeat = arrays.repeats(merged)
            yield pack_matches(
                [
                    arrays.spans(merged.compress(is_repeat)),
                    *arrays.partial_matches(merged.compress(~is_repeat)),
                ]
            )
            new_entries = merged.compress(
                arrays.firsts(merged) & (arrays.doc_ids(merged) >= min_id)
            )
        if target_level:
            compacted = arrays.merge(
                new_entries,
                *(array for level, array in levels.items() if level < target_level),
            )
            pages = to_binaries(
                compacted,
                np.append(np.arange(0, len(compacted), _PAGE_ENTRIES), len(compacted)),
            )
            yield _with_level(
                pa.record_batch(
                    {"bucket": pa.repeat(shard[0], len(pages)), "records": pages}
                ),
                target_level,
            )

    return packets.groupBy("bucket").applyInArrow(scan_shard, _LEVEL_PACKET_SCHEMA)
