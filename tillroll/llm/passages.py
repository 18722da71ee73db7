"""Byte-exact substring deduplication: remove passages that already occur in an earlier document.

A `SuffixIndex` finds all matches, ingesting the corpus in batches of ascending doc_id. Most text is unique, and its
index entries would be several times its size, so a first pass over short fingerprints filters out regions whose
anchors occur in no other document.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    percentile_approx,
    struct,
    when,
)

from tillroll.llm.arrays import (
    from_binaries,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    lookup_indices,
    run_offsets,
    to_binaries,
)
from tillroll.llm.frames import find_hot_keys, deduplicate_by_id, save, store, workspace
from tillroll.llm.packets import (
    bucket_count,
    hash_to_bucket,
    gather,
    packet_schema,
    scatter,
    build_packets,
)
from tillroll.llm.suffix_arrays import SuffixArrays
from tillroll.llm.suffix_index import (
    SuffixIndex,
    build_span_packets,
    merge_spans_by_document,
    count_repeated_prefixes,
    to_full_text_excerpts,
)
from tillroll.llm.texts import iter_chunks

_KNOWN_REPEAT = 0


def find_repeats(docs: DataFrame, **options) -> DataFrame:
    """Return each document's doc_id, n_bytes, `spans` (maximal runs of removed bytes) and `kept` (remaining bytes).

    A byte of the UTF-8 text is removed if it lies in a `window`-byte substring that also occurs in an input document
    with a smaller doc_id. The first document containing a passage therefore keeps all of its own occurrences.

    Null text is treated as empty. Rows are deduplicated by doc_id, keeping the greatest text. Rows with a null doc_id
    are excluded from matching and keep all their bytes. Other columns are ignored. See `repeated_spans` for options.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    joined = docs.join(repeated_spans(docs, **options), "doc_id", "left")
    data = coalesce("text", lit("")).cast("binary")
    spans = coalesce("spans", array())
    return joined.select(
        "doc_id",
        length(data).cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(data, spans, whole_characters=False).alias("kept"),
    )


def remove_repeats(docs: DataFrame, **options) -> DataFrame:
    """Remove the spans reported by `find_repeats` from `text`, preserving all other columns.

    Partially covered characters are removed entirely, and fully duplicated documents are dropped. Documents without
    spans, including those with null or empty text, are unchanged. Rows are deduplicated by doc_id.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        repeated_spans(docs, **options), "doc_id", "left"
    )
    data = col("row.text").cast("binary")
    first_span = col("spans")[0]
    remaining_docs = joined.filter(
        col("spans").isNull() | (first_span["end"] - first_span["start"] < length(data))
    )
    affected_data = when(col("spans").isNotNull(), data).otherwise(lit(b""))
    deduplicated = _remove_spans(
        affected_data, coalesce("spans", array()), whole_characters=True
    ).cast("string")
    text = when(col("spans").isNull(), col("row.text")).otherwise(deduplicated)
    return remaining_docs.select(
        col("row").withField("text", text).alias("row")
    ).select("row.*")


def repeated_spans(
    docs: DataFrame, window: int = 50, batches: int = 4, hot_uses: int = 4096
) -> DataFrame:
    """Return doc_id and `spans` for documents with duplicated passages. Each doc_id must be unique.

    Increasing `batches` gives more but smaller shuffles. Neither `batches` nor `hot_uses` affects the result.
    """
    with workspace(docs.sparkSession) as work_dir:
        texts = to_full_text_excerpts(docs)
        prefix_counts = save(
            count_repeated_prefixes(texts, window), f"{work_dir}/tallies"
        )
        candidates = save(
            _candidate_spans(texts, window, prefix_counts, hot_uses),
            f"{work_dir}/suspects",
        )
        excerpts = texts.join(candidates, "doc_id").mapInArrow(
            _extract_excerpts, "doc_id long, start int, bytes binary"
        )
        excerpts = save(excerpts, f"{work_dir}/excerpts")

        quantiles = [(batch + 1) / batches for batch in range(batches)]
        total_bytes, bounds = excerpts.agg(
            F.sum(length("bytes")), percentile_approx("doc_id", quantiles)
        ).first()
        index = SuffixIndex.create(
            f"{work_dir}/index", prefix_counts, total_bytes or 0, window, hot_uses
        )
        bound_filters = [
            lit(False),
            *(col("doc_id") <= bound for bound in (bounds or [])[:-1]),
            lit(True),
        ]
        *earlier_batches, last_batch = (
            excerpts.filter(upper & ~lower) for lower, upper in pairwise(bound_filters)
        )
        return store(
            reduce(
                DataFrame.union,
                [*map(index.add, earlier_batches), index.matches(last_batch)],
            )
        )


def _candidate_spans(
    texts: DataFrame, window: int, prefix_counts: DataFrame, hot_uses: int
) -> DataFrame:
    """Return spans covering every window shared by two documents, possibly with false positives.

    Anchors are bucketed by prefix hash. Hot prefixes are always candidates, so their anchors are bucketed by document
    and position instead to avoid skew.
    """
    spark = texts.sparkSession
    arrays = SuffixArrays(window)
    n_buckets = bucket_count(
        spark, (texts.agg(F.sum(length("bytes"))).first()[0] or 0) // arrays.spacing
    )
    hot_keys = spark.sparkContext.broadcast(
        find_hot_keys(prefix_counts, "head", "uses", hot_uses)[0]
    )
    fields = {
        "prints": np.uint32,
        "ids": np.int64,
        "starts": np.int32,
        "extras": np.uint8,
    }

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, hashes, anchors in arrays.anchored(batches):
            keys = hashes[anchors.at]
            is_hot = lookup_indices(keys, hot_keys.value) >= 0
            yield scatter(
                hash_to_bucket(
                    np.where(
                        is_hot, anchors.doc_ids + (anchors.positions >> 16 << 40), keys
                    ),
                    n_buckets,
                ),
                prints=np.where(is_hot, _KNOWN_REPEAT, mix64(keys)).astype(np.uint32),
                ids=anchors.doc_ids,
                starts=(anchors.positions - anchors.far).astype(np.int32),
                extras=(anchors.far - anchors.near).astype(np.uint8),
            )

    def match_fingerprints(packets: pa.Table) -> pa.Table:
        fingerprints, ids, starts, extras = gather(packets, **fields)
        order = np.argsort(fingerprints)
        groups = run_offsets(fingerprints[order])
        is_shared = np.minimum.reduceat(ids[order], groups[:-1]) < np.maximum.reduceat(
            ids[order], groups[:-1]
        )
        rows = order[
            is_shared[offsets_to_row_indices(groups)]
            | (fingerprints[order] == _KNOWN_REPEAT)
        ]
        return pa.table(
            build_span_packets(
                (ids[rows], starts[rows], starts[rows] + window + extras[rows]),
                n_buckets,
            )
        )

    packets = build_packets(texts, emit_fingerprints, packet_schema(*fields))
    return merge_spans_by_document(
        packets.groupBy("bucket").applyInArrow(
            match_fingerprints, packet_schema("records")
        )
    )


def _locate_spans(
    spans: pa.ListArray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and its start and end offsets in the concatenated bytes of all rows."""
    rows = offsets_to_row_indices(lengths_to_offsets(spans.value_lengths().to_numpy()))
    flat = spans.flatten()
    return (
        rows,
        bounds[rows] + flat.field("start").to_numpy(),
        bounds[rows] + flat.field("end").to_numpy(),
    )


def _span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["bytes"]):
            data, bounds = from_binaries(batch["bytes"][chunk])
            rows, starts, ends = _locate_spans(batch["spans"][chunk], bounds)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(rows),
                    "start": (starts - bounds[rows]).astype(np.int32),
                    "bytes": to_binaries(
                        data[_span_mask(starts, ends, len(data))],
                        lengths_to_offsets(ends - starts),
                    ),
                }
            )


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes outside the spans, optionally expanding the spans to UTF-8 character boundaries first."""

    def remove_from_chunk(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
        data, bounds = from_binaries(texts)
        rows, starts, ends = _locate_spans(spans, bounds)
        if whole_characters and len(rows):
            for _ in range(3):
                starts -= (starts > bounds[rows]) & (data[starts] >> 6 == 2)
                ends += (ends < bounds[rows + 1]) & (
                    data.take(ends, mode="clip") >> 6 == 2
                )
            starts[1:] = np.maximum(starts[1:], ends[:-1])
        removed_bytes = lengths_to_offsets(ends - starts)[
            np.searchsorted(rows, np.arange(len(bounds)))
        ]
        return to_binaries(
            data[~_span_mask(starts, ends, len(data))], bounds - removed_bytes
        )

    @arrow_udf("binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, batch_spans in batches:
            for rows in iter_chunks(texts):
                yield remove_from_chunk(texts[rows], batch_spans[rows])

    return remove_spans_udf(data, spans)
