"""Document quality rules, with repetition measured using a per-document suffix array.

The suffix array is built over words. Adjacent suffixes whose common prefix cannot be extended to the left mark a
maximal repeat. The union of their spans covers all repeated text in the document, at any distance or period.
Words long enough to contain repeats themselves are indexed in a second, byte-level suffix array.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from tillroll.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
    to_structs,
)
from tillroll.llm.texts import Words, build_byte_class, byte_class_mask, apply_text_udf

_SYMBOLS = build_byte_class(rb"[#*$%&|<>]")
_CONTINUATION_BYTES = build_byte_class(rb"[\x80-\xBF]")
_LINE_BYTES = build_byte_class(rb"[^\n]")
_WINDOW_WORDS = 3
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS = (*_BASE_COUNTS, "repeated_chars", "longest_repeat")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for keeping a document. Lengths count characters in words; repeats have at least `min_repeat`."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    min_repeat: int = 40
    max_repeated_fraction: float = 0.4
    max_longest_repeat: int = 2000


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return doc_id, quality metrics and two filter flags for each row.

    n_words and word_chars count words and their code points, n_symbols counts the characters `#*$%&|<>`, n_dup_lines
    counts non-blank lines that duplicate an earlier line, and n_repeat_words counts words in repeated trigrams.
    `base_failed` flags too few words or too many repeated ones. `kept` also applies thresholds to `longest_repeat`
    and `repeated_fraction`, the fraction of word_chars covered by repeats, including their first occurrences.

    Null text is treated as empty: all metrics are 0 and the row is not kept. Thresholds are inclusive. Each row is
    assessed independently, regardless of doc_id; other columns are ignored.
    """
    schema = ", ".join(f"{name} long" for name in _METRICS)
    metrics = apply_text_udf(
        "text", schema, lambda: lambda texts: _measure(texts, rules.min_repeat)
    )
    metrics_df = docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_word_percent * n_words
    )
    fraction = col("repeated_chars") / greatest("word_chars", lit(1))
    repetition_ok = (fraction <= rules.max_repeated_fraction) & (
        col("longest_repeat") <= rules.max_longest_repeat
    )
    return metrics_df.select(
        "doc_id",
        *_BASE_COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & repetition_ok).alias("kept"),
        fraction.alias("repeated_fraction"),
        "longest_repeat",
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    order = np.arange(size)
    slots = np.arange(size)
    rank = np.zeros(size, np.int64)
    keys, depth = symbols, 1
    while len(slots):
        key_order = np.argsort(keys)
        order[slots] = suffixes = order[slots[key_order]]
        is_run_start = run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(slots * is_run_start)
        tied = ~(is_run_start & np.roll(is_run_start, -1))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth = 2 * depth
    return order


def maximal_repeats(
    codes: np.ndarray, offsets: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end positions of maximal repeat occurrences, which together cover all repeated content.

    A repeat never crosses a row boundary in `codes`, and must recur in a row that belongs to the same text.
    """
    rows = offsets_to_row_indices(offsets)
    symbols = np.insert(
        text_ids[rows] << 32 | codes, offsets[1:], -np.arange(1, len(offsets))
    )
    order = suffix_array(symbols)
    candidates = np.flatnonzero(~run_starts(symbols[order]))
    left = order[candidates - 1]
    right = order[candidates]
    is_left_maximal = symbols[left - 1] != symbols[right - 1]
    left = left[is_left_maximal]
    right = right[is_left_maximal]
    starts = np.concatenate([left, right])
    starts -= np.searchsorted(np.flatnonzero(symbols < 0), starts)
    return starts, starts + np.tile(_common_prefix_lengths(symbols, left, right), 2)


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths of suffix pairs in growing strides. Total cost is O(n log n) for left-maximal neighbours."""
    lengths = np.ones(len(left), np.int64)
    active = np.arange(len(left))
    stride = 1
    while len(active):
        offsets = lengths[active] + np.arange(stride)[:, None]
        equal = symbols.take(left[active] + offsets, mode="clip") == symbols.take(
            right[active] + offsets, mode="clip"
        )
        n_matched = (
            np.logical_and.accumulate(equal).sum(axis=0) if stride > 1 else equal[0]
        )
        lengths[active] += n_matched
        active = active[n_matched == stride]
        stride = min(2 * stride, len(symbols) // max(len(active), 1))
    return lengths


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _measure(texts: pa.Array, min_repeat: int) -> pa.StructArray:
    words = Words.of(texts)
    text_ids = offsets_to_row_indices(words.per_text)
    continuations = np.flatnonzero(byte_class_mask(words.data, _CONTINUATION_BYTES))

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuations, byte_offsets)

    word_starts, word_ends = maximal_repeats(
        words.codes(), words.per_text, np.arange(len(texts))
    )
    covers_ngram = word_ends - word_starts >= _WINDOW_WORDS
    in_repeated_ngram = _coverage_mask(
        word_starts[covers_ngram], word_ends[covers_ngram], len(text_ids)
    )

    long_idx = np.flatnonzero(np.diff(words.offsets) > min_repeat)
    byte_idx = concat_ranges(words.offsets[long_idx], np.diff(words.offsets)[long_idx])
    byte_repeats = maximal_repeats(
        words.data[byte_idx],
        lengths_to_offsets(np.diff(words.offsets)[long_idx]),
        text_ids[long_idx],
    )
    starts = np.concatenate([words.offsets[word_starts], byte_idx[byte_repeats[0]]])
    ends = np.concatenate([words.offsets[word_ends], byte_idx[byte_repeats[1] - 1] + 1])
    starts, ends = (
        to_char_offsets(offsets[ends - starts >= min_repeat])
        for offsets in (starts, ends)
    )
    starts, ends = (offsets[ends - starts >= min_repeat] for offsets in (starts, ends))

    bounds = to_char_offsets(words.offsets[words.per_text])
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, np.searchsorted(bounds, starts, "right") - 1, ends - starts)
    starts, ends = np.sort(starts), np.sort(ends)
    added_coverage = ends - np.maximum(starts, np.append(0, ends)[:-1])
    symbol_positions = np.flatnonzero(byte_class_mask(words.data, _SYMBOLS))
    return to_structs(
        n_words=np.diff(words.per_text),
        word_chars=np.diff(bounds),
        n_symbols=np.diff(
            np.searchsorted(symbol_positions, words.offsets[words.per_text])
        ),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=row_sums(in_repeated_ngram, words.per_text),
        repeated_chars=row_sums(added_coverage, np.searchsorted(starts, bounds)),
        longest_repeat=longest,
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.of(texts, _LINE_BYTES)
    non_blank = pc.match_substring_regex(lines.array(), r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    keys = np.sort(
        (offsets_to_row_indices(lines.per_text) << 32 | lines.codes())[non_blank]
    )
    return np.bincount(keys[~run_starts(keys)] >> 32, minlength=len(texts))
