"""Secret detection and redaction.

Three regex patterns detect known secret formats. Other secrets are detected as high-entropy strings: a BPE vocabulary
has no long tokens for them, so their character-to-token ratio is low. Digests and identifiers have similarly low
ratios but are not secrets, so an allowlist excludes them first.
"""

import base64
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from tillroll.llm.arrays import offsets_to_row_indices
from tillroll.llm.texts import (
    Words,
    build_byte_class,
    apply_text_udf,
    get_tokenizer_path,
)

# Known secret formats as (regex, minimum length). The length applies to the last group, or the whole match if none.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}
HIGH_ENTROPY_KIND = "random"

# Common false positives: strings that look random but are not secrets.
_ALLOWLIST_PATTERNS = (
    r"(?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",  # MD5, SHA
    r"(?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+",  # package and subresource integrity hashes
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUID
    r"[0-7][0-9A-HJKMNP-TV-Z]{25}",  # ULID
    r"[0-9TZ+/_-]+",  # numbers and timestamps
    r"[/_-]*+(?:(?:[A-Z]?[a-z]{1,15}+|[A-Z]{1,15}+)?+[0-9]{0,8}+(?:[/_-]++|$)){2,}+",  # snake_case, slugs and paths
    r"[a-z]*+(?:[A-Z][a-z]{2,}+[0-9]{0,3}+)++",  # camelCase
)
_CANDIDATE_CLASS = "[A-Za-z0-9+/_-]"
_CANDIDATE_BYTES = build_byte_class(_CANDIDATE_CLASS.encode())
# BPE is slow on very long strings, so they are tokenized in segments of this many characters.
_SEGMENT_LENGTH = 512
# Pre-tokenization regex used by GPT-2-style tokenizers.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

Span = tuple[str, int, int]


def find_secrets(
    docs: DataFrame, vocabulary_path: str | None = None, **thresholds
) -> DataFrame:
    """Return doc_id and `secrets` for each row: (kind, start, end) spans in code points, sorted by start, then kind.

    Matches of the same kind never overlap. A `random` span is added only if no pattern match contains it.
    Null text is treated as empty. Each row is scanned independently, regardless of doc_id; other columns are ignored.
    `thresholds` are passed to `SecretScanner`.
    """
    schema = "array<struct<kind string, start int, end int>>"
    return docs.select(
        "doc_id",
        _build_scan_column(docs, vocabulary_path, thresholds, "spans", schema).alias(
            "secrets"
        ),
    )


def redact_secrets(
    docs: DataFrame, vocabulary_path: str | None = None, **thresholds
) -> DataFrame:
    """Replace each contiguous run of `find_secrets` spans in `text` with `<SECRET>`, keeping all rows and columns.

    Null text and text without secrets are left unchanged.
    """
    return docs.withColumn(
        "text",
        coalesce(
            _build_scan_column(docs, vocabulary_path, thresholds, "redacted", "string"),
            "text",
        ),
    )


def _build_scan_column(
    docs: DataFrame,
    vocabulary_path: str | None,
    thresholds: dict,
    method: str,
    schema: str,
) -> Column:
    lines = (
        Path(vocabulary_path or get_tokenizer_path("byte_bpe_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    return apply_text_udf(
        "text",
        schema,
        lambda: getattr(SecretScanner(broadcast_ranks.value, **thresholds), method),
    )


class SecretScanner:
    """Detects known secret formats and strings of at least `min_length` with under `max_ratio` characters per token.

    Alphabetic strings use `max_word_ratio` instead, as they may be words in a language the vocabulary does not cover.
    """

    def __init__(
        self,
        ranks: dict[bytes, int],
        min_length: int = 16,
        max_ratio: float = 2.0,
        max_word_ratio: float = 1.7,
    ):
        self._min_length = min_length
        self._max_ratio = max_ratio
        self._max_word_ratio = max_word_ratio
        self._encoding = tiktoken.Encoding(
            "scan", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._forms = {
            kind: (re.compile(regex, re.ASCII), min_len)
            for kind, (regex, min_len) in SECRET_PATTERNS.items()
        }
        self._candidate = re.compile(f"({_CANDIDATE_CLASS}{{{min_length},}})={{0,2}}")
        self._harmless = re.compile("|".join(_ALLOWLIST_PATTERNS))

    def spans(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._find(text) if text else [] for text in self._suspects(texts)],
            _SPANS_ARROW_TYPE,
        )

    def redacted(self, texts: pa.Array) -> pa.Array:
        """Return the redacted texts, with null where the prefilter rules out any secrets."""
        return pa.array(
            [text and "".join(self._redact(text)) for text in self._suspects(texts)],
            pa.string(),
        )

    def is_random(self, candidate: str) -> bool:
        if len(set(candidate)) < 8 or self._harmless.fullmatch(candidate):
            return False
        segments = (
            candidate[start : start + _SEGMENT_LENGTH]
            for start in range(0, len(candidate), _SEGMENT_LENGTH)
        )
        n_tokens = sum(
            len(self._encoding.encode_ordinary(segment)) for segment in segments
        )
        return len(candidate) < n_tokens * (
            self._max_word_ratio if candidate.isalpha() else self._max_ratio
        )

    def _suspects(self, texts: pa.Array) -> list[str | None]:
        """Prefilter the whole chunk, replacing texts that have no potential secrets with None."""
        runs = Words.of(texts, _CANDIDATE_BYTES)
        long_idx = np.flatnonzero(np.diff(runs.offsets) >= self._min_length)
        high_entropy = np.array(
            [
                self.is_random(run.decode())
                for run in runs.array().take(long_idx).to_pylist()
            ],
            bool,
        )
        combined_regex = "|".join(
            f"(?:{regex})" for regex, _ in SECRET_PATTERNS.values()
        )
        needs_scan = pc.match_substring_regex(texts, combined_regex).to_numpy(
            zero_copy_only=False
        )
        needs_scan[offsets_to_row_indices(runs.per_text)[long_idx[high_entropy]]] = True
        return [
            texts[row].as_py() if flagged else None
            for row, flagged in enumerate(needs_scan)
        ]

    def _find(self, text: str) -> list[Span]:
        spans = [
            (kind, *match.span())
            for kind, (regex, min_len) in self._forms.items()
            for match in regex.finditer(text)
            if len(match[regex.groups]) >= min_len
        ]
        spans.sort(key=lambda span: span[1])
        starts = [span[1] for span in spans]
        max_ends = [0, *accumulate((span[2] for span in spans), max)]
        for match in self._candidate.finditer(text):
            if max_ends[bisect_right(starts, match.start())] < match.end(
                1
            ) and self.is_random(match[1]):
                spans.append((HIGH_ENTROPY_KIND, *match.span()))
        return sorted(spans, key=lambda span: span[1])

    def _redact(self, text: str) -> Iterator[str]:
        cursor = 0
        for _, start, end in self._find(text):
            if start > cursor or not cursor:
                yield f"{text[cursor:start]}<SECRET>"
            cursor = max(cursor, end)
        yield text[cursor:]
