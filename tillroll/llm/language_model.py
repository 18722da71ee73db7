"""Document likelihood under a subword unigram model, summed over all segmentations, plus a word-level baseline.

The pieces and their prior weights come from an existing SentencePiece vocabulary, which is never modified. Training
only re-estimates the weights, by expectation maximization over the corpus's distinct words. Each text is tokenized
into ASCII-lowercased words followed by one end-of-document token.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from tillroll.llm.arrays import (
    lengths_to_offsets,
    lookup_indices,
    row_sums,
    to_lists,
    to_structs,
)
from tillroll.llm.frames import store
from tillroll.llm.lattice import Lattice, PieceTrie
from tillroll.llm.piece_coding import PieceModel, read_model
from tillroll.llm.texts import MEGABYTE, WordCache, Words, iter_chunks, apply_text_udf

_SMOOTHING = 0.5
_END_PRIOR = 1e-3
_LATTICE_BYTES = MEGABYTE // 8


def vocabulary_weights(model: PieceModel) -> dict[bytes, float]:
    """Return the probability of each piece, derived from the vocabulary's scores.

    A unigram model's scores are log probabilities. A BPE model's are ranks, converted to probabilities with Zipf's
    law. Every UTF-8 byte is added as a fallback with the weight of the rarest piece, so no text has zero probability.
    """
    ranked = sorted(model.scores, key=model.scores.get, reverse=True)
    weights = Counter()
    for rank, piece in enumerate(ranked):
        weight = 1 / (rank + 100) if model.by_merges else math.exp(model.scores[piece])
        weights[model.surfaces[model.ids[piece]]] = weight
    weights.update(
        dict.fromkeys((bytes([value]) for value in range(0xF5)), min(weights.values()))
    )
    total = weights.total()
    return {piece: weight / total for piece, weight in weights.items()}


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: small in-memory piece weights and a large DataFrame of training word counts (word, uses)."""

    trie: PieceTrie
    log_weights: np.ndarray
    log_end: float
    word_counts: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls, docs: DataFrame, model_path: str | None = None, passes: int = 1
    ) -> "LanguageModel":
        """Fit on the full text of every row. With zero `passes` or empty input, the prior weights are kept."""
        prior = vocabulary_weights(PieceModel(read_model(model_path)))
        trie = PieceTrie(list(prior))
        n_documents = docs.count()
        word_counts = store(_count_words(docs))
        n_words, n_distinct = word_counts.agg(
            coalesce(F.sum("uses"), lit(0)), F.count("*")
        ).first()

        # The prior's pseudo-counts total one observation per piece. The last weight is the end-of-document token's.
        weights = np.append(
            np.array(list(prior.values())) * (1 - _END_PRIOR), _END_PRIOR
        )
        pseudo_counts = weights * len(weights)
        for _ in range(passes):
            counts = pseudo_counts + np.append(
                _expected_counts(word_counts, trie, np.log(weights[:-1])), n_documents
            )
            weights = counts / counts.sum()
        totals = n_documents, n_words + n_documents, n_distinct + (n_documents > 0)
        return cls(
            trie, np.log(weights[:-1]), math.log(weights[-1]), word_counts, *totals
        )

    def score(self, docs: DataFrame, common_words: int = 1 << 18) -> DataFrame:
        """Return doc_id, n_tokens, n_known, base_score and score for each row; both scores are log10 probabilities.

        `score` sums over all segmentations into pieces. `base_score` gives each token (c + 0.5) / (N + 0.5 (V + 1)),
        where c is its count among the N training tokens, V of them distinct; n_known counts the tokens with c > 0.
        Counts for up to `common_words` of the most frequent words are broadcast; the rest are looked up with a join.

        A null text is treated as empty and scored as just the end token. Rows are scored independently, regardless of
        doc_id; other columns are ignored.
        """
        doc_stats = docs.select("doc_id", self._measure(common_words).alias("measures"))
        doc_stats = store(
            doc_stats.select(
                monotonically_increasing_id().alias("row"), "doc_id", "measures.*"
            )
        )
        rare_stats = (
            doc_stats.select("row", explode("rare").alias("word"))
            .join(self.word_counts, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(log10(col("uses") / _SMOOTHING + 1)).alias("rare_lift"),
            )
        )
        # Every token gets the out-of-vocabulary log probability, and known tokens add a count-based lift to it.
        oov_log_prob = math.log10(
            _SMOOTHING / (self.n_tokens + _SMOOTHING * (self.n_distinct + 1))
        )
        lift = (
            col("lift")
            + coalesce("rare_lift", lit(0.0))
            + math.log10(self.n_documents / _SMOOTHING + 1)
        )
        n_tokens = col("n_words") + 1
        return doc_stats.join(rare_stats, "row", "left").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (
                col("n_common") + coalesce("n_rare", lit(0)) + int(self.n_documents > 0)
            ).alias("n_known"),
            (n_tokens * oov_log_prob + lift).alias("base_score"),
            ((col("likelihood") + self.log_end) / math.log(10)).alias("score"),
        )

    def _measure(self, common_words: int) -> Column:
        top_counts = self._commonest(common_words)
        lifts = np.append(np.log10(top_counts["uses"].to_numpy() / _SMOOTHING + 1), 0)
        broadcast = self.word_counts.sparkSession.sparkContext.broadcast
        lookup = broadcast(
            (top_counts["word"].combine_chunks().cast(pa.binary()), lifts)
        )
        trie, log_weights = self.trie, self.log_weights

        def make_scorer():
            top_words, word_lifts = lookup.value

            def score_words(words: pa.BinaryArray) -> pa.Array:
                lattices = (
                    Lattice(trie, words[chunk])
                    for chunk in iter_chunks(words, _LATTICE_BYTES)
                )
                scores = [lattice.log_likelihoods(log_weights) for lattice in lattices]
                return to_structs(
                    likelihood=np.concatenate([[], *scores]),
                    place=lookup_indices(words, top_words),
                )

            cache = WordCache(score_words)

            def score_texts(texts: pa.Array) -> pa.Array:
                words = Words.of(pc.ascii_lower(texts))
                likelihoods, indices = (
                    field.to_numpy() for field in cache(words.array()).flatten()
                )
                n_words = np.diff(words.per_text)
                n_rare = row_sums(indices < 0, words.per_text)
                return to_structs(
                    n_words=n_words,
                    n_common=n_words - n_rare,
                    lift=row_sums(word_lifts[indices], words.per_text),
                    likelihood=row_sums(likelihoods, words.per_text),
                    rare=to_lists(
                        words.array().filter(indices < 0).cast(pa.string()),
                        lengths_to_offsets(n_rare),
                    ),
                )

            return score_texts

        schema = "n_words long, n_common long, lift double, likelihood double, rare array<string>"
        return apply_text_udf("text", schema, make_scorer, 4 * MEGABYTE)

    def _commonest(self, limit: int) -> pa.Table:
        """Return up to `limit` of the most frequent words, using a histogram to find the cutoff without a sort."""
        bins = (
            self.word_counts.groupBy(floor(log2("uses")).alias("power"))
            .count()
            .collect()
        )
        cutoffs = [
            power
            for power, _ in bins
            if sum(count for other, count in bins if other >= power) <= limit
        ]
        return self.word_counts.filter(
            floor(log2("uses")) >= min(cutoffs, default=64)
        ).toArrow()


def _count_words(docs: DataFrame) -> DataFrame:
    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], 8 * MEGABYTE):
                words, counts = (
                    Words.of(pc.ascii_lower(batch["text"][chunk]))
                    .array()
                    .value_counts()
                    .flatten()
                )
                yield pa.record_batch({"word": words.cast(pa.string()), "uses": counts})

    texts = docs.selectExpr("make_valid_utf8(coalesce(text, '')) AS text")
    return (
        texts.mapInArrow(count_chunks, "word string, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )


def _expected_counts(
    word_counts: DataFrame, trie: PieceTrie, log_weights: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece in the corpus (the E-step). Collects one row per piece to the driver."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(trie.size)
        for batch in batches:
            words = batch["word"].cast(pa.binary())
            for chunk in iter_chunks(words, _LATTICE_BYTES):
                counts += Lattice(trie, words[chunk]).expected_counts(
                    log_weights, batch["uses"][chunk].to_numpy()
                )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    totals = (
        word_counts.mapInArrow(run_e_step, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), trie.size)
