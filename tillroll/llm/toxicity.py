"""A toxicity classifier: a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot product of their
vectors to the score. The model can thus learn that an insult and a group mention are toxic only in combination.

The terms of a text are its words and their prefix stems, which generalize to word forms unseen in training.
The most discriminative and most frequent terms get dedicated feature slots; all others are hashed into shared slots.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, greatest, lit

from tillroll.llm.arrays import (
    from_lists,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    lookup_indices,
    concat_ranges,
    row_sums,
    run_starts,
    to_lists,
    to_structs,
)
from tillroll.llm.frames import bounded_sample, save, workspace
from tillroll.llm.texts import (
    MEGABYTE,
    Words,
    build_byte_class,
    iter_chunks,
    sliding_uint64,
    apply_text_udf,
)

THRESHOLD = 0.7

_TERM_BYTES = build_byte_class(rb"[a-z0-9\x80-\xFF]")
_STEM_BYTES = (4, 6)
# Term rates are per this many words. It is also added to the text length so one word cannot dominate a short text.
_PADDING_WORDS = 200
# Chi-square critical value for p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
_MIN_SCALE = 0.1
_FEATURES_SCHEMA = "slots array<int>, rates array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_documents` caps the size of the labelled sample.

    At most `max_terms` terms get a dedicated slot; the rest are hashed into `shared_slots` additional slots.
    """

    max_documents: int = 20_000
    max_terms: int = 2048
    factors: int = 8
    steps: int = 800
    batch_size: int = 128
    learning_rate: float = 0.05
    weight_decay: float = 1e-5
    factor_decay: float = 1e-3
    seed: int = 0
    shared_slots: int = 16_384


class _Features(NamedTuple):
    """A sparse feature matrix in CSR layout, with one row per text: slot indices, values and row offsets."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def rows(self, row_indices: np.ndarray) -> "_Features":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return _Features(
            self.slots[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A bounded-size model with a scale, weight and latent vector per slot. Slots for `terms` precede shared slots."""

    terms: np.ndarray
    scales: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text scores as having no known terms."""

        def predict(texts: pa.Array) -> pa.Array:
            slots, rates, offsets = _compute_term_rates(
                texts, self.terms, len(self.scales) - len(self.terms)
            )
            return pa.array(
                self.predict(_Features(slots, rates * self.scales[slots], offsets))[0],
                pa.float64(),
            )

        return apply_text_udf(text, "double", lambda: predict)

    def predict(self, features: _Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability and weighted sum of latent vectors.

        Pairwise interactions are computed as (square of the sum - sum of the squares) / 2.
        """
        slots, values, offsets = features
        vector_sums = row_sums(
            self.vectors.take(slots, axis=0) * values[:, None], offsets
        )
        unary_terms = values * (
            self.weights[slots]
            - values * np.square(self.vectors).sum(axis=1)[slots] / 2
        )
        logits = (
            self.bias
            + row_sums(unary_terms, offsets)
            + np.square(vector_sums).sum(axis=1) / 2
        )
        return np.exp(-np.logaddexp(0, -logits)), vector_sums


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the model on the full text of a sample of the documents listed in `labels` (doc_id, toxic).

    Label rows containing a null are ignored, and conflicting labels resolve to toxic. Documents are deduplicated
    by doc_id, keeping the lexicographically greatest text. With no labels, every text scores 0.5.
    """
    if config.shared_slots < 1:
        raise ValueError("A model has at least one shared slot.")
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs, "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(
        valid_labels, "doc_id", config.max_documents, valid_labels.count()
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    with workspace(docs.sparkSession) as temp_dir:
        sample = save(sample, temp_dir)
        terms, scales = _select_terms(sample, config.max_terms)
        scales = np.pad(scales, (0, config.shared_slots), constant_values=_MIN_SCALE)

        def featurize(chunk: pa.Array) -> pa.Array:
            slots, rates, offsets = _compute_term_rates(
                chunk, terms, config.shared_slots
            )
            return to_structs(
                slots=to_lists(slots, offsets), rates=to_lists(rates, offsets)
            )

        features = apply_text_udf("text", _FEATURES_SCHEMA, lambda: featurize).alias(
            "features"
        )
        table = (
            sample.select("doc_id", "toxic", features)
            .select("doc_id", "toxic", "features.*")
            .toArrow()
        )
    table = table.sort_by("doc_id")
    (slots, offsets), (rates, _) = from_lists(table["slots"]), from_lists(
        table["rates"]
    )
    features = _Features(slots, rates * scales[slots], offsets)
    return _train(terms, scales, features, table["toxic"].to_numpy(), config)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below the threshold, preserving all columns. A row's score depends only on its text."""
    return docs.filter(model.score("text") < threshold)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and 32-bit hash of each term occurrence, and the word count of each row."""
    words = Words.of(pc.ascii_lower(texts), _TERM_BYTES)
    word_rows = offsets_to_row_indices(words.per_text)
    lengths = np.diff(words.offsets)
    prefixes = sliding_uint64(words.data)[words.offsets[:-1]]
    row_indices = [word_rows]
    hashes = [words.hashes()]
    for stem_length in _STEM_BYTES:
        long_word_indices = np.flatnonzero(lengths > stem_length)
        row_indices.append(word_rows[long_word_indices])
        hashes.append(
            mix64(prefixes[long_word_indices] & np.uint64(256**stem_length - 1))
        )
    return (
        np.concatenate(row_indices),
        (np.concatenate(hashes) >> 32).view(np.int64),
        np.diff(words.per_text),
    )


def _compute_term_rates(
    texts: pa.Array, terms: np.ndarray, shared_slots: int
) -> _Features:
    row_indices, hashes, n_words = _hash_terms(texts)
    slots = lookup_indices(hashes, terms)
    slots = np.where(slots >= 0, slots, len(terms) + hashes % shared_slots)
    keys, counts = np.unique(row_indices << 32 | slots, return_counts=True)
    rates = np.log1p(
        counts * _PADDING_WORDS / (n_words[keys >> 32] + _PADDING_WORDS),
        dtype=np.float32,
    )
    return _Features(
        keys.astype(np.int32),
        rates,
        np.searchsorted(keys >> 32, np.arange(len(texts) + 1)),
    )


def _select_terms(sample: DataFrame, max_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Select terms associated with toxicity, plus the most frequent terms, which may matter only in interactions.

    A term's scale is the log ratio of its relative frequencies in toxic and non-toxic texts, floored at `_MIN_SCALE`.
    This lets a rare but discriminative term be learned as quickly as a frequent one.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], 4 * MEGABYTE):
                row_indices, hashes, _ = _hash_terms(batch["text"][chunk])
                keys = np.sort(hashes << 31 | row_indices)
                keys = keys[run_starts(keys)]
                terms, doc_counts = np.unique(keys >> 31, return_counts=True)
                toxic_counts = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[
                    keys & 0x7FFFFFFF
                ]
                toxic_counts = row_sums(toxic_counts, lengths_to_offsets(doc_counts))
                yield pa.record_batch(
                    {"term": terms, "holders": doc_counts, "toxic": toxic_counts}
                )

    if not 0 < max_terms < 1 << 15:
        raise ValueError("A model has 1 to 32,767 terms.")
    term_stats = sample.mapInArrow(
        count_doc_frequencies, "term long, holders long, toxic long"
    ).groupBy("term")
    term_stats = term_stats.agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    ).filter("holders > 1")
    with workspace(sample.sparkSession) as temp_dir:
        term_stats = save(term_stats, temp_dir)
        base_rate = (
            term_stats.agg((F.sum("toxic") + 1) / (F.sum("holders") + 2)).first()[0]
            or 0.5
        )
        excess = greatest(col("toxic") - base_rate * col("holders") - 0.5, lit(0))
        chi_square = excess * excess / (col("holders") * base_rate * (1 - base_rate))
        toxic_terms = (
            term_stats.filter(chi_square >= _CHI_SQUARE_THRESHOLD)
            .orderBy(chi_square.desc(), "term")
            .limit(max_terms * 3 // 4)
        )
        frequent_terms = term_stats.orderBy(desc("holders"), "term").limit(
            max_terms - max_terms * 3 // 4
        )
        selected = pa.concat_tables([toxic_terms.toArrow(), frequent_terms.toArrow()])
    terms, indices = np.unique(selected["term"].to_numpy(), return_index=True)
    doc_counts = selected["holders"].to_numpy()[indices]
    toxic_counts = selected["toxic"].to_numpy()[indices]
    log_ratios = np.log(
        (toxic_counts / base_rate + 1)
        / ((doc_counts - toxic_counts) / (1 - base_rate) + 1)
    )
    return terms, np.maximum(log_ratios, _MIN_SCALE).astype(np.float32)


def _train(
    terms: np.ndarray,
    scales: np.ndarray,
    features: _Features,
    is_toxic: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimize the logistic loss with Adam on class-balanced mini-batches."""
    rng = np.random.default_rng(config.seed)
    vectors = rng.normal(0, 0.05, (len(scales), config.factors))
    # Slots unseen in the training data must not affect scores.
    vectors[np.bincount(features.slots, minlength=len(scales)) == 0] = 0
    model = ToxicityModel(terms, scales, np.zeros(1), np.zeros(len(scales)), vectors)
    rows_by_class = [
        rows
        for rows in (np.flatnonzero(is_toxic), np.flatnonzero(~is_toxic))
        if len(rows)
    ]
    parameters = model.bias, model.weights, model.vectors
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, config.steps + 1 if rows_by_class else 0):
        batch_indices = np.concatenate(
            [rng.choice(rows, config.batch_size // 2) for rows in rows_by_class]
        )
        batch = features.rows(batch_indices)
        probabilities, vector_sums = model.predict(batch)
        errors = (probabilities - is_toxic[batch_indices]) / len(batch_indices)
        row_indices = offsets_to_row_indices(batch.offsets)
        entry_grads = errors[row_indices] * batch.values
        self_interaction = np.bincount(
            batch.slots, entry_grads * batch.values, len(scales)
        )
        interaction_grads = np.zeros_like(model.vectors)
        for factor, factor_sums in enumerate(vector_sums.T):
            interaction_grads[:, factor] = np.bincount(
                batch.slots, entry_grads * factor_sums[row_indices], len(scales)
            )
        gradients = (
            errors.sum(),
            np.bincount(batch.slots, entry_grads, len(scales))
            + config.weight_decay * model.weights,
            interaction_grads
            + (config.factor_decay - self_interaction)[:, None] * model.vectors,
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for parameter, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return model
