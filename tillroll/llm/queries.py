"""Jobs that run each operator with its default settings over a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tillroll.llm.chat import turns_to_events, replay_events, render_conversations
from tillroll.llm.frames import read_table
from tillroll.llm.jaccard_join import jaccard_components
from tillroll.llm.language_model import LanguageModel
from tillroll.llm.neighbours import VectorIndex, filter_valid_vectors
from tillroll.llm.packing import pack_documents
from tillroll.llm.passages import find_repeats
from tillroll.llm.piece_coding import encode_documents
from tillroll.llm.quality import assess_quality
from tillroll.llm.secret_scan import SECRET_PATTERNS, HIGH_ENTROPY_KIND, find_secrets
from tillroll.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity_model


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. False for a null doc_id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all vectors, of each vector whose id is divisible by 100."""
    vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 100 = 0"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier, holding out the labels for a third of the documents."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out(3))
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    score = toxicity_model(spark, data_dir).score("text").alias("score")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(3).alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text with its loss mask."""
    return render_conversations(
        replay_events(turns_to_events(read_table(spark, data_dir, "conversations")))
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the subword model and word baseline, trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(~held_out(5)))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and whether the encoding round-trips."""
    encoded_df = encode_documents(read_table(spark, data_dir, "documents"))
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a hash of the matches, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        sha2(
            format_spans(
                F.filter("secrets", lambda span: span.kind != HIGH_ENTROPY_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality filter."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings shared with earlier documents, and hash the remaining text."""
    return find_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "cast(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the location of each document piece."""
    return pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)


JOBS = {
    job.__name__: job
    for job in (
        near_duplicate_components,
        nearest_embeddings,
        toxicity_scores,
        formatted_conversations,
        document_likelihoods,
        piece_encodings,
        secret_findings,
        quality_verdicts,
        repeated_passages,
        packed_pieces,
    )
}
