"""Assess the reliability of reported daily totals: load delays and the impact of revisions and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    unix_seconds,
    when,
)

from tillroll.functions.amounts import sum_or_zero, round_to_cents
from tillroll.functions.dates import epoch_seconds, parse_instant
from tillroll.operators.lines import headers
from tillroll.operators.ranking import rank_top_n
from tillroll.plans.summaries import SITE_DAY_KEYS
from tillroll.sources.tables import read_revisions, read_transactions
from tillroll.upkeep.revisions import latest_versions

_DELAY_THRESHOLDS_SECONDS = {"hour": 3_600, "day": 86_400, "week": 7 * 86_400}


def summarize_load_delays(documents: DataFrame) -> DataFrame:
    """Compute the fraction of each site's documents loaded within an hour, a day and a week of the sale.

    Documents without a valid event time are excluded from the fractions and counted in `n_untimed`.
    `n_ahead` counts documents whose event time is after their load time.
    """
    delay = col("delay")
    delay_seconds = epoch_seconds(col("loaded_at")) - unix_seconds(
        parse_instant(col("date_text"))
    )
    return (
        headers(documents)
        .withColumn("delay", delay_seconds)
        .groupBy("site_id")
        .agg(
            count("*").alias("n_docs"),
            count_if(delay.isNull()).alias("n_untimed"),
            count_if(delay < 0).alias("n_ahead"),
            *(
                avg((delay <= limit).cast("int")).alias(f"within_{name}")
                for name, limit in _DELAY_THRESHOLDS_SECONDS.items()
            ),
        )
    )


def find_restatements(documents: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each site and day whose count or takings change after merging revisions and deduplicating tickets.

    Only header fields are read and no table is rewritten, so this is a cheap dry run before the actual merge.
    Revised documents use `revised_at` as their load time.
    """
    columns = [
        "doc_id",
        "loaded_at",
        *SITE_DAY_KEYS,
        "date_text",
        "TxnNum",
        "tranType",
        "Total",
    ]
    stored = headers(documents).select(*columns)
    latest_revisions = latest_versions(headers(revisions)).withColumn(
        "loaded_at", col("revised_at")
    )
    unrevised = stored.join(
        revisions.select("doc_id").distinct(), "doc_id", "left_anti"
    )
    merged = unrevised.union(latest_revisions.filter("NOT is_deleted").select(*columns))

    fallback_key = when(isnull("date_text") | isnull("TxnNum"), col("doc_id"))
    dedup_keys = ["site_id", "date_text", "TxnNum", "lone_id"]
    current = rank_top_n(
        merged.withColumn("lone_id", fallback_key),
        dedup_keys,
        [desc("loaded_at"), desc("doc_id")],
        1,
    )

    def aggregate_daily(df: DataFrame, prefix: str) -> DataFrame:
        measures = [
            count("tranType").alias(f"{prefix}_count"),
            F.sum("Total").alias(f"{prefix}_takings"),
        ]
        return df.groupBy(*SITE_DAY_KEYS).agg(*measures)

    daily_totals = aggregate_daily(stored, "stored").unionByName(
        aggregate_daily(current, "current"), allowMissingColumns=True
    )
    return (
        daily_totals.groupBy(*SITE_DAY_KEYS)
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("stored_count", "current_count")
            ),
            *(
                round_to_cents(sum_or_zero(name)).alias(name)
                for name in ("stored_takings", "current_takings")
            ),
        )
        .filter("stored_count != current_count OR stored_takings != current_takings")
    )


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each site's load delays to show when its daily totals can be considered final."""
    return summarize_load_delays(read_transactions(spark, data_dir))


def restated_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and restated totals for days affected by revisions or duplicate tickets."""
    return find_restatements(
        read_transactions(spark, data_dir), read_revisions(spark, data_dir)
    )
