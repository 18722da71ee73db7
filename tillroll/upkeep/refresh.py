"""Incrementally refresh each site's daily counts and averages from newly loaded documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillroll.functions.amounts import safe_mean
from tillroll.operators.lines import headers
from tillroll.plans.summaries import SITE_DAY_KEYS
from tillroll.runtime import cached, new_scratch_path
from tillroll.sources.change_table import ChangeTable
from tillroll.sources.tables import read_transactions

_ADDITIVE_COLUMNS = ("TxnCount", "amount_sum", "amount_count", "wait_sum", "wait_count")
_DAILY_SCHEMA = (
    "site_id string, Date string, TxnCount bigint, AvgAmount double, AvgWaitTime double, "
    "amount_sum double, amount_count bigint, wait_sum double, wait_count bigint, "
    "first_loaded timestamp_ntz, last_loaded timestamp_ntz"
)


def open_daily_table(spark: SparkSession, path: str) -> ChangeTable:
    """Open the daily aggregates table. Rows include sums and counts so averages can be updated incrementally."""
    return ChangeTable(spark, path, _DAILY_SCHEMA, add_up_days)


def compute_contributions(documents: DataFrame) -> DataFrame:
    """Compute each document's contribution to its site's daily aggregates."""
    return headers(documents).selectExpr(
        *SITE_DAY_KEYS,
        "bigint(tranType IS NOT NULL) AS TxnCount",
        "Total AS amount_sum",
        "bigint(Total IS NOT NULL) AS amount_count",
        "WaitTime AS wait_sum",
        "bigint(WaitTime IS NOT NULL) AS wait_count",
        "loaded_at AS first_loaded",
        "loaded_at AS last_loaded",
    )


def add_up_days(parts: DataFrame) -> DataFrame:
    """Aggregate any mix of document contributions and existing daily rows into one row per site and day."""
    daily_totals = parts.groupBy(*SITE_DAY_KEYS).agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )
    return daily_totals.withColumns(
        {
            "AvgAmount": safe_mean(col("amount_sum"), col("amount_count")),
            "AvgWaitTime": safe_mean(col("wait_sum"), col("wait_count")),
        }
    )


def refresh_daily(
    documents: DataFrame, table: ChangeTable, loaded_before: str | None = None
) -> None:
    """Add documents loaded since the last refresh to the daily aggregates, however late they arrived.

    Appends one row per affected site and day. `table.mark` is the high-water mark: the latest `loaded_at` processed.
    If the source is still loading, set `loaded_before` to a time up to which it is known to be complete.
    """
    loaded_at = col("loaded_at")
    if table.mark is not None:
        documents = documents.filter(loaded_at > lit(table.mark).cast("timestamp_ntz"))
    if loaded_before is not None:
        documents = documents.filter(
            loaded_at < lit(loaded_before).cast("timestamp_ntz")
        )
    with cached(add_up_days(compute_contributions(documents))) as changes:
        high_water_mark = changes.agg(F.max("last_loaded").cast("string")).first()[0]
        if high_water_mark is not None:
            table.append(changes, mark=high_water_mark).tidy()


def late_documents_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_load_before: str = "2024-04-01 00:00:00",
) -> DataFrame:
    """Run an initial load and an incremental refresh, then label each daily row 'kept', 'updated' or 'inserted'."""
    documents = read_transactions(spark, data_dir)
    table = open_daily_table(spark, target or new_scratch_path(spark, "daily"))
    refresh_daily(documents, table, loaded_before=first_load_before)
    refresh_daily(documents, table)

    cutoff = lit(first_load_before).cast("timestamp_ntz")
    outcome = (
        when(col("last_loaded") < cutoff, "kept")
        .when(col("first_loaded") < cutoff, "updated")
        .otherwise("inserted")
    )
    return table.read().select(
        *SITE_DAY_KEYS, "TxnCount", "AvgAmount", outcome.alias("outcome")
    )
