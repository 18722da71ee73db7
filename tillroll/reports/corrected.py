"""Corrected variants of the stored reports.

The stored reports keep their legacy definitions: refunds and voids count as sales, products are grouped by
line quantity, payments are counted by line and card accounts are unmasked. These variants address those issues.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    shiftright,
    when,
)

from tillroll.functions.amounts import mean, sum_or_zero
from tillroll.functions.tickets import is_refund, is_sale, is_void, mask_account
from tillroll.operators.lines import LineTables, headers, payment_lines
from tillroll.operators.ranking import DEFAULT_TOP_N, rank_top_and_bottom_n
from tillroll.plans import summaries
from tillroll.plans.catalog import CATEGORY_KEYS, DEPARTMENT_KEYS, PRODUCT_KEYS
from tillroll.plans.options import CORRECTED_OPTIONS
from tillroll.plans.summaries import SITE_DAY_KEYS
from tillroll.sources.tables import read_transactions


def rank_products(documents_df: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top and bottom N products per site and day by net quantity sold."""
    quantities_df = summaries.product_quantities(
        LineTables.of(documents_df), PRODUCT_KEYS, CORRECTED_OPTIONS
    )
    ranked_df = rank_top_and_bottom_n(
        quantities_df, SITE_DAY_KEYS, "Count", PRODUCT_KEYS, top_n
    )
    return ranked_df.select(*SITE_DAY_KEYS, "side", "place", *PRODUCT_KEYS, "Count")


def rank_categories(documents_df: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top and bottom N categories per site and day by net quantity sold."""
    classified_df = summaries.classified_lines(
        LineTables.of(documents_df), CATEGORY_KEYS, CORRECTED_OPTIONS
    )
    quantities_df = summaries.aggregate_category_quantities(
        classified_df, CATEGORY_KEYS, CORRECTED_OPTIONS
    )
    ranked_df = rank_top_and_bottom_n(
        quantities_df, SITE_DAY_KEYS, "Count", CATEGORY_KEYS, top_n
    )
    return ranked_df.select(*SITE_DAY_KEYS, "side", "place", *CATEGORY_KEYS, "Count")


def rank_departments(documents_df: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top and bottom N departments per site and day, ranked separately by line count and quantity."""
    classified_df = summaries.classified_lines(
        LineTables.of(documents_df), DEPARTMENT_KEYS, CORRECTED_OPTIONS
    )
    unpivoted_df = summaries.aggregate_department_lines(
        classified_df, DEPARTMENT_KEYS, CORRECTED_OPTIONS
    ).unpivot(
        [*SITE_DAY_KEYS, *DEPARTMENT_KEYS],
        [col("Count").alias("lines"), col("Qty").alias("qty")],
        "measure",
        "Count",
    )
    ranked_df = rank_top_and_bottom_n(
        unpivoted_df, [*SITE_DAY_KEYS, "measure"], "Count", DEPARTMENT_KEYS, top_n
    )
    return ranked_df.select(
        *SITE_DAY_KEYS, "measure", "side", "place", *DEPARTMENT_KEYS, "Count"
    )


def summarize_sales_and_reversals(documents_df: DataFrame) -> DataFrame:
    """Compute sales count, mean amount and mean wait time per site and day, reporting refunds and voids separately."""
    return (
        headers(documents_df)
        .filter("tranType IS NOT NULL")
        .groupBy(*SITE_DAY_KEYS)
        .agg(
            count_if(is_sale()).alias("TxnCount"),
            mean(when(is_sale(), col("Total"))).alias("AvgAmount"),
            mean(when(is_sale(), col("WaitTime"))).alias("AvgWaitTime"),
            count_if(is_refund()).alias("n_refunds"),
            sum_or_zero(when(is_refund(), F.abs("Total"))).alias("RefundAmount"),
            count_if(is_void()).alias("n_voids"),
        )
    )


def count_tickets_by_payment(documents_df: DataFrame) -> DataFrame:
    """Count payment lines and distinct tickets per site and day, by payment method, card brand or entry method.

    Ticket numbers are sequential, so each bucket of 64 is packed into a bitmap. The distinct count stays exact,
    the shuffle carries one row per bucket, and a high-volume site and day is spread across many tasks.
    """
    group_cols = [*SITE_DAY_KEYS, "breakdown", "label"]
    breakdowns = {
        "mop": "MopName",
        "card_type": "CardType",
        "entry_method": "EntryMethod",
    }
    unpivoted_df = payment_lines(documents_df).unpivot(
        [*SITE_DAY_KEYS, "TxnNum"],
        [col(field).alias(name) for name, field in breakdowns.items()],
        "breakdown",
        "label",
    )
    bitmaps_df = unpivoted_df.groupBy(*group_cols, shiftright("TxnNum", 6)).agg(
        count("*").alias("n_lines"),
        expr("bit_or(shiftleft(1L, int(TxnNum & 63)))").alias("seen"),
    )
    return bitmaps_df.groupBy(*group_cols).agg(
        F.sum("n_lines").alias("n_lines"),
        coalesce(F.sum(bit_count("seen")), lit(0)).alias("n_tickets"),
    )


def find_returning_accounts(documents_df: DataFrame, min_visits: int = 2) -> DataFrame:
    """Return masked card accounts with at least `min_visits` visits to a site.

    A resent ticket or split payment counts as a single visit.
    """
    account_keys = ["site_id", "CustCardNumber"]
    visits_df = (
        payment_lines(documents_df)
        .dropna(subset=["CustCardNumber", "date_text", "TxnNum"])
        .groupBy(*account_keys, "Date", "date_text", "TxnNum")
        .agg(count("*").alias("n_lines"))
    )
    return (
        visits_df.groupBy(*account_keys)
        .agg(
            count("*").alias("n_visits"),
            count_distinct("Date").alias("n_days"),
            F.sum("n_lines").alias("n_lines"),
        )
        .filter(col("n_visits") >= min_visits)
        .select(
            "site_id",
            mask_account("CustCardNumber").alias("customer_hash"),
            "n_visits",
            "n_days",
            "n_lines",
        )
    )


def corrected_upc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top and bottom ten distinct products per site, excluding refunds and voids."""
    return rank_products(read_transactions(spark, data_dir))


def corrected_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top and bottom ten distinct categories per site, excluding refunds and voids."""
    return rank_categories(read_transactions(spark, data_dir))


def corrected_department_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top and bottom ten non-null departments per site by line count and by quantity (sales only)."""
    return rank_departments(read_transactions(spark, data_dir))


def daily_totals_without_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales count, mean amount and mean wait time per site, with separate refund and void columns."""
    return summarize_sales_and_reversals(read_transactions(spark, data_dir))


def payment_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and distinct ticket counts for the three payment breakdowns.

    Split payments and resends do not inflate the ticket counts.
    """
    return count_tickets_by_payment(read_transactions(spark, data_dir))


def repeat_customers_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all card accounts with repeat visits to a site, hashed to avoid exposing account numbers."""
    return find_returning_accounts(read_transactions(spark, data_dir))
