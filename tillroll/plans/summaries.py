"""Single-pass pre-aggregations of the line tables, the expensive stage of each report.

A summary takes its grouping columns from the reports that use it. A report run on its own reads only
the columns it needs; reports that use the same summary share one scan when run together.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillroll.functions.tickets import is_fuel, is_sale
from tillroll.operators.lines import LineTables
from tillroll.plans.options import ReportOptions

SITE_DAY_KEYS = ("site_id", "Date")


def product_quantities(
    lines: LineTables, by: Sequence[str], options: ReportOptions
) -> DataFrame:
    """Sum quantity per site, day and product, excluding lines without a product code."""
    product_lines_df = _get_rankable_lines(lines, options).filter("UPCNum IS NOT NULL")
    return product_lines_df.groupBy(
        *SITE_DAY_KEYS, *by, *_line_quantity_columns(options)
    ).agg(F.sum("Qty").alias("Count"))


def classified_lines(
    lines: LineTables, by: Sequence[str], options: ReportOptions
) -> DataFrame:
    """Count item lines and sum quantity per site and day, by category, department, or both in a single pass."""
    category_cols = (
        ["has_cat", *_line_quantity_columns(options)] if "CategoryNum" in by else []
    )
    department_cols = ["has_dept"] if "DeptNum" in by else []
    grouped = _get_rankable_lines(lines, options).groupBy(
        *SITE_DAY_KEYS, *by, *category_cols, *department_cols
    )
    return grouped.agg(count("*").alias("n_lines"), F.sum("Qty").alias("quantity"))


def aggregate_category_quantities(
    classified_df: DataFrame, by: Sequence[str], options: ReportOptions
) -> DataFrame:
    """Roll up `classified_lines` to quantity per site, day and category, excluding lines without a category."""
    grouped = classified_df.filter("has_cat").groupBy(
        *SITE_DAY_KEYS, *by, "has_cat", *_line_quantity_columns(options)
    )
    return grouped.agg(F.sum("quantity").alias("Count")).drop("has_cat")


def aggregate_department_lines(
    classified_df: DataFrame, by: Sequence[str], options: ReportOptions
) -> DataFrame:
    """Roll up `classified_lines` to line count (`Count`) and quantity per site, day and department.

    Unless `corrected_rankings` is set, lines without a department appear as a null department with a count of 0.
    """
    if options.corrected_rankings:
        classified_df = classified_df.filter("has_dept")
    line_count = when(col("has_dept"), col("n_lines")).otherwise(0)
    # There are few departments per site and day, so this aggregation and the downstream ranking can share one shuffle.
    grouped = classified_df.repartition(*SITE_DAY_KEYS).groupBy(*SITE_DAY_KEYS, *by)
    return grouped.agg(F.sum(line_count).alias("Count"), F.sum("quantity").alias("Qty"))


def fuel_sales(
    lines: LineTables, by: Sequence[str], options: ReportOptions
) -> DataFrame:
    """Sum dispensed fuel amount and volume per site and day. Uses absolute values, so refunds increase both."""
    fuel_df = lines.table("item_lines").filter(is_fuel(col("line_type")))
    return fuel_df.groupBy(*SITE_DAY_KEYS, *by).agg(
        F.sum(F.abs("LineTot")).alias("Amount"), F.sum(F.abs("Volume")).alias("Volume")
    )


def ticket_totals(
    lines: LineTables, by: Sequence[str], options: ReportOptions
) -> DataFrame:
    """Aggregate tickets per site and day.

    Returns the number of tickets with a transaction type, plus additive sums and counts of amounts and wait times.
    """
    tickets_df = lines.table("headers")
    if options.sales_only:
        tickets_df = tickets_df.filter(is_sale())
    return tickets_df.groupBy(*SITE_DAY_KEYS, *by).agg(
        count("tranType").alias("TxnCount"),
        F.sum("Total").alias("amount_sum"),
        count("Total").alias("amount_count"),
        F.sum("WaitTime").alias("wait_sum"),
        count("WaitTime").alias("wait_count"),
    )


def payment_counts(
    lines: LineTables, by: Sequence[str], options: ReportOptions
) -> DataFrame:
    """Count payment lines per site and day."""
    return (
        lines.table("payment_lines")
        .groupBy(*SITE_DAY_KEYS, *by)
        .agg(count("*").alias("Count"))
    )


def loyalty_discounts(
    lines: LineTables, by: Sequence[str], options: ReportOptions
) -> DataFrame:
    """Sum signed loyalty discount amounts per site and day."""
    return (
        lines.table("loyalty_lines")
        .groupBy(*SITE_DAY_KEYS, *by)
        .agg(F.sum("DiscAmount").alias("DiscAmount"))
    )


def card_uses(
    lines: LineTables, by: Sequence[str], options: ReportOptions
) -> DataFrame:
    """Count payment lines with a non-null card account per site, across all dates."""
    card_payments_df = lines.table("payment_lines").filter("CustCardNumber IS NOT NULL")
    return card_payments_df.groupBy("site_id", *by).agg(count("*").alias("Count"))


def _get_rankable_lines(lines: LineTables, options: ReportOptions) -> DataFrame:
    type_filter = (
        is_sale() if options.corrected_rankings else col("tranType").isNotNull()
    )
    return lines.table("item_lines").filter(type_filter & col("Date").isNotNull())


def _line_quantity_columns(options: ReportOptions) -> list[str]:
    # Legacy rankings also group by line quantity, so the same item can appear at several ranks.
    return [] if options.corrected_rankings else ["Qty"]
