"""Flattened views of the data underlying the reports, for inspection and ad hoc SQL queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from tillroll.functions.tickets import is_sale
from tillroll.operators.lines import (
    headers,
    item_count,
    item_lines,
    loyalty_lines,
    payment_lines,
    select_ticket_fields,
    with_first_payment,
)
from tillroll.sources.tables import read_transactions

# Item lines include their ticket's first payment method, which avoids a join and any fan-out from split payments.
DEPARTMENT_REVENUE_BY_PAYMENT_SQL = """
SELECT
    site_id, DeptNum, FirstMopName AS MopName,
    count(*) AS n_lines, count(DISTINCT doc_id) AS n_docs, round(sum(LineTot), 2) AS Amount
FROM nonRefundSales
GROUP BY site_id, DeptNum, FirstMopName
"""

TOTALS_BY_NESTED_LABEL_SQL = """
SELECT
    'itemlines' AS view_name, site_id, Dept.number AS label,
    count(*) AS n_rows, count(Dept) AS n_structs, round(sum(trLines.trlLineTot), 2) AS measure_sum
FROM itemlines
GROUP BY site_id, label
UNION ALL
SELECT 'nonRefundSales', site_id, Cat.number AS label, count(*), count(Cat), round(sum(Qty), 2)
FROM nonRefundSales
GROUP BY site_id, label
UNION ALL
SELECT
    'paymentlines', site_id, trPaylines.trpCardInfo.trpcCCName.value AS label,
    count(*), count(trPaylines.trpCardInfo), NULL
FROM paymentlines
GROUP BY site_id, label
UNION ALL
SELECT
    'loyaltyItemlines', site_id, trLoyLines.programID AS label,
    count(*), count(trLoyLines), round(sum(trLoyLines.PPGTotDisc), 2)
FROM loyaltyItemlines
GROUP BY site_id, label
"""


def non_refund_sales(documents: DataFrame, nested: bool = False) -> DataFrame:
    """Return item lines with a non-null `tranType`. Refunds and voids are included, with `strict_keep` false."""
    return (
        item_lines(documents, nested)
        .filter("tranType IS NOT NULL")
        .withColumn("strict_keep", is_sale())
    )


VIEWS = {
    "transactions": headers,
    "itemlines": partial(item_lines, nested=True),
    "nonRefundSales": partial(non_refund_sales, nested=True),
    "paymentlines": partial(payment_lines, nested=True),
    "loyaltyItemlines": partial(loyalty_lines, nested=True),
}


def register_views(documents: DataFrame) -> None:
    """Create or replace the temporary views in `VIEWS` from the given documents.

    Every view includes `FirstMopName`, the ticket's first payment method. It is pruned unless a query references it.
    """
    documents = with_first_payment(documents)
    for name, flatten in VIEWS.items():
        flatten(documents).createOrReplaceTempView(name)


def get_business_dates(documents: DataFrame) -> DataFrame:
    """Return each site's business dates that have item lines, numbered lexicographically in `date_no`."""
    dates = (
        select_ticket_fields(documents)
        .filter(item_count() > 0)
        .select("site_id", "Date")
        .distinct()
    )
    return dates.withColumn(
        "date_no", row_number().over(Window.partitionBy("site_id").orderBy("Date"))
    )


def ticket_headers_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per ticket, the input to the count, amount and wait time reports."""
    ticket_cols = ["doc_id", "site_id", "Date", "TxnNum", "tranType"]
    return headers(read_transactions(spark, data_dir)).select(
        *ticket_cols, "CashierName", "WaitTime", "Total"
    )


def item_lines_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item lines with their ticket's date, number and type, the input to the product reports."""
    ticket_cols = ["doc_id", "line_no", "site_id", "Date", "TxnNum", "tranType"]
    product_cols = [
        "line_type",
        "UPCNum",
        "UPCDesc",
        "DeptNum",
        "DeptDesc",
        "CategoryNum",
        "CategoryDesc",
    ]
    lines = item_lines(read_transactions(spark, data_dir))
    return lines.select(
        *ticket_cols, *product_cols, "Qty", "LineTot", "has_dept", "has_cat"
    )


def non_refund_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item lines used for rankings, with actual sales flagged in `strict_keep`."""
    ticket_cols = ["doc_id", "line_no", "site_id", "Date", "TxnNum"]
    lines = non_refund_sales(read_transactions(spark, data_dir))
    return lines.select(
        *ticket_cols,
        "UPCNum",
        "UPCDesc",
        "DeptNum",
        "CategoryNum",
        "Qty",
        "tranType",
        "strict_keep"
    )


def payment_lines_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment lines excluding change given, the input to the payment reports."""
    ticket_cols = ["doc_id", "pay_no", "site_id", "Date", "tranType"]
    lines = payment_lines(read_transactions(spark, data_dir))
    return lines.select(
        *ticket_cols, "MopName", "CardType", "EntryMethod", "CustCardNumber"
    )


def loyalty_lines_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loyalty discounts with their fuel product and volume, for loyalty program settlement."""
    ticket_cols = ["doc_id", "line_no", "disc_no", "site_id", "Date", "TxnNum"]
    lines = loyalty_lines(read_transactions(spark, data_dir))
    return lines.select(
        *ticket_cols, "FuelProductDesc", "Volume", "LoyaltyProgram", "DiscAmount"
    )


def distinct_business_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's distinct business dates that have item lines, numbered in order."""
    return get_business_dates(read_transactions(spark, data_dir))


def sql_views_department_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL views and query department revenue by payment method."""
    register_views(read_transactions(spark, data_dir))
    return spark.sql(DEPARTMENT_REVENUE_BY_PAYMENT_SQL)


def sql_views_nested_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL views and aggregate each line-level view by a nested field, such as Cat.number."""
    register_views(read_transactions(spark, data_dir))
    return spark.sql(TOTALS_BY_NESTED_LABEL_SQL)
