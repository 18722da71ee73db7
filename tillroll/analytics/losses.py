"""Loss prevention: cashier, card reader and card anomalies, unmatched refunds, and ticket total mismatches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from tillroll.analytics.customers import card_sales
from tillroll.functions.amounts import array_sum, sum_or_zero, round_to_cents
from tillroll.functions.dates import epoch_seconds
from tillroll.functions.tickets import is_refund, is_sale, is_void, mask_account
from tillroll.operators.asof import asof_join, join_previous_row
from tillroll.operators.joins import null_safe_join
from tillroll.operators.lines import (
    customer_account,
    discount_amounts,
    headers,
    line_field_array,
    payment_lines,
    select_ticket_fields,
)
from tillroll.operators.timing import with_clock, with_event_time
from tillroll.runtime import materialize
from tillroll.sources.tables import read_transactions

RETURN_PERIOD_DAYS = 30
MIN_TRAVEL_MINUTES = 15
# Matches account numbers that are blank or contain masked digits.
BLANK_OR_MASKED_ACCOUNT_PATTERN = r"\A\s*\z|[Xx*]{4}"
# A valid total lies between the net line amount and that amount plus maximum tax, within a rounding tolerance.
MAX_TAX_FACTOR = 1.15
ROUNDING_TOLERANCE = 0.05


def exception_rates(documents: DataFrame) -> DataFrame:
    """Compute the void and refund rate per site and cashier, with the pooled rate of the site's other cashiers."""
    cashier_totals = (
        headers(documents)
        .filter("tranType IS NOT NULL AND CashierName IS NOT NULL")
        .groupBy("site_id", "CashierName")
        .agg(
            count("*").alias("n_docs"),
            count_if(is_void()).alias("n_voids"),
            count_if(is_refund()).alias("n_refunds"),
            sum_or_zero(when(~is_sale(), F.abs("Total"))).alias("exception_amount"),
        )
    )
    site_window = Window.partitionBy("site_id")
    n_docs = col("n_docs")
    n_exceptions = col("n_voids") + col("n_refunds")
    peer_rate = try_divide(
        F.sum(n_exceptions).over(site_window) - n_exceptions,
        F.sum(n_docs).over(site_window) - n_docs,
    )
    rates = cashier_totals.withColumns(
        {"exception_rate": n_exceptions / n_docs, "peer_rate": peer_rate}
    )
    return rates.withColumn("rate_ratio", try_divide("exception_rate", "peer_rate"))


def entry_mix(documents: DataFrame) -> DataFrame:
    """Compute each entry method's share of payments per site and card brand, with its chain-wide share."""
    entry_keys = ["CardType", "EntryMethod"]
    counts = (
        payment_lines(documents)
        .filter("CardType IS NOT NULL")
        .groupBy("site_id", *entry_keys)
        .agg(count("*").alias("Count"))
    )

    def share_within(*partition_cols: str) -> Column:
        return col("Count") / F.sum("Count").over(Window.partitionBy(*partition_cols))

    chain_shares = (
        counts.groupBy(*entry_keys)
        .agg(F.sum("Count").alias("Count"))
        .select(*entry_keys, share_within("CardType").alias("chain_share"))
    )
    return null_safe_join(
        counts.withColumn("site_share", share_within("site_id", "CardType")),
        chain_shares,
        entry_keys,
    )


def match_refunds(
    documents: DataFrame, lookback_days: int = RETURN_PERIOD_DAYS
) -> DataFrame:
    """Match each card refund line to the latest sale with the same site, card and product within `lookback_days`."""
    join_keys = ["site_id", "customer", "UPCNum"]
    card_tickets = (
        select_ticket_fields(documents)
        .withColumn("customer", customer_account())
        .filter("customer IS NOT NULL")
        .transform(with_clock)
        .withColumn("second", epoch_seconds(col("clock")))
    )
    product_lines = card_tickets.select(
        "doc_id",
        "site_id",
        "customer",
        "second",
        "tranType",
        posexplode(line_field_array("UPCNum")).alias("at", "UPCNum"),
    ).filter("UPCNum IS NOT NULL")
    refund_lines = materialize(product_lines.filter(is_refund()))
    refund_matches = asof_join(
        refund_lines,
        product_lines.filter(is_sale()),
        join_keys,
        "second",
        "doc_id",
        lookback_days * 86_400,
    )
    return refund_matches.selectExpr(
        "doc_id",
        "at + 1 AS line_no",
        "site_id",
        "UPCNum",
        "match.id AS sale_doc_id",
        "second - match.time AS seconds_since",
    )


def detect_site_hops(
    documents: DataFrame,
    max_gap_minutes: int = MIN_TRAVEL_MINUTES,
    min_shared_sites: int = 5,
    min_shared_fraction: float = 0.25,
) -> DataFrame:
    """Flag a sale with `finding` 'site_hop' if the card's previous sale was at another site within `max_gap_minutes`.

    Blank and already masked account numbers do not identify a card and are excluded. An account used at
    `min_shared_sites` or more sites, covering at least `min_shared_fraction` of all sites, is treated as a house or
    fleet account shared by many cards. It is reported once, as 'shared_account', with its first sale. Sales with the
    same card, site and second, such as resent tickets, are deduplicated to the lowest `doc_id`. Account numbers are
    masked in the output.
    """
    card_events = materialize(
        with_event_time(card_sales(documents))
        .groupBy("CustCardNumber", "site_id", unix_seconds("time").alias("second"))
        .agg(F.min("doc_id").alias("doc_id"))
    ).filter(~col("CustCardNumber").rlike(BLANK_OR_MASKED_ACCOUNT_PATTERN))
    shared_site_threshold = max(
        min_shared_sites,
        min_shared_fraction * card_events.select("site_id").distinct().count(),
    )
    first_sale = F.min(struct("second", "doc_id", "site_id")).alias("first")
    shared_accounts = materialize(
        card_events.groupBy("CustCardNumber")
        .agg(count_distinct("site_id").alias("n_sites"), first_sale)
        .filter(col("n_sites") >= shared_site_threshold)
    )
    non_shared_events = card_events.join(shared_accounts, "CustCardNumber", "left_anti")
    customer_hash = mask_account("CustCardNumber").alias("customer_hash")
    site_hops = (
        join_previous_row(
            non_shared_events,
            ["CustCardNumber"],
            "second",
            "doc_id",
            max_gap_minutes * 60,
        )
        .filter("previous.site_id != site_id")
        .select(
            lit("site_hop").alias("finding"),
            "doc_id",
            "site_id",
            customer_hash,
            col("previous.doc_id").alias("previous_doc_id"),
            col("previous.site_id").alias("previous_site_id"),
            (col("second") - col("previous.second")).alias("seconds_since"),
        )
    )
    shared_account_cols = [
        lit("shared_account").alias("finding"),
        "first.doc_id",
        "first.site_id",
        customer_hash,
    ]
    return site_hops.unionByName(
        shared_accounts.select(*shared_account_cols), allowMissingColumns=True
    )


def unexplained_totals(
    documents: DataFrame, tax_factor: float = MAX_TAX_FACTOR
) -> DataFrame:
    """Return sales whose total does not reconcile with lines less discounts (`net`) plus tax, with the discrepancy.

    Tickets with no lines or with a null line amount cannot be validated and are excluded.
    """
    amounts = line_field_array("LineTot")
    complete_sales = select_ticket_fields(documents).filter(
        is_sale() & col("Total").isNotNull() & ~exists(amounts, isnull)
    )
    net = round_to_cents(
        array_sum(amounts) - coalesce(array_sum(discount_amounts()), lit(0.0))
    )
    net_with_max_tax = col("net") * tax_factor
    clamped_total = least(
        greatest("Total", least("net", net_with_max_tax)),
        greatest("net", net_with_max_tax),
    )
    return (
        complete_sales.select(
            "doc_id", "site_id", "Date", "CashierName", "Total", net.alias("net")
        )
        .withColumn("unexplained", col("Total") - clamped_total)
        .filter(F.abs("unexplained") > ROUNDING_TOLERANCE)
    )


def cashier_exception_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cashier's void and refund rate with that of their peers at the same site."""
    return exception_rates(read_transactions(spark, data_dir))


def card_entry_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card brand's entry method mix by site and chain-wide, to detect faulty readers and manual entry."""
    return entry_mix(read_transactions(spark, data_dir))


def refund_sale_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each card refund line to its original sale. Unmatched lines have a null `sale_doc_id` and need review."""
    return match_refunds(read_transactions(spark, data_dir))


def card_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cards with impossible travel times between sites, which may indicate cloned or shared cards."""
    return detect_site_hops(read_transactions(spark, data_dir))


def ticket_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose total does not reconcile with their lines, discounts and tax, along with the cashier."""
    return unexplained_totals(read_transactions(spark, data_dir))
