"""Site analytics: daily scorecard, revenue trends, hourly traffic and ticket sequence gaps."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    substring,
    try_divide,
    unix_date,
    when,
)

from tillroll.functions.amounts import weighted_mode, sum_or_zero, round_to_cents
from tillroll.functions.tickets import VOID_TYPE
from tillroll.operators.gaps import find_sequence_gaps
from tillroll.operators.lines import LineTables, headers
from tillroll.operators.running import with_running_totals
from tillroll.operators.timing import with_clock, with_day
from tillroll.plans import summaries
from tillroll.plans.options import DEFAULT_OPTIONS
from tillroll.plans.summaries import SITE_DAY_KEYS
from tillroll.sources.tables import read_transactions


def scorecard(lines: LineTables) -> DataFrame:
    """Return one row per site and day with the key metrics of each report.

    Tickets, fuel, discounts and payments are aggregated separately and then unioned, which avoids joins
    and the fan-out that would inflate the metrics.
    """
    aggregates = [
        summaries.ticket_totals(lines, [], DEFAULT_OPTIONS),
        summaries.fuel_sales(lines, [], DEFAULT_OPTIONS),
        summaries.loyalty_discounts(lines, [], DEFAULT_OPTIONS),
        summaries.payment_counts(lines, ["MopName"], DEFAULT_OPTIONS),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregates
    )
    return unioned.groupBy(*SITE_DAY_KEYS).agg(
        F.sum("TxnCount").alias("TxnCount"),
        round_to_cents(F.sum("amount_sum")).alias("Takings"),
        try_divide(F.sum("wait_sum"), F.sum("wait_count")).alias("AvgWaitTime"),
        F.sum("Amount").alias("FuelAmount"),
        F.sum("Volume").alias("FuelVolume"),
        F.sum("DiscAmount").alias("DiscAmount"),
        coalesce(F.sum("Count"), lit(0)).alias("PayCount"),
        weighted_mode("MopName", "Count").alias("TopMop"),
    )


def revenue_trend(documents: DataFrame) -> DataFrame:
    """Compute daily revenue and its trends, excluding voids. Windows run over daily site totals, not tickets."""
    daily_revenue = (
        headers(documents)
        .filter(~col("tranType").eqNullSafe(VOID_TYPE))
        .groupBy(*SITE_DAY_KEYS)
        .agg(sum_or_zero("Total").alias("amount"))
        .transform(with_day)
        .withColumn("day_no", unix_date("day"))
    )
    date_window = Window.partitionBy("site_id").orderBy("day_no")
    month_window = Window.partitionBy("site_id", substring("Date", 1, 7)).orderBy(
        "day_no"
    )
    return daily_revenue.select(
        *SITE_DAY_KEYS,
        round_to_cents("amount").alias("Takings"),
        round_to_cents(F.sum("amount").over(date_window.rangeBetween(-6, 0))).alias(
            "takings_7d"
        ),
        round_to_cents(F.sum("amount").over(month_window)).alias("month_to_date"),
        round_to_cents(F.sum("amount").over(date_window.rangeBetween(-7, -7))).alias(
            "week_ago"
        ),
        (col("day_no") - lag("day_no").over(date_window) - 1).alias("silent_days"),
    )


def traffic_by_hour(documents: DataFrame) -> DataFrame:
    """Compute ticket counts and wait times per site, weekday and local hour, with an exact 90th percentile.

    Grouping sets count each hour's tickets by day and by wait time in one pass. The percentile comes from the
    cumulative wait-time counts, so the raw values of a busy hour are never collected in a single task.
    """
    hour_keys = ["site_id", "weekday", "local_hour"]
    tickets = with_clock(headers(documents))
    counts = (
        tickets.selectExpr(
            "site_id",
            "weekday(clock) + 1 AS weekday",
            "hour(clock) AS local_hour",
            "date(clock) AS day",
            "WaitTime",
        )
        .groupingSets(
            [[*hour_keys, "day"], [*hour_keys, "WaitTime"]],
            *hour_keys,
            "day",
            "WaitTime",
        )
        .agg(count("*").alias("n"))
    )
    n, wait = col("n"), col("WaitTime")
    cumulative = with_running_totals(
        counts,
        hour_keys,
        ["WaitTime", "day"],
        {"waits": when(wait.isNotNull(), n).otherwise(0)},
    )
    reaches_p90 = col("running_waits") * 10 >= col("total_waits") * 9
    profile = cumulative.groupBy(*hour_keys).agg(
        F.sum(when(col("day").isNotNull(), n)).alias("n_docs"),
        count("day").alias("n_days"),
        try_divide(F.sum(wait * n), F.max("total_waits")).alias("avg_wait"),
        F.min(when(reaches_p90, wait)).alias("p90_wait"),
    )
    site_share = col("n_docs") / F.sum("n_docs").over(Window.partitionBy("site_id"))
    return profile.select(
        *hour_keys,
        "n_docs",
        "n_days",
        site_share.alias("site_share"),
        "avg_wait",
        "p90_wait",
    )


def missing_ticket_numbers(documents: DataFrame) -> DataFrame:
    """Find ranges of missing ticket numbers per site, with the documents before and after each gap."""
    return find_sequence_gaps(
        headers(documents), ["site_id"], "TxnNum", "doc_id"
    ).selectExpr(
        "site_id",
        "lower + 1 AS first_missing",
        "upper - 1 AS last_missing",
        "try_subtract(upper - 1, lower) AS n_missing",
        "lower_witness AS doc_before",
        "upper_witness AS doc_after",
    )


def daily_site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ticket count, revenue, wait time, fuel, loyalty and payments per site and business date."""
    return scorecard(LineTables.of(read_transactions(spark, data_dir)))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily site revenue with rolling 7-day, month-to-date and week-ago values and days without sales."""
    return revenue_trend(read_transactions(spark, data_dir))


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile traffic and wait times per site, weekday and local hour for shift planning."""
    return traffic_by_hour(read_transactions(spark, data_dir))


def ticket_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticket numbers that were never ingested, showing where a site's reports are incomplete."""
    return missing_ticket_numbers(read_transactions(spark, data_dir))
