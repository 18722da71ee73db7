"""Chain-wide value profiles and cohort retention for card customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, count, datediff, explode

from tillroll.functions.amounts import weighted_mode, sum_or_zero, round_to_cents
from tillroll.functions.dates import start_of_week
from tillroll.functions.tickets import is_sale
from tillroll.operators.lines import customer_account, select_ticket_fields
from tillroll.operators.timing import with_day
from tillroll.runtime import materialize
from tillroll.sources.tables import read_transactions


def card_sales(documents: DataFrame) -> DataFrame:
    """Return sales that have a customer account, adding the account as `CustCardNumber`."""
    sales = select_ticket_fields(documents).filter(is_sale())
    return sales.withColumn("CustCardNumber", customer_account()).filter(
        "CustCardNumber IS NOT NULL"
    )


def customer_value_profiles(documents: DataFrame) -> DataFrame:
    """Compute each customer's ticket and site counts, first and last sale dates, recency, spend and most-used site."""
    customer_site_totals = (
        with_day(card_sales(documents))
        .groupBy("CustCardNumber", "site_id")
        .agg(
            count("*").alias("n_docs"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("Total").alias("Spend"),
        )
    )
    customers = materialize(
        customer_site_totals.groupBy("CustCardNumber").agg(
            F.sum("n_docs").alias("n_docs"),
            count("*").alias("n_sites"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            round_to_cents(sum_or_zero("Spend")).alias("Spend"),
            weighted_mode("site_id", "n_docs").alias("home_site"),
        )
    )
    latest_day = customers.agg(F.max("last_day")).scalar()
    return customers.select(
        "CustCardNumber",
        "n_docs",
        "n_sites",
        col("first_day").cast("string").alias("first_date"),
        col("last_day").cast("string").alias("last_date"),
        datediff(latest_day, "last_day").alias("recency_days"),
        "Spend",
        "home_site",
    )


def weekly_retention(documents: DataFrame) -> DataFrame:
    """Compute active customers and retention by cohort (week of first purchase) and week offset.

    Partial aggregation reduces each customer's tickets to a set of weeks before the shuffle, whatever their number.
    """
    week_start = start_of_week(col("day"))
    customer_weeks = (
        with_day(card_sales(documents))
        .groupBy("CustCardNumber")
        .agg(collect_set(week_start).alias("weeks"))
    )
    active_counts = (
        customer_weeks.select(
            array_min("weeks").alias("cohort"), explode("weeks").alias("week")
        )
        .groupBy(
            col("cohort").cast("string").alias("cohort_week"),
            (datediff("week", "cohort") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("n_active"))
    )
    # Every member is active in the first week, so the largest count is the cohort's size.
    cohort_counts = active_counts.withColumn(
        "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_week"))
    )
    return cohort_counts.withColumn("retention", col("n_active") / col("cohort_size"))


def customer_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency, spend and home site for each card customer."""
    return customer_value_profiles(read_transactions(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cohort retention for card customers, counting purchases at any site."""
    return weekly_retention(read_transactions(spark, data_dir))
