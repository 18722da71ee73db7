"""Product catalog, price history and stockouts, inferred from point-of-sale transactions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    lag,
    last,
    lead,
    lit,
    ltrim,
    min_by,
    rint,
    struct,
    trim,
    when,
)

from tillroll.analytics.products import product_sale_lines
from tillroll.functions.amounts import weighted_mode
from tillroll.functions.dates import parse_business_date
from tillroll.operators.lines import item_lines
from tillroll.operators.timing import with_day
from tillroll.runtime import enable_shuffle_reuse
from tillroll.sources.tables import read_transactions

# With this many expected sales, the probability of seeing none by chance is about 0.1%.
MIN_MISSED_LINES = 7

_ATTRIBUTES = ("UPCNum", "UPCDesc", "DeptNum", "CategoryNum")
_SITE_PRODUCT_KEYS = ["site_id", "UPCNum"]


def _product_key() -> Column:
    """Normalize the product code by stripping surrounding spaces and leading zeros. An empty key is invalid."""
    return ltrim(trim("UPCNum"), lit("0"))


def build_catalog(documents: DataFrame) -> DataFrame:
    """Return one row per product, with its most frequent code, description, department and category.

    Codes that differ only in leading zeros or surrounding spaces share the same `product_key`.
    """
    day = parse_business_date(col("Date"))
    variant_counts = (
        item_lines(documents)
        .filter(_product_key() != "")
        .groupBy(*_ATTRIBUTES, "site_id")
        .agg(
            count("*").alias("n"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
        .withColumn("product_key", _product_key())
    )
    value_counts = (
        variant_counts.unpivot(
            ["product_key", "n", "first_day", "last_day"],
            [*_ATTRIBUTES, "site_id"],
            "attribute",
            "value",
        )
        .groupBy("product_key", "attribute", "value")
        .agg(
            F.sum("n").alias("n"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    attribute = col("attribute")
    return value_counts.groupBy("product_key").agg(
        *(
            weighted_mode(when(attribute == name, col("value")), "n").alias(name)
            for name in _ATTRIBUTES
        ),
        count_if(attribute == "UPCNum").alias("n_codes"),
        count_if(attribute == "site_id").alias("n_sites"),
        F.sum(when(attribute == "site_id", col("n"))).alias("n_lines"),
        F.min("first_day").cast("string").alias("first_date"),
        F.max("last_day").cast("string").alias("last_date"),
    )


def _daily_line_counts(sale_lines: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count lines with a positive quantity as `n`, per site, product, valid `day` and any extra keys."""
    valid_lines = sale_lines.filter((col("Qty") > 0) & (_product_key() != ""))
    return with_day(
        valid_lines.groupBy(*_SITE_PRODUCT_KEYS, "Date", *extra_keys).agg(
            count("*").alias("n")
        )
    ).drop("Date")


def price_periods(documents: DataFrame) -> DataFrame:
    """Return each period of selling days at a constant price per site and product, with the previous price.

    One-off overrides are ignored. A price is confirmed when it is the day's unique mode and either appears on several
    lines or is also the next selling day's unique mode. Confirmed prices are forward-filled, and the first is backfilled
    to earlier days. If none is ever confirmed, the highest daily modal price for that site and product is used.
    """
    cents = rint(col("LineTot") / col("Qty") * 100)
    price_counts = _daily_line_counts(
        product_sale_lines(documents).filter("LineTot > 0"), cents.alias("cents")
    )
    # Only a few rows remain per site, product and day. Repartition once so all later steps reuse the partitioning.
    daily_modes = (
        price_counts.repartition(*_SITE_PRODUCT_KEYS)
        .groupBy(*_SITE_PRODUCT_KEYS, "day")
        .agg(
            weighted_mode("cents", "n").alias("lowest"),
            F.max(struct("n", "cents")).alias("top"),
            F.sum("n").alias("n"),
        )
    )
    date_window = Window.partitionBy(*_SITE_PRODUCT_KEYS).orderBy("day")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    unique_mode = when(col("lowest") == col("top.cents"), col("lowest"))
    confirmed_cents = when(
        (col("top.n") > 1) | (unique_mode == lead(unique_mode).over(date_window)),
        unique_mode,
    )
    effective_cents = coalesce(
        last("confirmed", ignorenulls=True).over(date_window),
        first("confirmed", ignorenulls=True).over(unbounded_window),
        F.max("top.cents").over(unbounded_window),
    )
    daily_prices = daily_modes.withColumn("confirmed", confirmed_cents).withColumn(
        "unit_price", effective_cents / 100
    )
    lagged_prices = daily_prices.withColumn(
        "before", lag("unit_price").over(date_window)
    )
    return (
        lagged_prices.withColumn(
            "run", count_if(col("unit_price") != col("before")).over(date_window)
        )
        .groupBy(*_SITE_PRODUCT_KEYS, "run", "unit_price")
        .agg(
            min_by("before", "day").alias("previous_price"),
            F.min("day").cast("string").alias("first_date"),
            F.max("day").cast("string").alias("last_date"),
            F.sum("n").alias("n_lines"),
        )
        .drop("run")
    )


def stockouts(
    documents: DataFrame, min_missed_lines: float = MIN_MISSED_LINES
) -> DataFrame:
    """Find periods in which an active site had no sales of a product it was expected to sell.

    Gaps are measured in the site's item lines to avoid false positives on slow or closed days. `expected_lines` is the
    product's share of those lines times the site's line count during the gap. `next_date` is null for an ongoing gap.
    """
    daily_counts = enable_shuffle_reuse(
        _daily_line_counts(product_sale_lines(documents))
    )
    site_window = Window.partitionBy("site_id")
    site_counts = (
        daily_counts.groupBy("site_id", "day")
        .agg(F.sum("n").alias("of_day"))
        .withColumn("so_far", F.sum("of_day").over(site_window.orderBy("day")))
        .withColumn("of_site", F.sum("of_day").over(site_window))
    )
    product_window = Window.partitionBy(*_SITE_PRODUCT_KEYS)
    date_window = product_window.orderBy("day")
    lines_before_next_sale = coalesce(
        lead(col("so_far") - col("of_day")).over(date_window), "of_site"
    )
    sales_gaps = daily_counts.join(site_counts, ["site_id", "day"]).select(
        *_SITE_PRODUCT_KEYS,
        col("day").cast("string").alias("last_date"),
        lead("day").over(date_window).cast("string").alias("next_date"),
        (
            (lines_before_next_sale - col("so_far"))
            / col("of_site")
            * F.sum("n").over(product_window)
        ).alias("expected_lines"),
    )
    return sales_gaps.filter(col("expected_lines") >= min_missed_lines)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product master from the tickets, merging codes that differ only in leading zeros."""
    return build_catalog(read_transactions(spark, data_dir))


def shelf_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history per site and product, with the date range of each price."""
    return price_periods(read_transactions(spark, data_dir))


def product_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely stockouts: regular sellers with an improbably long sales gap at an active site."""
    return stockouts(read_transactions(spark, data_dir))
