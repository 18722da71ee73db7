"""Approximate metrics from fixed-size sketches, where an exact computation would shuffle every value.

Sketches are built per site or per day and then merged, so chain-wide estimates need no second pass.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    shiftright,
    spark_partition_id,
    substring,
    unix_date,
    xxhash64,
)

from tillroll.analytics.products import product_sale_lines
from tillroll.functions.dates import parse_business_date
from tillroll.operators.lines import headers, payment_lines
from tillroll.plans.summaries import SITE_DAY_KEYS
from tillroll.sources.tables import read_transactions

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a rank error below 0.07%, with 99% confidence.
KLL_K = 4_096
# A frequent-items sketch that tracks this many products has a count error below 0.05% of all lines.
MAX_TRACKED_PRODUCTS = 6_000


def _explode_site_and_chain() -> Column:
    """Emit each row twice: once for its own site and once with a null site for the chain-wide total."""
    return explode(array("site_id", lit(None)))


def _merge_salt() -> Column:
    """Return a salt for merging sketches in two stages, since a hot key receives one from every input task."""
    return shiftright(spark_partition_id(), 10)


def distinct_customers(documents: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct card accounts per day and over a trailing window, for each site and the chain."""
    day = parse_business_date(col("Date"))
    # Hash the account first: the sketch ignores empty strings, but a blank account must still be counted.
    sketch = hll_sketch_agg(xxhash64("CustCardNumber"), HLL_LG_CONFIG_K)
    daily_sketches = (
        payment_lines(documents)
        .filter(col("CustCardNumber").isNotNull() & day.isNotNull())
        .withColumn("lot", _merge_salt())
        .groupBy(*SITE_DAY_KEYS, "lot")
        .agg(sketch.alias("sketch"))
        .withColumn("site_id", _explode_site_and_chain())
        .groupBy(*SITE_DAY_KEYS)
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    trailing_window = (
        Window.partitionBy("site_id")
        .orderBy(unix_date(day))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.select(
        *SITE_DAY_KEYS,
        hll_sketch_estimate("sketch").alias("customers_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            f"customers_{window_days}d"
        ),
    )


def wait_and_amount_percentiles(documents: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of wait times and ticket totals, for each site and the chain."""
    measures = [col("WaitTime").alias("wait"), col("Total").alias("amount")]
    values = (
        headers(documents)
        .unpivot(["site_id"], measures, "measure", "value")
        .filter("value IS NOT NULL")
    )
    merged_sketches = (
        values.withColumn("lot", _merge_salt())
        .groupBy("site_id", "measure", "lot")
        .agg(
            count("*").alias("n_values"),
            kll_sketch_agg_double("value", KLL_K).alias("sketch"),
        )
        .withColumn("site_id", _explode_site_and_chain())
        .groupBy("site_id", "measure")
        .agg(
            F.sum("n_values").alias("n_values"),
            kll_merge_agg_double("sketch").alias("sketch"),
        )
    )
    quantiles = [
        kll_sketch_get_quantile_double("sketch", lit(p / 100)).alias(f"p{p}")
        for p in (50, 90, 99)
    ]
    return merged_sketches.select("site_id", "measure", "n_values", *quantiles)


def frequent_products(documents: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the products whose estimated share of a month's item lines is at least `min_share`.

    The default includes every product with at least 0.5% of the lines and none with less than 0.4%.
    """
    daily_sketches = (
        product_sale_lines(documents)
        .filter(parse_business_date(col("Date")).isNotNull())
        .withColumn("lot", _merge_salt())
        .groupBy("Date", "lot")
        .agg(
            count("*").alias("n_lines"),
            expr(f"approx_top_k_accumulate(UPCNum, {MAX_TRACKED_PRODUCTS}) AS sketch"),
        )
    )
    monthly_sketches = daily_sketches.groupBy(
        substring("Date", 1, 7).alias("sale_month")
    ).agg(
        F.sum("n_lines").alias("month_lines"),
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_PRODUCTS}) AS sketch"),
    )
    return (
        monthly_sketches.selectExpr(
            "sale_month",
            "month_lines",
            f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_PRODUCTS}))",
        )
        .selectExpr("sale_month", "item AS UPCNum", "month_lines", "count AS est_lines")
        .filter(col("est_lines") >= col("month_lines") * min_share)
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct card customers per day and over the last 28 days; a null site is the whole chain."""
    return distinct_customers(read_transactions(spark, data_dir))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of wait times and ticket totals; a null site is the whole chain."""
    return wait_and_amount_percentiles(read_transactions(spark, data_dir))


def approx_frequent_upcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's most frequently scanned products across the chain, with bounded error."""
    return frequent_products(read_transactions(spark, data_dir))
