"""Product analytics: chain-wide rankings, sales rollups, top-seller streaks and ABC classification."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    grouping_id,
    isnull,
    lit,
    posexplode_outer,
    rint,
    row_number,
    sort_array,
    unix_date,
    when,
)

from tillroll.functions.amounts import weighted_mode, round_to_cents
from tillroll.functions.tickets import is_sale
from tillroll.operators.lines import item_lines, line_struct_array, select_ticket_fields
from tillroll.operators.ranking import DEFAULT_TOP_N, rank_top_and_bottom_n, rank_top_n
from tillroll.operators.running import with_running_totals
from tillroll.operators.timing import with_day
from tillroll.plans.summaries import SITE_DAY_KEYS
from tillroll.sources.tables import read_transactions

# A product qualifies for a class if higher-ranked products account for less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def product_sale_lines(documents: DataFrame) -> DataFrame:
    """Return the sale item lines that have a non-null product code."""
    return item_lines(documents).filter(is_sale() & col("UPCNum").isNotNull())


def top_and_bottom_products(
    documents: DataFrame, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the products with the highest and lowest net quantity across all sites and dates."""
    totals = (
        product_sale_lines(documents)
        .filter("Qty IS NOT NULL")
        .groupBy("UPCNum")
        .agg(F.sum("Qty").alias("Qty"), count_distinct("site_id").alias("n_sites"))
    )
    return rank_top_and_bottom_n(totals, [], "Qty", ["UPCNum"], places).select(
        "side", "place", "UPCNum", "Qty", "n_sites"
    )


def sales_rollup(documents: DataFrame) -> DataFrame:
    """Roll up line count, document count, quantity and amount by chain (depth 0), site, department and category.

    Each ticket holds all its lines in one row. Sorting that array and counting only the first line of each
    department and category turns four distinct document counts into plain sums, avoiding a large shuffle.
    """
    sorted_lines = (
        select_ticket_fields(documents)
        .filter(is_sale())
        .select(
            "site_id",
            sort_array(
                line_struct_array("DeptNum", "CategoryNum", "Qty", "LineTot")
            ).alias("lines"),
        )
        .select("site_id", "lines", posexplode_outer("lines").alias("at", "line"))
        .filter("at IS NOT NULL")
        .select("site_id", "line.*", get("lines", col("at") - 1).alias("previous"))
    )
    is_new_ticket = isnull("previous")
    is_new_department = is_new_ticket | ~col("DeptNum").eqNullSafe(
        col("previous.DeptNum")
    )
    is_new_category = is_new_department | ~col("CategoryNum").eqNullSafe(
        col("previous.CategoryNum")
    )
    rollup_keys = ["site_id", "DeptNum", "CategoryNum"]
    category_totals = sorted_lines.groupBy(*rollup_keys).agg(
        count("*").alias("n_lines"),
        count_if(is_new_ticket).alias("site_docs"),
        count_if(is_new_department).alias("department_docs"),
        count_if(is_new_category).alias("category_docs"),
        F.sum("Qty").alias("Qty"),
        F.sum("LineTot").alias("Amount"),
    )
    # Add a row of zeros so the rollup emits a grand total even when there are no sales.
    zero_row = documents.sparkSession.sql("SELECT 0 AS n_lines, 0 AS site_docs")
    subtotals = (
        category_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*rollup_keys)
        .agg(
            (len(rollup_keys) - bit_count(grouping_id())).alias("depth"),
            *(
                F.sum(name).alias(name)
                for name in category_totals.columns
                if name not in rollup_keys
            ),
        )
    )
    return subtotals.filter("n_lines > 0 OR depth = 0").select(
        "depth",
        *rollup_keys,
        "n_lines",
        expr(
            "CASE depth WHEN 3 THEN category_docs WHEN 2 THEN department_docs ELSE site_docs END AS n_docs"
        ),
        "Qty",
        round_to_cents("Amount").alias("Amount"),
    )


def streaks_at_the_top(
    documents: DataFrame, places: int = DEFAULT_TOP_N, min_days: int = 2
) -> DataFrame:
    """Find streaks of consecutive calendar days on which a product ranks in a site's top `places` by quantity."""
    lines_with_qty = product_sale_lines(documents).filter("Qty IS NOT NULL")
    daily_totals = lines_with_qty.groupBy(*SITE_DAY_KEYS, "UPCNum").agg(
        F.sum("Qty").alias("Qty")
    )
    top_products = with_day(
        rank_top_n(daily_totals, SITE_DAY_KEYS, [desc("Qty"), "UPCNum"], places)
    )
    # Gaps and islands: the day number minus the row number is constant within a streak, so it identifies the streak.
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy("site_id", "UPCNum").orderBy("Date")
    )
    return (
        top_products.withColumn("run", streak_id)
        .groupBy("site_id", "UPCNum", "run")
        .agg(
            F.min("Date").alias("first_date"),
            F.max("Date").alias("last_date"),
            count("*").cast("int").alias("n_days"),
            F.min("place").alias("best_place"),
            F.sum("Qty").alias("Qty"),
        )
        .filter(col("n_days") >= min_days)
        .drop("run")
    )


def abc_classification(documents: DataFrame) -> DataFrame:
    """Rank products with positive revenue, highest first, and classify each by the revenue share of those above it."""
    description_totals = (
        product_sale_lines(documents)
        .groupBy("UPCNum", "UPCDesc")
        .agg(count("*").alias("n_lines"), F.sum("LineTot").alias("Amount"))
    )
    products = (
        description_totals.groupBy("UPCNum")
        .agg(
            weighted_mode("UPCDesc", "n_lines").alias("UPCDesc"),
            round_to_cents(F.sum("Amount")).alias("Amount"),
        )
        .filter("Amount > 0")
    )
    # Whole cents sum exactly, so a product on a class boundary is classified deterministically.
    cents = rint(col("Amount") * 100)
    ranked = with_running_totals(
        products, [], [desc("Amount"), "UPCNum"], {"products": lit(1), "cents": cents}
    )
    preceding_cents = col("running_cents") - cents
    total_cents = col("total_cents")
    abc_class = (
        when(preceding_cents * 100 < total_cents * CLASS_A_PERCENT, "A")
        .when(preceding_cents * 100 < total_cents * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "UPCNum",
        "UPCDesc",
        "Amount",
        col("running_products").alias("place"),
        (col("running_cents") / total_cents).alias("cum_share"),
        abc_class.alias("abc_class"),
    )


def chain_upc_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling and ten worst-selling products across the chain."""
    return top_and_bottom_products(read_transactions(spark, data_dir))


def department_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales subtotals for drilling down from the chain to site, department and category."""
    return sales_rollup(read_transactions(spark, data_dir))


def top_seller_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that stay in a site's daily top ten for two or more consecutive days."""
    return streaks_at_the_top(read_transactions(spark, data_dir))


def upc_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the chain's products by revenue and classify them as A, B or C to guide stocking decisions."""
    return abc_classification(read_transactions(spark, data_dir))
