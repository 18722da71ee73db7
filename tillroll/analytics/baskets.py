"""Market basket analysis: product pair affinity and frequent itemsets."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, array_max, col, lit, size, sort_array

from tillroll.functions.tickets import is_sale
from tillroll.operators.lines import line_field_array, select_ticket_fields
from tillroll.operators.pairs import find_frequent_pairs
from tillroll.runtime import materialize, create_small_dataframe
from tillroll.sources.tables import read_transactions

MIN_BASKETS = 5


def build_baskets(documents: DataFrame) -> DataFrame:
    """Return each sale's sorted, distinct product codes as `items`, excluding sales with none."""
    products = line_field_array("UPCNum")
    return (
        select_ticket_fields(documents)
        .filter(is_sale() & array_max(products).isNotNull())
        .select(
            col("doc_id").alias("basket_id"),
            sort_array(array_except(products, lit([None]).cast("array<string>"))).alias(
                "items"
            ),
        )
    )


def pair_affinity(documents: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Compute confidence in both directions and lift for product pairs found in at least `min_baskets` baskets."""
    baskets = materialize(build_baskets(documents))
    n_baskets = baskets.count()
    return find_frequent_pairs(baskets, min_baskets).selectExpr(
        "item_a AS upc_a",
        "item_b AS upc_b",
        "n_both",
        "n_a",
        "n_b",
        "n_both / n_a AS confidence_ab",
        "n_both / n_b AS confidence_ba",
        f"n_both / n_a * {n_baskets} / n_b AS lift",
    )


def frequent_itemsets(
    documents: DataFrame, min_baskets: int = MIN_BASKETS, support_denominator: int = 500
) -> DataFrame:
    """Find all itemsets that occur in at least `min_baskets` baskets with support >= 1 / `support_denominator`.

    Parallel FP-growth compresses the baskets into prefix trees within each task, which avoids enumerating subsets.
    """
    baskets = materialize(build_baskets(documents).select("items"))
    n_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(n_baskets / support_denominator))
    if min_count > n_baskets:
        itemsets = create_small_dataframe(
            documents.sparkSession, [], "items array<string>, freq bigint"
        )
    else:
        # Subtract 0.5 so floating-point error cannot raise the threshold when minSupport is converted back to a count.
        itemsets = (
            FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n_baskets)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        sort_array("items").alias("upcs"),
        size("items").alias("set_size"),
        col("freq").alias("n_baskets"),
        (col("freq") / n_baskets).alias("support"),
    )


def basket_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought on the same ticket, with confidence and lift, to guide placement and promotions."""
    return pair_affinity(read_transactions(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of any size as candidates for product bundles."""
    return frequent_itemsets(read_transactions(spark, data_dir))
