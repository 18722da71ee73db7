"""Segmentation of card customers by visit frequency, fuel purchase share and basket size."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, avg, col, count, count_if, lit

from tillroll.analytics.customers import card_sales
from tillroll.functions.tickets import FUEL_LINE_TYPE
from tillroll.operators.least_squares import compute_moments
from tillroll.operators.lines import item_count, line_field_array
from tillroll.runtime import materialize
from tillroll.sources.tables import read_transactions

DEFAULT_SEGMENTS = 5
_MAX_INITIALISATIONS = 5
_FEATURE_EXPRESSIONS = {
    "frequency": "ln(n_docs)",
    "fuel": "fuel_share",
    "basket": "log1p(avg_lines)",
}


def build_customer_features(documents: DataFrame) -> DataFrame:
    """Compute each customer's ticket count, share of tickets with fuel and mean number of item lines."""
    has_fuel = array_contains(line_field_array("line_type"), FUEL_LINE_TYPE)
    return (
        card_sales(documents)
        .groupBy("CustCardNumber")
        .agg(
            count("*").alias("n_docs"),
            (count_if(has_fuel) / count("*")).alias("fuel_share"),
            avg(item_count()).alias("avg_lines"),
        )
    )


def segment_customers(
    customers: DataFrame, n_segments: int = DEFAULT_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign each customer a `segment` using k-means on standardised features.

    Many customers have identical features, so k-means runs on the distinct points weighted by customer count.
    This optimises the same objective on a fraction of the rows.
    """
    customers = materialize(customers)
    features_df = customers.withColumns(
        {name: F.expr(expr) for name, expr in _FEATURE_EXPRESSIONS.items()}
    )
    moments = compute_moments(features_df, list(_FEATURE_EXPRESSIONS))
    if moments is None:
        return customers.withColumn("segment", lit(0))

    stddevs = moments.spread(list(_FEATURE_EXPRESSIONS))
    standardised = {
        name: (col(name) - float(mean)) * float(1 / stddev if stddev else 0)
        for name, mean, stddev in zip(_FEATURE_EXPRESSIONS, moments.means, stddevs)
    }
    assembler = VectorAssembler(
        inputCols=list(_FEATURE_EXPRESSIONS), outputCol="features"
    )
    features_df = features_df.withColumns(standardised)
    points = materialize(
        features_df.groupBy(*_FEATURE_EXPRESSIONS).agg(count("*").alias("customers"))
    )
    total_sum_of_squares = moments.n * int((stddevs > 0).sum())
    model = _fit_best_kmeans(
        assembler.transform(points), n_segments, seed, total_sum_of_squares
    )
    return model.transform(assembler.transform(features_df)).select(
        *customers.columns, "segment"
    )


def _fit_best_kmeans(
    points: DataFrame, n_segments: int, seed: int, total_sum_of_squares: float
) -> KMeansModel:
    """Fit k-means with restarts to avoid poor local optima, and return the best model.

    Stop early if the fit is exact, or if no cluster is empty and at least half of the variance is explained.
    """
    candidates = []
    for attempt in range(_MAX_INITIALISATIONS):
        # Only the row solver handles fewer distinct points than clusters.
        k_means = KMeans(
            k=n_segments,
            seed=seed + attempt,
            maxIter=200,
            solver="row",
            weightCol="customers",
            predictionCol="segment",
        )
        model = k_means.fit(points)
        n_empty_clusters = n_segments - sum(map(bool, model.summary.clusterSizes))
        cost = model.summary.trainingCost
        candidates.append((n_empty_clusters, cost, attempt, model))
        is_exact_fit = cost <= 1e-12 * total_sum_of_squares
        if is_exact_fit or (not n_empty_clusters and cost <= total_sum_of_squares / 2):
            break
    return min(candidates)[-1]


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster card customers into five segments and return each customer's features and segment."""
    return segment_customers(
        build_customer_features(read_transactions(spark, data_dir))
    )
