"""Cashier wait times, adjusted for ticket size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillroll.operators.least_squares import compute_group_moments, pool_moments
from tillroll.operators.lines import item_count, payment_count, select_ticket_fields
from tillroll.runtime import materialize
from tillroll.sources.tables import read_transactions

_TICKET_SIZE_FEATURES = ["n_items", "n_payments"]


def compute_adjusted_waits(documents: DataFrame) -> DataFrame:
    """Return the mean wait and the wait predicted by a chain-wide regression for each site and cashier."""
    tickets = (
        select_ticket_fields(documents)
        .filter("CashierName IS NOT NULL AND WaitTime >= 0")
        .withColumns({"n_items": item_count(), "n_payments": payment_count()})
    )
    variables = [*_TICKET_SIZE_FEATURES, "WaitTime"]
    cashier_moments = materialize(
        compute_group_moments(tickets, ["site_id", "CashierName"], variables)
    )
    moments = pool_moments(cashier_moments, variables)
    # The model is linear, so a cashier's mean prediction equals the prediction at their mean feature values.
    expected_wait = (
        moments.fit(_TICKET_SIZE_FEATURES, "WaitTime").prediction()
        if moments
        else lit(0.0)
    )
    cashiers = (
        cashier_moments.withColumns(
            {name: col("means")[i] for i, name in enumerate(variables)}
        )
        .withColumn("expected_wait", expected_wait)
        .selectExpr(
            "site_id",
            "CashierName",
            "n AS n_docs",
            "WaitTime AS avg_wait",
            "expected_wait",
        )
    )
    return cashiers.withColumn(
        "wait_ratio",
        expr("CASE WHEN expected_wait > 0 THEN avg_wait / expected_wait END"),
    )


def cashier_adjusted_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cashier's average wait with the wait expected for their ticket sizes."""
    return compute_adjusted_waits(read_transactions(spark, data_dir))
