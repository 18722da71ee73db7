"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, from_json, lit, replace, when

from tests.support.builders import make_document, make_df, make_item_line, make_payment
from tillroll.analytics import sketches


def _assert_close_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(0.05 * exact, 3)


def _assert_close_percentiles(row, values) -> None:
    values = np.asarray(values)
    assert row.n_values == len(values)
    for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert estimate in values
        assert np.sum(values < estimate) <= (quantile + 0.002) * len(values) + 1
        assert np.sum(values <= estimate) >= (quantile - 0.002) * len(values) - 1


def _assert_frequent_products(estimates, exact_counts: Counter) -> None:
    total = exact_counts.total()
    reported_upcs = {row.UPCNum for row in estimates}
    assert len(reported_upcs) == len(estimates)
    assert {
        product for product, n in exact_counts.items() if n >= 0.005 * total
    } <= reported_upcs
    for row in estimates:
        assert row.month_lines == total
        assert exact_counts[row.UPCNum] >= 0.004 * total
        assert abs(row.est_lines - exact_counts[row.UPCNum]) <= 0.001 * total


@pytest.fixture(scope="module")
def many_documents(spark):
    """Build documents with far more distinct accounts, totals and products than a sketch can hold."""
    template = lit(
        make_df(
            spark,
            [
                make_document(
                    items=[make_item_line("?")], pays=[make_payment("DEBIT", "?")]
                )
            ],
        )
        .toJSON()
        .first()
    )
    skewed_key = when(col("id") % 3 == 0, col("id") % 90).otherwise(col("id"))
    schema = make_df(spark, []).schema
    return (
        spark.range(60_000, numPartitions=6)
        .select(
            from_json(
                replace(template, lit("?"), skewed_key.cast("string")), schema
            ).alias("row"),
            "id",
        )
        .select("row.*", "id")
        .withColumn(
            "trans",
            col("trans").withField("trValue.trTotWTax", col("id").cast("double")),
        )
    )


SKEWED_COUNTS = Counter(str(n % 90 if n % 3 == 0 else n) for n in range(60_000))


def test_distinct_customers(spark, data_dir, defined):
    accounts = defaultdict(set)
    card_payments = defined("payment_rows").filter(
        "CustCardNumber IS NOT NULL AND real_day IS NOT NULL"
    )
    for site, day, account in card_payments.select(
        "site_id, real_day, CustCardNumber"
    ).fetchall():
        accounts[site, day].add(account)
        accounts[None, day].add(account)

    estimates = {
        (row.site_id, row.Date): row
        for row in sketches.approx_distinct_customers(spark, data_dir).collect()
    }

    assert estimates.keys() == {(site, str(day)) for site, day in accounts}
    for (site, day), daily_accounts in accounts.items():
        trailing_accounts = [
            seen
            for (other_site, other_day), seen in accounts.items()
            if other_site == site and 0 <= (day - other_day).days < 28
        ]
        _assert_close_count(
            estimates[site, str(day)].customers_day, len(daily_accounts)
        )
        _assert_close_count(
            estimates[site, str(day)].customers_28d,
            len(set().union(*trailing_accounts)),
        )


def test_percentiles(spark, data_dir, defined):
    values = defaultdict(list)
    for site, *measure_values in (
        defined("ticket_rows").select("site_id, WaitTime, Total").fetchall()
    ):
        for measure, value in zip(("wait", "amount"), measure_values):
            if value is not None:
                values[site, measure].append(value)
                values[None, measure].append(value)

    estimates = sketches.approx_wait_percentiles(spark, data_dir).collect()

    assert Counter((row.site_id, row.measure) for row in estimates) == Counter(
        values.keys()
    )
    for row in estimates:
        _assert_close_percentiles(row, values[row.site_id, row.measure])


def test_frequent_products(spark, data_dir, defined):
    exact_counts = defaultdict(Counter)
    sale_lines = defined("item_rows").filter(
        "is_sale AND real_day IS NOT NULL AND UPCNum IS NOT NULL"
    )
    for month, product in sale_lines.select('"Date"[:7], UPCNum').fetchall():
        exact_counts[month][product] += 1

    estimates = sketches.approx_frequent_upcs(spark, data_dir).collect()

    for month, counts in exact_counts.items():
        _assert_frequent_products(
            [row for row in estimates if row.sale_month == month], counts
        )


def test_error_bounds_hold_beyond_sketch_capacity(many_documents):
    _assert_close_count(
        sketches.distinct_customers(many_documents).first().customers_28d,
        len(SKEWED_COUNTS),
    )
    amounts = sketches.wait_and_amount_percentiles(many_documents).filter(
        "measure = 'amount' AND site_id IS NULL"
    )
    _assert_close_percentiles(amounts.first(), range(60_000))
    _assert_frequent_products(
        sketches.frequent_products(many_documents).collect(), SKEWED_COUNTS
    )
