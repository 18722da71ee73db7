"""Validate the models against NumPy reference implementations and holdout data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.builders import make_document, make_df, make_item_line, make_payment
from tests.support.compare import assert_same_rows
from tillroll.definitions import build_query
from tillroll.functions.dates import WEEKDAYS
from tillroll.models import (
    assessment,
    forecast,
    observations,
    quantity,
    robust,
    segments,
    waits,
)
from tillroll.models.observations import FEATURES
from tillroll.runtime import create_small_dataframe
from tillroll.schema import DEMAND_HISTORY_SCHEMA
from tillroll.sources.tables import read_transactions

FEATURE_COLUMNS = list(FEATURES)


def _with_day_numbers(pdf: pd.DataFrame) -> pd.DataFrame:
    counts = pdf.Day.value_counts()
    ranked_days = sorted(counts.index, key=lambda day: (-counts[day], day))
    return pdf.assign(
        DayVal=pdf.Day.map({day: float(index) for index, day in enumerate(ranked_days)})
    )


def _design_matrix(pdf: pd.DataFrame, columns=FEATURE_COLUMNS) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf)), pdf[columns].to_numpy(float)])


def _fit_least_squares(
    pdf: pd.DataFrame, columns=FEATURE_COLUMNS, label="QtySold"
) -> np.ndarray:
    return np.linalg.lstsq(_design_matrix(pdf, columns), pdf[label].to_numpy(float))[0]


def _residuals(pdf: pd.DataFrame, weights, columns=FEATURE_COLUMNS) -> np.ndarray:
    return pdf.QtySold.to_numpy(float) - _design_matrix(pdf, columns) @ weights


def _is_about_a_tenth(holdout_mask: pd.Series) -> bool:
    return abs(holdout_mask.sum() - len(holdout_mask) / 10) <= 1.5 * math.sqrt(
        len(holdout_mask)
    )


def _make_history_df(spark, rows):
    """Observations from (QtySold, Discount, TotCustCount, Day, IndoorCustCount)."""
    return create_small_dataframe(
        spark,
        [(row_id, "east", *row) for row_id, row in enumerate(rows)],
        DEMAND_HISTORY_SCHEMA,
    )


@pytest.fixture(scope="module")
def history(duck) -> pd.DataFrame:
    return duck.table("demand_history").df()


@pytest.fixture(scope="module")
def known(history) -> pd.DataFrame:
    return _with_day_numbers(history.dropna())


def test_training_set(spark, data_dir, known):
    training_df = observations.demand_training_set(spark, data_dir)

    expected = zip(
        known.row_id,
        known.Day,
        known.QtySold,
        known[FEATURE_COLUMNS].to_numpy(float).tolist(),
    )
    assert sorted(
        map(tuple, training_df.select("row_id", "Day", "label", "features").collect())
    ) == sorted(expected)
    assert _is_about_a_tenth(training_df.toPandas().held_out)


@pytest.mark.parametrize("common_labels", [0, 1, 10])
def test_day_index_is_independent_of_broadcast_label_count(spark, common_labels):
    def make_labels_df(*labels):
        return create_small_dataframe(
            spark, [(label,) for label in labels], "Day string"
        )

    day_index = observations.build_day_index(
        make_labels_df("Sunday", "Sunday", "monday", "Monday"), common_labels
    )
    indexed_df = observations.with_day_index(
        make_labels_df("Sunday", "Monday", "monday", "never", None),
        day_index,
        common_labels,
    )

    assert_same_rows(
        indexed_df,
        [("Sunday", 0), ("Monday", 1), ("monday", 2), ("never", None), (None, None)],
    )


def test_holdout_split_is_deterministic_per_row_and_seed(spark):
    def get_holdout_ids(df, seed):
        return {
            row.id for row in df.where(observations.is_held_out(["id"], seed)).collect()
        }

    holdout_ids = get_holdout_ids(spark.range(1_000), seed=1)

    assert get_holdout_ids(spark.range(499, -1, -1, 3), seed=1) == {
        row_id for row_id in holdout_ids if row_id < 500
    }
    assert get_holdout_ids(spark.range(1_000), seed=2) != holdout_ids


def test_regression_run_fits_on_training_rows_only(spark, data_dir, defined):
    lines = _with_day_numbers(
        defined("demand_sheets_load").filter("status = 'accepted'").df()
    )

    result = quantity.quantity_regression_run(spark, data_dir).toPandas()

    lines = lines.merge(result, on=["sheet_id", "line_no"], how="outer", validate="1:1")
    train_pdf = lines[~lines.held_out]
    holdout_pdf = lines[lines.held_out]
    assert _is_about_a_tenth(lines.held_out)
    assert np.array_equal(
        np.stack(lines.features), lines[FEATURE_COLUMNS].to_numpy(float)
    )
    assert (lines.label == lines.QtySold).all()
    assert train_pdf.prediction.isna().all()
    assert holdout_pdf.prediction.to_numpy() == pytest.approx(
        _design_matrix(holdout_pdf) @ _fit_least_squares(train_pdf), rel=1e-7
    )


def test_scoring_with_saved_model(spark, data_dir, history, known):
    weights = _fit_least_squares(known)
    day_index = dict(zip(known.Day, known.DayVal))
    expected = []
    for row in history[history.QtySold.isna()].itertuples():
        if pd.isna(
            [row.Discount, row.TotCustCount, row.Day, row.IndoorCustCount]
        ).any():
            outcome = ("missing_feature", None)
        elif row.Day not in day_index:
            outcome = ("unseen_day", None)
        else:
            features = [
                row.Discount,
                row.TotCustCount,
                day_index[row.Day],
                row.IndoorCustCount,
            ]
            outcome = ("scored", weights @ [1, *features])
        expected.append((row.row_id, row.site_id, *outcome))

    assert_same_rows(
        quantity.quantity_model_scoring(spark, data_dir), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(3 + 2 * n, 0.0, n, "Monday", 2 * n) for n in range(8)],
        [(5, 1.0, 10, "Monday", 4), (9, 2.0, 30, "Sunday", 5)],
        [(7, float(n), n * n, "Monday", 3) for n in range(8)],
        [(7, 1.0, 2, "Monday", 3)],
    ],
    ids=["dependent features", "fewer rows than weights", "constant label", "one row"],
)
def test_model_fits_rank_deficient_data(spark, rows):
    train_df = _make_history_df(spark, rows)

    model = quantity.QuantityModel.train(
        train_df, observations.build_day_index(train_df)
    )

    assert (
        model.predict(train_df)
        .agg(F.max(F.abs(col("prediction") - col("QtySold"))))
        .first()[0]
        < 1e-6
    )


def test_coefficients_and_standard_errors(spark, data_dir, known):
    weights = _fit_least_squares(known)
    design = _design_matrix(known)
    n = len(known)
    squared_error = np.sum(_residuals(known, weights) ** 2)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * squared_error / (n - 5)
    )
    metrics = (
        n,
        math.sqrt(squared_error / n),
        1 - squared_error / n / known.QtySold.to_numpy(float).var(),
    )

    expected = [
        (*term, *metrics) for term in zip(["intercept", *FEATURES], weights, std_errors)
    ]
    assert_same_rows(
        assessment.quantity_model_fit(spark, data_dir), expected, tolerance=1e-7
    )


def test_coefficient_table_is_empty_for_rank_deficient_data(spark):
    zero_discount_rows = [(n * n, 0.0, n, WEEKDAYS[n % 3], n % 4) for n in range(20)]

    assert assessment.build_coefficient_table(
        _make_history_df(spark, zero_discount_rows)
    ).isEmpty()


def test_fits_one_model_per_site(spark, data_dir, history, known):
    expected = []
    for site in history.site_id.unique():
        site_pdf = known[known.site_id == site]
        fit_stats = [None] * 6
        if len(site_pdf) >= 10 and np.linalg.matrix_rank(_design_matrix(site_pdf)) == 5:
            weights = _fit_least_squares(site_pdf)
            fit_stats = [
                *weights,
                math.sqrt(np.mean(_residuals(site_pdf, weights) ** 2)),
            ]
        expected.append((site, len(site_pdf), *fit_stats))

    assert_same_rows(
        assessment.quantity_model_per_site(spark, data_dir), expected, tolerance=1e-7
    )


def test_cross_validation(spark, data_dir, known):
    pdf = known.assign(
        fold=known.row_id % 10, **{day: known.Day == day for day in WEEKDAYS}
    )
    day_effect_columns = ["Discount", "TotCustCount", "IndoorCustCount", *WEEKDAYS[1:]]
    expected = []
    for model, columns in {
        "mean": [],
        "day_index": FEATURE_COLUMNS,
        "day_effects": day_effect_columns,
    }.items():
        for fold, test_pdf in pdf.groupby("fold"):
            errors = _residuals(
                test_pdf, _fit_least_squares(pdf[pdf.fold != fold], columns), columns
            )
            expected.append(
                (
                    model,
                    fold,
                    len(test_pdf),
                    math.sqrt(np.mean(errors**2)),
                    np.mean(np.abs(errors)),
                )
            )

    assert_same_rows(
        assessment.quantity_model_cross_validation(spark, data_dir),
        expected,
        tolerance=1e-7,
    )


def _huber_loss(pdf, weights, sigma) -> float:
    z = np.abs(_residuals(pdf, weights)) / sigma
    return np.mean(sigma * (1 + np.where(z <= 1.35, z * z, 2.7 * z - 1.8225)))


def _min_huber_loss(pdf) -> float:
    """Compute the minimum Huber loss by iteratively reweighted least squares, run well past convergence."""
    weights, sigma = _fit_least_squares(pdf), 1.0
    for _ in range(1_000):
        residuals = _residuals(pdf, weights)
        sigma = max(
            math.sqrt(np.mean(np.minimum(residuals**2, (1.35 * sigma) ** 2))), 1e-10
        )
        sqrt_row_weights = np.sqrt(
            1.35 * sigma / np.maximum(np.abs(residuals), 1.35 * sigma)
        )
        weights = np.linalg.lstsq(
            _design_matrix(pdf) * sqrt_row_weights[:, None],
            pdf.QtySold.to_numpy(float) * sqrt_row_weights,
        )[0]
    return _huber_loss(pdf, weights, sigma)


def _assert_min_huber_loss(fit_df, pdf):
    n_rows, *weights, sigma, loss = fit_df.first()
    assert n_rows == len(pdf)
    assert sigma > 0
    assert loss == pytest.approx(_huber_loss(pdf, weights, sigma), rel=1e-9)
    assert loss <= _min_huber_loss(pdf) * (1 + 1e-5)


def test_robust_fit_minimizes_huber_loss(spark, data_dir, known):
    _assert_min_huber_loss(robust.robust_quantity_fit(spark, data_dir), known)


def test_robust_fit_handles_extreme_outlier_and_constant_feature(spark):
    rows = [
        (20 + 2 * n + n * n % 7, 0.0, n, WEEKDAYS[n % 3], n % 11) for n in range(200)
    ]
    history_df = _make_history_df(spark, [*rows, (2_000_000_000, 0.0, 5, "Monday", 3)])

    _assert_min_huber_loss(
        robust.fit_huber_regression(history_df),
        _with_day_numbers(history_df.toPandas()),
    )


def test_adjusted_wait_times(spark, data_dir, defined):
    tickets_pdf = (
        defined("ticket_rows")
        .filter("CashierName IS NOT NULL AND WaitTime >= 0")
        .select(
            "site_id, CashierName, WaitTime, coalesce(len(items), 0) AS a, coalesce(len(payments), 0) AS b"
        )
        .df()
    )
    tickets_pdf["fitted"] = _design_matrix(
        tickets_pdf, ["a", "b"]
    ) @ _fit_least_squares(tickets_pdf, ["a", "b"], "WaitTime")

    expected = [
        (
            *cashier_key,
            len(group),
            group.WaitTime.mean(),
            group.fitted.mean(),
            group.WaitTime.mean() / group.fitted.mean(),
        )
        for cashier_key, group in tickets_pdf.groupby(["site_id", "CashierName"])
    ]
    assert_same_rows(
        waits.cashier_adjusted_wait(spark, data_dir), expected, tolerance=1e-7
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, data_dir, defined):
    has_fuel = "coalesce(list_contains([line.type FOR line IN items], 'postFuel'), false)::INTEGER"
    expected_features = (
        defined("ticket_rows")
        .filter("is_sale AND customer_account IS NOT NULL")
        .aggregate(
            f"customer_account, count(*), avg({has_fuel}), avg(coalesce(len(items), 0))"
        )
    )

    customers = segments.customer_segments(spark, data_dir).toPandas()

    assert_same_rows(
        customers.drop(columns="segment").itertuples(index=False),
        expected_features.fetchall(),
    )
    points = np.column_stack(
        [np.log(customers.n_docs), customers.fuel_share, np.log1p(customers.avg_lines)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.stack(
        [points[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.sum((points[:, None] - centroids) ** 2, axis=2)
    assert set(customers.segment) == set(range(5))
    assert np.mean(distances.argmin(axis=1) == customers.segment) >= 0.98
    assert (
        distances[np.arange(len(points)), customers.segment].sum()
        <= np.sum(points**2) / 2
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_customer_profiles_get_one_segment_each(spark, kinds):
    basket_sizes = [0] * 30 + list(range(kinds))
    sales = [
        make_document(
            items=[make_item_line("A")] * size,
            pays=[make_payment("DEBIT", f"card {i}")],
        )
        for i, size in enumerate(basket_sizes)
    ]

    customers = segments.segment_customers(
        segments.build_customer_features(make_df(spark, sales))
    ).toPandas()

    assert len(customers) == len(basket_sizes)
    assert (
        customers.segment.nunique()
        == len(customers.groupby(["avg_lines", "segment"]))
        == kinds
    )


def test_forecast_beats_mean_baseline_on_holdout_week(spark, data_dir, duck):
    expected = duck.sql(f"""
        WITH sold AS (FROM ({build_query("item_rows")}) WHERE is_sale AND DeptNum IS NOT NULL)
        SELECT
            site_id, DeptNum, (DATE '2024-04-01' + ahead::INTEGER)::VARCHAR,
            coalesce(sum(Qty) FILTER (real_day - DATE '2024-04-01' = ahead), 0),
            coalesce(sum(Qty) FILTER (real_day BETWEEN '2024-03-04' AND '2024-03-31'), 0) / 28
        FROM sold, range(7) AS week (ahead)
        GROUP BY site_id, DeptNum, ahead
        HAVING min(real_day) < '2024-04-01'
    """)

    forecast_pdf = forecast.department_demand_forecast(spark, data_dir).toPandas()

    assert_same_rows(
        forecast_pdf.drop(columns="forecast").itertuples(index=False),
        expected.fetchall(),
    )
    assert (forecast_pdf.forecast >= 0).all() and np.isfinite(
        forecast_pdf.forecast
    ).all()
    assert np.sum((forecast_pdf.forecast - forecast_pdf.actual) ** 2) < np.sum(
        (forecast_pdf.baseline - forecast_pdf.actual) ** 2
    )


def test_forecast_does_not_leak_future_data(spark, data_dir):
    documents = read_transactions(spark, data_dir)

    with_future_df, without_future_df = (
        forecast.forecast_week(df, date(2024, 3, 25)).drop("actual")
        for df in (documents, documents.where("trans.trHeader.date < '2024-03-25'"))
    )

    assert_same_rows(with_future_df, without_future_df)


def test_forecast_uses_history_regardless_of_age(spark):
    old_sales = [
        make_document(
            str(date(2024, 1, 20) - timedelta(days_back)),
            items=[make_item_line("A", 5.0)],
        )
        for days_back in range(140)
    ]

    forecast_df = forecast.forecast_week(make_df(spark, old_sales), date(2024, 4, 1))

    assert_same_rows(forecast_df.select("baseline", "forecast"), 7 * [(0.0, 5.0)])


def test_forecast_is_robust_to_spike_from_resent_tickets(spark):
    steady_sales = [
        make_document(f"2024-03-{day:02}", items=[make_item_line("A", 5.0)])
        for day in range(1, 32)
    ]
    spike = make_document(
        "2024-02-20",
        items=[make_item_line("A", 1e6), make_item_line("B", 1e6, dept=("2", "Rare"))],
    )

    forecast_pdf = forecast.forecast_week(
        make_df(spark, [*steady_sales, spike]), date(2024, 4, 1)
    ).toPandas()

    assert forecast_pdf[forecast_pdf.DeptNum == "1"].forecast.mean() == pytest.approx(
        5, rel=0.3
    )
    assert (forecast_pdf[forecast_pdf.DeptNum == "2"].forecast == 0).all()
