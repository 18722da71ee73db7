"""One-week forecast of daily quantities per site and department.

A forecast is the series level times a chain-wide weekday factor. The level is an exponentially weighted mean
of the full history, with the half-life selected by backtesting on the last observed week.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    try_divide,
    when,
)

from tillroll.functions.amounts import sum_or_zero
from tillroll.functions.tickets import is_sale
from tillroll.operators.lines import item_lines
from tillroll.operators.timing import with_day
from tillroll.runtime import materialize
from tillroll.sources.tables import read_transactions

DAYS_PER_WEEK = 7
BASELINE_DAYS = 4 * DAYS_PER_WEEK
HALF_LIVES = (14, 28, 56, 112)

_SERIES_KEYS = ["site_id", "DeptNum"]


def aggregate_daily_quantities(documents: DataFrame, first_day: date) -> DataFrame:
    """Sum quantity by series and `offset` (days since `first_day`), up to the end of the forecast week."""
    return (
        item_lines(documents)
        .filter(is_sale() & col("DeptNum").isNotNull())
        .groupBy(*_SERIES_KEYS, "Date")
        .agg(sum_or_zero("Qty").alias("quantity"))
        .transform(with_day)
        .select(
            *_SERIES_KEYS, datediff("day", lit(first_day)).alias("offset"), "quantity"
        )
        .filter(col("offset") < DAYS_PER_WEEK)
    )


def with_demand(
    daily: DataFrame, spike_factor: float, min_selling_days: int
) -> DataFrame:
    """Add the training target `demand`: the quantity with outliers clipped.

    Values beyond `spike_factor` times the series' selling-day median indicate bulk orders or resent tickets. A series
    with fewer than `min_selling_days` selling days is indistinguishable from such a spike and gets zero demand.
    """
    quantity = col("quantity")
    window = Window.partitionBy(*_SERIES_KEYS)
    past_sales = when(
        (col("offset") < 0) & (quantity > 0) & (quantity < float("inf")), quantity
    )
    median = when(
        count(past_sales).over(window) >= min_selling_days,
        percentile_approx(past_sales, 0.5).over(window),
    )
    limit = coalesce(spike_factor * median, lit(0.0))
    return daily.withColumn("demand", greatest(-limit, least(quantity, limit)))


def _decay_weight(half_life: int) -> Column:
    return F.pow(2.0, col("offset") / half_life)


class WeekdaySeasonality:
    """Chain-wide weighted trading-day counts and seasonal factors (relative to the average day) per weekday.

    The full history is aggregated by weekday and a last-week flag, so at most 14 rows are collected.
    """

    def __init__(self, daily: DataFrame, half_lives: Sequence[int]):
        daily_totals = (
            daily.filter("offset < 0")
            .groupBy("offset")
            .agg(greatest(F.sum("demand"), lit(0.0)).alias("sold"))
        )
        weekday = pmod("offset", lit(DAYS_PER_WEEK))
        last_week_flag = (col("offset") >= -DAYS_PER_WEEK).cast("int")
        sums = [
            F.sum(col("sold") * _decay_weight(max(half_lives))),
            *(F.sum(_decay_weight(half_life)) for half_life in half_lives),
        ]
        totals = np.zeros((len(sums), 2, DAYS_PER_WEEK))
        for day, is_last_week, *values in (
            daily_totals.groupBy(weekday, last_week_flag).agg(*sums).collect()
        ):
            totals[:, is_last_week, day] = values
        self._traded = dict(zip(half_lives, totals[1:]))

        demand = totals[0].sum(axis=0)
        day_weights = self._traded[max(half_lives)].sum(axis=0)
        relative_demand = (
            demand * day_weights.sum() / demand.sum() if demand.any() else day_weights
        )
        # Additive smoothing: half an average day per weekday shrinks factors based on little data towards 1.
        self.factors = (relative_demand + 0.5) / (day_weights + 0.5)

    def factor(self) -> Column:
        """Return the seasonal factor for the row's `offset`."""
        return lit(self.factors)[pmod("offset", lit(DAYS_PER_WEEK))]

    def level(self, half_life: int, with_last_week: bool) -> Column:
        """Return an aggregate expression for a series' seasonally adjusted level, with or without the last week."""
        earlier_weights, last_week_weights = self._traded[half_life]
        exposure = (earlier_weights + last_week_weights * with_last_week) @ self.factors
        weighted_demand = when(
            col("offset") < (0 if with_last_week else -DAYS_PER_WEEK),
            _decay_weight(half_life) * col("demand"),
        )
        return greatest(
            try_divide(F.sum(weighted_demand), lit(float(exposure))), lit(0.0)
        )


def select_best_half_life(
    daily: DataFrame, seasonality: WeekdaySeasonality, half_lives: Sequence[int]
) -> int:
    """Return the half-life with the lowest squared error on the last observed week, evaluating all in one pass."""
    cross_term = sum_or_zero(
        when(
            col("offset").between(-DAYS_PER_WEEK, -1),
            seasonality.factor() * col("demand"),
        )
    )
    sum_squared_factors = float(np.sum(seasonality.factors**2))
    # The squared error expands to these terms plus the squared actuals, which are the same for all candidates.
    errors = {}
    for half_life in half_lives:
        level = seasonality.level(half_life, with_last_week=False)
        errors[f"error_{half_life}"] = level * (
            level * sum_squared_factors - 2 * cross_term
        )
    series_errors = (
        daily.filter("offset < 0")
        .groupBy(*_SERIES_KEYS)
        .agg(*(error.alias(name) for name, error in errors.items()))
    )
    return half_lives[np.argmin(series_errors.agg(*map(sum_or_zero, errors)).first())]


def forecast_week(
    documents: DataFrame,
    first_day: date,
    half_lives: Sequence[int] = HALF_LIVES,
    spike_factor: float = 10,
    min_selling_days: int = 2,
) -> DataFrame:
    """Return the daily actual, 28-day mean baseline and forecast per series for the week starting on `first_day`.

    The forecast uses all history strictly before `first_day`. `half_lives` lists the candidate half-lives in days;
    see `with_demand` for the remaining parameters.
    """
    daily = materialize(
        with_demand(
            aggregate_daily_quantities(documents, first_day),
            spike_factor,
            min_selling_days,
        )
    )
    seasonality = WeekdaySeasonality(daily, half_lives)
    offset = col("offset")

    def sum_quantity_between(start: int, end: int) -> Column:
        return sum_or_zero(when(offset.between(start, end), col("quantity")))

    series = daily.groupBy(*_SERIES_KEYS).agg(
        F.min("offset").alias("first_offset"),
        array(*(sum_quantity_between(day, day) for day in range(DAYS_PER_WEEK))).alias(
            "week"
        ),
        (sum_quantity_between(-BASELINE_DAYS, -1) / BASELINE_DAYS).alias("baseline"),
        seasonality.level(
            select_best_half_life(daily, seasonality, half_lives), with_last_week=True
        ).alias("level"),
    )
    return (
        series.filter("first_offset < 0")
        .select("*", posexplode("week").alias("offset", "actual"))
        .select(
            *_SERIES_KEYS,
            date_add(lit(first_day), offset).cast("string").alias("Date"),
            "actual",
            "baseline",
            (col("level") * seasonality.factor()).alias("forecast"),
        )
    )


def department_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: str = "2024-04-01"
) -> DataFrame:
    """Forecast a week of daily quantities per site and department, alongside actuals and a mean baseline."""
    return forecast_week(
        read_transactions(spark, data_dir), date.fromisoformat(first_day)
    )
