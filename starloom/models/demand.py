"""Forecast monthly demand per market and category.

A single market-category series is too sparse to estimate its own trend and seasonality. Instead, one baseline curve is
fitted to the monthly totals, each category's seasonality is adjusted as far as its volume justifies, and each series is
scaled by its share of historical demand.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_index
from starloom.functions.money import sum_quantity
from starloom.operators.lookup import Lookup, join_lookups
from starloom.retail.model import parse_line_date
from starloom.sources.scratch import materialize

_SERIES_KEYS = ["market", "category"]
_MONTHS_PER_YEAR = 12
# Number of units at which a category's own seasonal factor has the same weight as the baseline's.
_SEASON_PRIOR_UNITS = 2000.0


def forecast_demand(
    lines: DataFrame, first_month: date, history_months: int, horizon: int
) -> DataFrame:
    """Return ``forecast_units`` and ``actual_units`` for the ``horizon`` months after the history window."""
    step = (
        month_index(parse_line_date("order_date")) - month_index(F.lit(first_month))
    ).alias("step")
    monthly_units = materialize(
        lines.dropna(subset=_SERIES_KEYS)
        .groupBy(*_SERIES_KEYS, step)
        .agg(F.zeroifnull(sum_quantity("quantity")).alias("units"))
    )
    history = monthly_units.where(F.col("step").between(0, history_months - 1))
    # Safe to collect: only one row per month of history.
    totals = dict(history.groupBy("step").sum("units").collect())
    baseline = _fit_baseline_curve(
        np.array(
            [max(totals.get(month, 0), 0) for month in range(history_months)], float
        ),
        horizon,
    )

    series_levels = history.groupBy(*_SERIES_KEYS).agg(
        F.greatest(F.sum("units"), F.lit(0)).alias("level")
    )
    seasonal_lookup = Lookup(
        _fit_seasonal_factors(history, baseline[:history_months]),
        ["category"],
        ["adjustments"],
    )
    future_steps = F.sequence(
        F.lit(history_months), F.lit(history_months + horizon - 1)
    )
    forecast = (
        F.col("level")
        * F.get(F.lit(baseline.tolist()), "step")
        * F.get("adjustments", F.col("step") % _MONTHS_PER_YEAR)
    )
    return (
        join_lookups(series_levels, seasonal_lookup)
        .withColumn("step", F.explode(future_steps))
        .join(monthly_units, [*_SERIES_KEYS, "step"], "left")
        .select(
            *_SERIES_KEYS,
            F.add_months(F.lit(first_month.replace(day=1)), "step").alias(
                "month_start"
            ),
            F.zeroifnull("units").try_cast("long").alias("actual_units"),
            forecast.alias("forecast_units"),
        )
    )


def _fit_seasonal_factors(history: DataFrame, baseline: np.ndarray) -> DataFrame:
    """Return twelve factors per category: the smoothed ratio of observed to baseline units in each calendar month."""

    def seasonal_factor(month: int) -> Column:
        observed = F.sum(
            F.when(F.col("step") % _MONTHS_PER_YEAR == month, F.col("units"))
        )
        expected = F.sum("units") * float(baseline[month::_MONTHS_PER_YEAR].sum())
        return _smooth_with_prior(observed) / _smooth_with_prior(expected)

    return history.groupBy("category").agg(
        F.array(*map(seasonal_factor, range(_MONTHS_PER_YEAR))).alias("adjustments")
    )


def _smooth_with_prior(units: Column) -> Column:
    return F.greatest(units, F.lit(0)) + _SEASON_PRIOR_UNITS


def _fit_baseline_curve(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Fit a linear trend with multiplicative monthly seasonality.

    The curve covers both the history and the horizon, and is normalized to sum to 1 over the history.
    """
    history_months = len(totals)
    steps = np.arange(len(totals) + horizon)
    if history_months < 2 * _MONTHS_PER_YEAR or not totals.any():
        return np.full(len(steps), 1 / history_months)
    # Fit the trend to a 12-month moving average, which removes seasonality.
    moving_avg = np.convolve(
        totals, np.full(_MONTHS_PER_YEAR, 1 / _MONTHS_PER_YEAR), "valid"
    )
    trend_coeffs = np.polyfit(
        np.arange(len(moving_avg)) + (_MONTHS_PER_YEAR - 1) / 2, moving_avg, 1
    )
    trend = np.maximum(np.polyval(trend_coeffs, steps), totals.mean() / 100)
    factors = np.array(
        [
            totals[month::_MONTHS_PER_YEAR].sum()
            / trend[month:history_months:_MONTHS_PER_YEAR].sum()
            for month in range(_MONTHS_PER_YEAR)
        ]
    )
    curve = trend * factors[steps % _MONTHS_PER_YEAR]
    return curve / curve[:history_months].sum()
