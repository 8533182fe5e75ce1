"""Daily revenue forecast per department: recent level plus trend, with multiplicative weekday seasonality.

The fact table is first aggregated to one row per department and day, so the date range bounds the size of every
later step, including window partitions. All days before the cutoff are used for fitting, weighted by recency.
"""

from datetime import date

from pyspark.sql import DataFrame

from tillbook.functions.measures import sum_or_zero
from tillbook.operators.relational import aggregate
from tillbook.session import materialize

# Use whole weeks so that all weekdays are weighted equally.
LEVEL_WINDOW_DAYS = 28
# Kish's effective sample size of the weighted days.
EFFECTIVE_DAYS = "try_divide(pow(sum(weight), 2), sum(weight * weight))"


def forecast_revenue(
    fact_df: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    half_life_days: float = 728,
    tail_fraction: float = 0.02,
) -> DataFrame:
    """Forecast daily revenue from ``cutoff`` onwards using all earlier days, and return it with the actuals.

    A day's weight in the trend and seasonality fits decays with a half-life of ``half_life_days``.

    Outlier handling keeps a single bulk order from skewing the trend or a weekday factor. A day is an outlier if
    it is more than twice as far from the median as the upper or lower ``tail_fraction`` quantile. Outliers are
    clipped to that bound for the level, and excluded from trend and seasonality. A fraction of 0 disables this.
    """
    daily_df = aggregate(
        fact_df.filter("department_id IS NOT NULL"),
        ["department_id", f"datediff(order_date_key, DATE '{cutoff}') AS day"],
        net=sum_or_zero("net_sales_amount"),
    )
    daily_df = materialize(daily_df.filter(f"day < {horizon_days}"))
    history_df = materialize(
        _gap_filled_history(daily_df, half_life_days, tail_fraction)
    )
    horizon_df = (
        _fit_level_and_trend(history_df)
        .selectExpr("*", f"explode(sequence(0, {horizon_days - 1})) AS day")
        .selectExpr("*", "day % 7 AS weekday")
        .join(_fit_weekday_factors(history_df), ["department_id", "weekday"], "left")
        .join(daily_df, ["department_id", "day"], "left")
    )
    return horizon_df.selectExpr(
        "department_id",
        f"date_add(DATE '{cutoff}', day) AS order_date_key",
        "coalesce(net, 0) AS actual_net",
        "level * greatest(1 + growth * (day - level_day), 0) * coalesce(factor, 1) AS forecast_net",
    )


def _gap_filled_history(
    daily_df: DataFrame, half_life_days: float, tail_fraction: float
) -> DataFrame:
    """Return each department's zero-filled daily net since its first sale, with outliers ``capped``, and weights."""
    first_days_df = aggregate(
        daily_df.filter("day < 0"), ["department_id"], first_day="min(day)"
    )
    quantiles_expr = f"percentile(net, array({tail_fraction}D, 0.5D, {1 - tail_fraction}D), ceil(1e6 * recency))"
    capped_expr = (
        "least(greatest(net, 2 * usual[0] - usual[1]), 2 * usual[2] - usual[1])"
    )
    return (
        first_days_df.selectExpr(
            "department_id", "explode(sequence(first_day, -1)) AS day"
        )
        .join(daily_df, ["department_id", "day"], "left")
        .selectExpr("department_id", "day", "double(coalesce(net, 0)) AS net")
        .selectExpr(
            "*",
            "pmod(day, 7) AS weekday",
            f"pow(2, day / {half_life_days}D) AS recency",
        )
        .selectExpr("*", f"{quantiles_expr} OVER (PARTITION BY department_id) AS usual")
        .selectExpr("*", f"{capped_expr} AS capped")
        .selectExpr(
            "department_id",
            "day",
            "weekday",
            "net",
            "capped",
            "IF(net = capped, recency, 0) AS weight",
        )
    )


def _weighted_mean(expr: str) -> str:
    return f"try_divide(sum(weight * {expr}), sum(weight))"


def _weighted_covariance(x: str, y: str) -> str:
    return (
        f"({_weighted_mean(f'{x} * {y}')} - {_weighted_mean(x)} * {_weighted_mean(y)})"
    )


def _fit_level_and_trend(history_df: DataFrame) -> DataFrame:
    """Estimate the level as the mean of recent weeks, and daily ``growth`` by a linear fit of the full history.

    The slope is shrunk according to its uncertainty, and damped when the history is short.
    """
    fits_df = aggregate(
        history_df,
        ["department_id"],
        level=f"avg(capped) FILTER (WHERE day >= -{LEVEL_WINDOW_DAYS})",
        level_day=f"avg(day) FILTER (WHERE day >= -{LEVEL_WINDOW_DAYS})",
        scale=f"greatest({_weighted_mean('abs(net)')}, avg(abs(net)) FILTER (WHERE day >= -{LEVEL_WINDOW_DAYS} AND weight > 0))",
        slope=f"IF(count_if(weight > 0) > 2, try_divide({_weighted_covariance('net', 'day')}, {_weighted_covariance('day', 'day')}), 0)",
        reverse_slope=f"try_divide({_weighted_covariance('net', 'day')}, {_weighted_covariance('net', 'net')})",
        day_count=EFFECTIVE_DAYS,
    ).selectExpr("*", "least(abs(slope * reverse_slope), 1) AS explained")
    shrinkage_expr = "greatest(1 - try_divide(1 - explained, explained * greatest(day_count - 2, 0)), 0)"
    damping_expr = f"day_count / (day_count + {4 * LEVEL_WINDOW_DAYS})"
    growth_expr = (
        f"coalesce(try_divide(slope, scale) * {shrinkage_expr} * {damping_expr}, 0)"
    )
    return fits_df.selectExpr(
        "department_id", "level", "level_day", f"{growth_expr} AS growth"
    )


def _fit_weekday_factors(history_df: DataFrame) -> DataFrame:
    """Estimate each weekday's net relative to the weekly mean, shrunk towards 1 by the noise share of variance."""
    noise_expr = f"IF({EFFECTIVE_DAYS} > 1.5, abs({_weighted_covariance('net', 'net')}) / ({EFFECTIVE_DAYS} - 1), NULL)"
    weekdays_df = aggregate(
        history_df,
        ["department_id", "weekday"],
        mean=_weighted_mean("net"),
        noise=noise_expr,
    )
    department_window = "OVER (PARTITION BY department_id)"
    shrinkage_expr = f"greatest(1 - try_divide(avg(noise) {department_window}, var_samp(mean) {department_window}), 0)"
    deviation_expr = f"try_divide(mean - avg(mean) {department_window}, avg(abs(mean)) {department_window})"
    return weekdays_df.selectExpr(
        "department_id", "weekday", f"1 + {shrinkage_expr} * {deviation_expr} AS factor"
    )
