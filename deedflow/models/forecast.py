"""Forecast funnel metrics using a damped trend and monthly seasonality.

A future year's total is the last observed total plus annual growth, damped over the horizon.
That total is allocated to months by their historical shares. Growth and shares are estimated from
the full history, with exponentially lower weights for older years. Using annual totals keeps the
summer dip from biasing the trend, and a single weak month from distorting the level.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.dates import index_to_key, key_to_index
from deedflow.operators.marts import drop_undated_month
from deedflow.session import create_local_dataframe
from deedflow.storage.scratch import materialize

METRICS = ("compromises", "fees_ht")


def funnel_forecast(
    funnel: DataFrame,
    last_year: int,
    horizon_months: int = 36,
    decay: float = 0.7,
    damping: float = 0.9,
) -> DataFrame:
    """Return ``metric, ym, kind, actual, forecast`` for ``last_year`` and the ``horizon_months`` after it.

    The ``last_year`` rows are the ``backtest``: a forecast from earlier years only, alongside the actuals.
    Each year's weight is ``decay`` times that of the following year.
    """
    history = materialize(
        drop_undated_month(funnel).selectExpr(
            f"{key_to_index('ym')} AS month", *METRICS
        )
    )
    first_year = history.selectExpr(
        f"least(min(month) DIV 12, {last_year - 1})"
    ).first()[0]
    # All training and prediction months for the backtest and the forecast, with each one's training cutoff year.
    calendar = [
        (kind, cutoff_year, month)
        for kind, cutoff_year, horizon in (
            ("backtest", last_year - 1, 12),
            ("forecast", last_year, horizon_months),
        )
        for month in range(first_year * 12, (cutoff_year + 1) * 12 + horizon)
    ]
    stack_args = ", ".join(f"'{name}', double(coalesce({name}, 0))" for name in METRICS)
    series_window = "PARTITION BY metric, kind"
    weighted_sum = "sum(weight * seen)"

    def weighted_mean(expr: str) -> str:
        return f"try_divide(sum(active * {expr}) OVER ({series_window}), sum(active) OVER ({series_window}))"

    covariance = f"{weighted_mean('lag * year_total')} - {weighted_mean('lag')} * {weighted_mean('year_total')}"
    slope = f"try_divide({covariance}, {weighted_mean('lag * lag')} - pow({weighted_mean('lag')}, 2))"
    trend_multiplier = f"aggregate(sequence(1, year - known), 0D, (sum, ahead) -> sum + pow({damping}, ahead))"
    return (
        create_local_dataframe(
            funnel.sparkSession, calendar, "kind STRING, known INT, month INT"
        )
        .join(history, "month", "left")
        .selectExpr(
            "*",
            "month DIV 12 AS year",
            f"stack({len(METRICS)}, {stack_args}) AS (metric, actual)",
        )
        .repartition("metric", "kind")
        .selectExpr(
            "*",
            "IF(year <= known, greatest(actual, 0), NULL) AS seen",
            "year - known AS lag",
        )
        .selectExpr("*", f"pow({decay}, -lag) AS weight")
        .withColumns(
            {
                "year_total": F.expr(f"sum(seen) OVER ({series_window}, year)"),
                "first_active": F.expr(
                    f"min(IF(seen > 0, year, NULL)) OVER ({series_window})"
                ),
                "share": F.expr(
                    f"try_divide({weighted_sum} OVER ({series_window}, month % 12), {weighted_sum} OVER ({series_window}))"
                ),
                "level": F.expr(
                    f"sum(IF(year = known, seen, 0)) OVER ({series_window})"
                ),
            }
        )
        .selectExpr(
            "*", "IF(year BETWEEN first_active AND known, weight, NULL) AS active"
        )
        .selectExpr("*", f"{slope} AS growth")
        .filter("year > known")
        .selectExpr(
            "metric",
            f"{index_to_key('month')} AS ym",
            "kind",
            "IF(kind = 'backtest', actual, NULL) AS actual",
            f"greatest(level + coalesce(growth, 0) * {trend_multiplier}, 0) * coalesce(share, 0) AS forecast",
        )
    )
