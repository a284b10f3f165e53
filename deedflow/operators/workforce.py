"""Recruitment, headcount and retention metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.functions.dates import (
    index_to_key,
    key_to_index,
    mean_months_between,
    month_index,
)
from deedflow.functions.money import money_sum
from deedflow.functions.sql import literal
from deedflow.operators.marts import drop_undated_month
from deedflow.operators.months import by_month, fill_common_months, fill_months


def _employment_periods(dim: DataFrame) -> DataFrame:
    """Return agents that have an ID and a join date, adding the month indexes ``joined`` and ``quit``.

    ``quit`` is clamped so that it never precedes ``joined``.
    """
    join_month = month_index("joined_at")
    leave_month = month_index("left_at")
    return dim.filter("agent_id IS NOT NULL AND joined_at IS NOT NULL").selectExpr(
        "*",
        f"{join_month} AS joined",
        f"IF(left_at < joined_at, {join_month}, {leave_month}) AS quit",
    )


def count_joiners_and_leavers(dim: DataFrame, *keys: str) -> DataFrame:
    """Count ``joiners`` and ``leavers`` per ``keys`` and month index, omitting months with neither."""
    return (
        _employment_periods(dim)
        .selectExpr(
            *keys, "stack(2, joined, 1, 0, quit, 0, 1) AS (month, joiners, leavers)"
        )
        .filter("month IS NOT NULL")
        .groupBy(*keys, "month")
        .agg(F.expr("sum(joiners) AS joiners"), F.expr("sum(leavers) AS leavers"))
    )


def headcount_by_month(dim: DataFrame) -> DataFrame:
    """Compute joiners, leavers, headcount and attrition for every department and month."""
    return (
        fill_common_months(count_joiners_and_leavers(dim, "department"), ["department"])
        .selectExpr(
            "department",
            f"{index_to_key('month')} AS ym",
            "joiners",
            "leavers",
            f"sum(joiners - leavers) OVER ({by_month(['department'])}) AS headcount",
        )
        .selectExpr(
            "*", "try_divide(leavers, headcount - joiners + leavers) AS attrition"
        )
    )


def cohort_retention(
    dim: DataFrame, totals: DataFrame, through: str, months: int = 36
) -> DataFrame:
    """Count retained and selling agents per monthly cohort for ``months`` after joining, up to the month ``through``."""
    last_month = f"least(joined + {months}, {key_to_index(literal(through))})"
    sellers = (
        drop_undated_month(totals)
        .join(_employment_periods(dim).select("agent_id", "joined"), "agent_id")
        .selectExpr(
            "joined",
            f"{key_to_index('ym')} AS month",
            "0L AS joiners",
            "0L AS leavers",
            "1L AS selling",
        )
    )
    monthly_counts = (
        sellers.union(count_joiners_and_leavers(dim, "joined").selectExpr("*", "0L"))
        .filter(f"month BETWEEN joined AND {last_month}")
        .groupBy("joined", "month")
        .agg(
            *[
                F.expr(f"sum({name}) AS {name}")
                for name in ("joiners", "leavers", "selling")
            ]
        )
    )
    return (
        fill_months(monthly_counts, ["joined"], last=last_month)
        .selectExpr(
            f"{index_to_key('joined')} AS cohort",
            "month - joined AS months_since",
            f"sum(joiners) OVER ({by_month(['joined'])}) AS cohort_size",
            f"sum(joiners - leavers) OVER ({by_month(['joined'])}) AS retained",
            "selling",
        )
        .selectExpr("*", "retained / cohort_size AS retention")
    )


def churn_by_segment(agents: DataFrame) -> DataFrame:
    """Compute observed churn and mean early fees by department, sex, age band and join year.

    ``agents`` must have the churn features and the agent dimension attributes.
    """
    segments_expr = """stack(4,
        'department', department,
        'sex', sex,
        'age_band', IF(age >= 0 AND age < 130, string(floor(age) DIV 10 * 10), NULL),
        'join_year', string(year(joined_at))
    ) AS (dimension, segment)"""
    return (
        agents.selectExpr(segments_expr, "churned", "fees_0_6")
        .groupBy("dimension", "segment")
        .agg(
            F.expr("count(*) AS agents"),
            F.expr("sum(churned) AS churners"),
            F.expr("avg(churned) AS churn_rate"),
            F.expr(f"{money_sum('fees_0_6')} / count(*) AS mean_fees_0_6"),
        )
    )


def agent_survival(agents: DataFrame, cutoff: str) -> DataFrame:
    """Compute Kaplan-Meier survival curves of tenure for agents with and without an early deal.

    ``agents`` must have the churn features, ``joined_at`` and ``left_at``. Agents who have not left
    before the ``cutoff`` date are right-censored at that date.
    """
    cutoff_ts = f"TIMESTAMP_NTZ {literal(cutoff)}"
    tenure_expr = mean_months_between("joined_at", f"least(left_at, {cutoff_ts})")
    at_risk_expr = "sum(departures + censored) OVER (PARTITION BY early_seller ORDER BY months DESC) AS at_risk"
    running_window = Window.partitionBy("early_seller").orderBy("months")
    return (
        agents.filter(
            f"joined_at < {cutoff_ts} AND (left_at IS NULL OR left_at >= joined_at)"
        )
        .groupBy(
            F.expr("compromises_0_6 > 0 AS early_seller"),
            F.expr(f"int(floor({tenure_expr})) AS months"),
        )
        .agg(
            F.expr(f"count_if(left_at < {cutoff_ts}) AS departures"),
            F.expr("count(*) AS ending"),
        )
        .selectExpr(
            "early_seller", "months", "departures", "ending - departures AS censored"
        )
        .selectExpr("early_seller", "months", at_risk_expr, "departures", "censored")
        .withColumn(
            "survival",
            F.product(F.expr("1 - departures / at_risk")).over(running_window),
        )
    )
