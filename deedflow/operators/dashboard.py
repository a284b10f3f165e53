"""Metrics and datasets for the dashboard and the management report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.money import exact_money_sum, format_euros
from deedflow.operators.marts import MEASURES, deal_measure_aggs
from deedflow.operators.ordering import take_ordered, rank_top_n


def compute_kpis(fact: DataFrame) -> DataFrame:
    """Return one row with total fees as ``ca_ht``, the formatted total, and the agreement and deed counts."""
    formatted_total = (
        f"coalesce({format_euros('exact')}, {format_euros('fees_ht')}) AS ca_ht_text"
    )
    totals = fact.agg(
        *deal_measure_aggs(), F.expr(f"{exact_money_sum('fees_ht')} AS exact")
    )
    return totals.selectExpr(
        "fees_ht AS ca_ht", formatted_total, "compromises", "deeds"
    )


def unpivot_funnel(funnel: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Unpivot the ``measures`` present in the funnel, numbering months chronologically with nulls last.

    The funnel has one row per month, so the unpartitioned window is safe regardless of deal volume.
    """
    pairs = [f"'{name}', double({name})" for name in measures if name in funnel.columns]
    return (
        funnel.selectExpr("*", "row_number() OVER (ORDER BY ym NULLS LAST) AS position")
        .selectExpr(
            "ym",
            "position",
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (metric, value)",
        )
        .select("ym", "metric", "position", "value")
    )


def churn_risk_sort_order() -> list[Column]:
    """Return sort keys for descending churn score. Ties are common and are broken by agent id."""
    return [F.desc("churn_proba"), F.asc_nulls_last("agent_id")]


def top_churn_risk(predictions: DataFrame, k: int = 200) -> DataFrame:
    """Return the ``k`` agents with the highest churn score, including any who have already left."""
    return rank_top_n(predictions, churn_risk_sort_order(), k, "risk_rank").select(
        "risk_rank", *predictions.columns
    )


def get_department_options(agent_month: DataFrame, limit: int = 200) -> DataFrame:
    """Return the first ``limit`` department codes with deals, in lexicographic order, for the drill-down filter."""
    return rank_top_n(
        agent_month.select("department").dropna().distinct(),
        ["department"],
        limit,
        "position",
    )


def filter_departments(agent_month: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Filter to the given departments. If ``codes`` is empty, keep all rows, including null departments."""
    return (
        agent_month.filter(F.col("department").isin(list(codes)))
        if codes
        else agent_month
    )


def fact_sample(fact: DataFrame, n: int = 200_000, order: str = "row_no") -> DataFrame:
    """Return the first ``n`` deals in source order, to fit in a spreadsheet. This is not a random sample."""
    return take_ordered(fact, order, n)
