"""Monthly marts built from the agent dimension and the deal fact table.

Both are cohort views: a deal's deed and fees are attributed to the month it was *signed*, and fees
count with or without a deed. Undated deals are grouped under a null ``ym``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.dates import month_start, tenure_months
from deedflow.functions.money import money_sum
from deedflow.operators.joins import skew_aware_join

MEASURES = ("compromises", "deeds", "fees_ht")
_AGENT_ATTRIBUTES = ("joined_at", "department", "age", "sex", "left_at")


def deal_measure_aggs() -> list[Column]:
    """Return aggregate expressions for agreements, deeds and fees over deal-level rows."""
    return [
        F.expr("count(compromise_signed_at) AS compromises"),
        F.expr("count(deed_at) AS deeds"),
        F.expr(f"{money_sum('fees_ht')} AS fees_ht"),
    ]


def rollup_measure_aggs() -> list[Column]:
    """Return aggregate expressions that roll up pre-aggregated agreements, deeds and fees."""
    return [
        F.expr("coalesce(sum(compromises), 0) AS compromises"),
        F.expr("coalesce(sum(deeds), 0) AS deeds"),
        F.expr(f"{money_sum('fees_ht')} AS fees_ht"),
    ]


def drop_undated_month(monthly: DataFrame) -> DataFrame:
    """Drop the rows with a null ``ym``, which are the only ones without agreements.

    A filter on ``ym`` would be pushed down below the aggregation and parse every date again.
    """
    return monthly.filter("compromises > 0")


def funnel(fact: DataFrame) -> DataFrame:
    """Aggregate network-wide agreements, deeds and fees for each month with a deal."""
    return fact.groupBy("ym").agg(*deal_measure_aggs())


def agent_month_totals(fact: DataFrame) -> DataFrame:
    """Aggregate agreements, deeds and fees for each agent and month with a deal."""
    return fact.groupBy("agent_id", "ym").agg(*deal_measure_aggs())


def with_tenure(monthly: DataFrame) -> DataFrame:
    """Add ``ym_date``, the start of the month ``ym``, and ``tenure_months`` from ``joined_at`` to that date."""
    with_month_start = monthly.selectExpr("*", f"{month_start('ym')} AS ym_date")
    return with_month_start.selectExpr(
        "*", f"{tenure_months('ym_date', 'joined_at')} AS tenure_months"
    )


def with_agent_attributes(totals: DataFrame, dim: DataFrame) -> DataFrame:
    """Add the agent's attributes and tenure to monthly totals; they are null for unknown agents."""
    return with_tenure(
        totals.join(dim.select("agent_id", *_AGENT_ATTRIBUTES), "agent_id", "left")
    )


def agent_month(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Build the agent-month mart.

    Deals are aggregated to one row per agent and month before the join, so high-volume agents do not skew it.
    """
    return with_agent_attributes(agent_month_totals(fact), dim)


def join_agents(deals: DataFrame, agents: DataFrame, spread_by: str) -> DataFrame:
    """Join ``agents`` to deal-level rows, spreading skewed ``agent_id`` keys across partitions."""
    return skew_aware_join(deals, agents, "agent_id", spread_by=spread_by)
