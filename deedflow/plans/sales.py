"""Sales queries covering the mandate-to-deed funnel, by department, agent and month."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.models import deeds, forecast
from deedflow.operators import conform, deals, history, mandates, sales
from deedflow.plans import LAST_YEAR
from deedflow.plans.marts import (
    agent_month,
    agent_month_totals,
    dim_agent,
    fact_deal,
    funnel,
    create_scratch_table_folder,
)
from deedflow.sources.exports import read_export


def _load_mandate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return mandates.conform_mandate_rows(read_export(spark, data_dir, "mandate_export"))


def _load_deals_with_mandate(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_export(spark, data_dir, "deal_export")
    return conform.fact_deal(
        raw_df, keep=[f"{conform.id_expression(raw_df, 'mandate_id')} AS mandate_id"]
    )


def _load_current_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.latest_deals(
        history.conform_deal_versions(read_export(spark, data_dir, "deal_export"))
    )


def fact_mandate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per sales mandate. Rows without a mandate id are written to a quarantine table."""
    mandate_rows = _load_mandate_rows(spark, data_dir)
    create_scratch_table_folder(spark, "quality").write(
        "unidentified_mandates", mandate_rows.filter("mandate_id IS NULL")
    )
    return mandates.fact_mandate(mandate_rows)


def mandate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mandate conversion to agreement and deed, and time to convert, by month and mandate type."""
    mandate_facts = mandates.fact_mandate(_load_mandate_rows(spark, data_dir))
    return mandates.mandate_funnel(
        mandate_facts, _load_deals_with_mandate(spark, data_dir)
    )


def mandate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-end inventory of active mandates and months of supply, by mandate type."""
    mandate_rows = _load_mandate_rows(spark, data_dir)
    deal_facts = _load_deals_with_mandate(spark, data_dir)
    return mandates.mandate_stock(mandate_rows, deal_facts, through=f"{LAST_YEAR}-12")


def department_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate selling agents, agreements, deeds and fees by department and month, with all subtotals."""
    return sales.department_rollup(agent_month(spark, data_dir))


def agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agents by fees for each department and year."""
    return sales.agent_leaderboard(agent_month(spark, data_dir))


def tenure_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the productivity of selling agents by tenure and recruitment year."""
    return sales.tenure_ramp(agent_month(spark, data_dir))


def agent_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per agent, with trailing twelve-month fees and inactivity streaks."""
    return sales.agent_month_panel(agent_month_totals(spark, data_dir))


def funnel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's monthly fees with year-to-date totals and year-over-year growth."""
    return sales.funnel_trend(agent_month(spark, data_dir))


def fee_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each year's fees among the top agents."""
    return sales.fee_concentration(fact_deal(spark, data_dir))


def approx_active_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of selling agents per department for each month and trailing year."""
    return sales.approx_active_agents(agent_month(spark, data_dir))


def deed_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly each monthly cohort of agreements converts to deeds."""
    return deals.deed_cohorts(fact_deal(spark, data_dir))


def open_deal_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fees by deed month and the month-end backlog of agreements awaiting a deed."""
    return deals.open_deal_backlog(fact_deal(spark, data_dir))


def approx_deal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of fees and of time from signing to deed, per department."""
    return deals.approx_deal_quantiles(
        dim_agent(spark, data_dir), fact_deal(spark, data_dir)
    )


def funnel_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly agreements and fees for the next 36 months, with a backtest on ``LAST_YEAR``."""
    return forecast.funnel_forecast(funnel(spark, data_dir), LAST_YEAR)


def deed_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the deed completion probability of each agreement from the last two years, training on older ones."""
    agents = dim_agent(spark, data_dir)
    current_deals = _load_current_deals(spark, data_dir)
    return deeds.predict_deed_completion(
        agents, current_deals, f"{LAST_YEAR - 1}-01-01", f"{LAST_YEAR}-01-01"
    )


def deed_fee_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the deeds and fees expected from open agreements in each of the next twelve months."""
    return deals.deed_fee_outlook(
        _load_current_deals(spark, data_dir), through=f"{LAST_YEAR}-12"
    )
