"""Data quality checks for the exports and the marts built from them."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators import conform, quality
from deedflow.plans.marts import dim_agent, fact_deal, create_scratch_table_folder
from deedflow.sources.exports import read_export
from deedflow.stages import model


def parse_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates and numbers that lenient parsing nulls out or may misparse, per raw column."""
    agents = read_export(spark, data_dir, "agent_export")
    deals = read_export(spark, data_dir, "deal_export")
    return quality.profile_parse_results(
        agents, ["date_entree", "date_sortie"], ["age"]
    ).union(
        quality.profile_parse_results(
            deals, ["date_compromis", "date_acte"], ["honoraires_ht"]
        )
    )


def deal_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid deals and their raw values to a review table, and return one row per issue."""
    invalid_deals = quality.find_invalid_deals(
        read_export(spark, data_dir, "deal_export"), dim_agent(spark, data_dir)
    )
    review_df = create_scratch_table_folder(spark, "quality").write(
        "deals_to_review", invalid_deals
    )
    return review_df.selectExpr(
        "row_no", "explode(issues) AS issue", "transaction_id", "agent_id"
    )


def agent_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts hidden by deduplicating to each agent's first row, such as later departures and transfers."""
    return quality.find_agent_conflicts(
        conform.conform_agent_rows(
            read_export(spark, data_dir, "agent_export"), keep=["row_no"]
        )
    )


def funnel_dayfirst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel with slash-separated dates parsed day-first, and count the deals that move as a result."""
    return quality.funnel_dayfirst(read_export(spark, data_dir, "deal_export"))


def funnel_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows restate each signing month between consecutive monthly runs."""
    return quality.funnel_restatements(
        conform.fact_deal(read_export(spark, data_dir, "deal_export"), ["received_at"])
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and reconcile the marts, reporting which fees are included in the churn features."""
    marts = create_scratch_table_folder(spark)
    model.write_sales_marts(
        marts, dim_agent(spark, data_dir), fact_deal(spark, data_dir)
    )
    return model.reconcile_marts(marts)
