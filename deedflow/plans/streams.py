"""Streaming jobs backfilled from the stored exports. Each query returns its job's output table."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.plans.history import create_backfill
from deedflow.plans.warehouse import TABLE_SUMMARY_EXPRS


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw files as they land, and list the tables in the resulting warehouse."""
    return (
        create_backfill(spark, data_dir)
        .streamed_warehouse()
        .selectExpr("table_name", "origin", *TABLE_SUMMARY_EXPRS)
    )


def stream_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly funnel incrementally as deals arrive, with no cutoff for late data."""
    return create_backfill(spark, data_dir).streamed_funnel()


def stream_dim_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a deduplicated agent dimension as rows arrive out of order."""
    return create_backfill(spark, data_dir).streamed_agents()


def stream_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the churn model, then load it to update scores as deals arrive."""
    return create_backfill(spark, data_dir).streamed_scores()


def stream_mandate_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming agreements to their mandates, regardless of arrival order, to track time on market."""
    return create_backfill(spark, data_dir).streamed_matches()
