"""Incrementally maintained tables and point-in-time metrics as of the signing date."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.backfill import Backfill
from deedflow.operators import history, marts
from deedflow.plans import LAST_YEAR
from deedflow.sources.exports import read_export
from deedflow.storage.scratch import scratch_folder


def create_backfill(spark: SparkSession, data_dir: str) -> Backfill:
    """Create a backfill that reads the stored exports and writes to shared scratch storage."""
    return Backfill(
        spark,
        partial(read_export, spark, data_dir),
        scratch_folder(spark, "backfill"),
        LAST_YEAR,
    )


def incremental_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each year's agents and deals into stored marts, and return the agent-month mart."""
    return create_backfill(spark, data_dir).marts()


def compact_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fact table fragmented by yearly loads, and return totals and file statistics per month."""
    fact_df = (
        create_backfill(spark, data_dir)
        .compacted_fact()
        .select("*", "_metadata.file_path", "_metadata.file_size")
    )
    file_stats = fact_df.groupBy("ym", "file_path", "file_size").agg(
        F.expr("count(*) AS rows"), *marts.deal_measure_aggs()
    )
    file_aggs = F.expr("count(*) AS files"), F.expr("sum(file_size) AS size_bytes")
    return file_stats.groupBy("ym").agg(
        F.expr("sum(rows) AS row_count"), *marts.rollup_measure_aggs(), *file_aggs
    )


def deal_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each year's deals into a table with one current row per transaction."""
    return create_backfill(spark, data_dir).current_deals()


def agent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the agent rows received before ``LAST_YEAR``, merge in the rest, and return all versions."""
    return create_backfill(spark, data_dir).agent_history()


def department_funnel_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel from deduplicated transactions, using each agent's department as of the signing date."""
    updates = history.agent_updates(read_export(spark, data_dir, "agent_export"))
    deals = history.latest_deals(
        history.conform_deal_versions(read_export(spark, data_dir, "deal_export"))
    )
    return history.department_funnel_asof(updates, deals)
