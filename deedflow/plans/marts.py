"""Queries for the star schema, monthly marts and dashboard views."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators import conform, dashboard, marts
from deedflow.sources.exports import read_export
from deedflow.stages.model import AGENT_MONTH, read_mart
from deedflow.storage.scratch import scratch_folder, write_scratch
from deedflow.storage.tables import TableFolder

DEPARTMENTS_OF_INTEREST = ("01", "2A", "75", "971")


def create_scratch_table_folder(
    spark: SparkSession, purpose: str = "marts"
) -> TableFolder:
    """Create an empty table folder on shared scratch storage."""
    return TableFolder(spark, scratch_folder(spark, purpose))


def dim_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed agent dimension, deduplicated to each agent's first row in source order."""
    return conform.dim_agent(read_export(spark, data_dir, "agent_export"))


def fact_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the deal export with typed dates and fees. Unparseable values become null."""
    return conform.fact_deal(
        read_export(spark, data_dir, "deal_export"), keep=["row_no"]
    )


def load_dim_and_agent_month(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the agent dimension and agent-month mart, materializing the dimension to avoid recomputing it."""
    agents = write_scratch(dim_agent(spark, data_dir), "dim_agent")
    return agents, marts.agent_month(agents, fact_deal(spark, data_dir))


def agent_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate agreements, deeds and fees by agent and signing month, using only the deal fact table."""
    return marts.agent_month_totals(fact_deal(spark, data_dir))


def agent_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent-month totals enriched with agent attributes and tenure."""
    return marts.agent_month(dim_agent(spark, data_dir), fact_deal(spark, data_dir))


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network-wide agreements, deeds and fees by signing month."""
    return marts.funnel(fact_deal(spark, data_dir))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs: total fees, agreements and deeds."""
    return dashboard.compute_kpis(fact_deal(spark, data_dir))


def funnel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the funnel into month-ordered series for charting."""
    return dashboard.unpivot_funnel(funnel(spark, data_dir))


def department_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department codes available in the drill-down filter."""
    selling_agent_ids = fact_deal(spark, data_dir).select("agent_id").distinct()
    return dashboard.get_department_options(
        dim_agent(spark, data_dir).join(selling_agent_ids, "agent_id", "left_semi")
    )


def filter_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the agent-month mart and read it back filtered to ``DEPARTMENTS_OF_INTEREST``."""
    folder = create_scratch_table_folder(spark)
    folder.write(AGENT_MONTH, agent_month(spark, data_dir))
    return dashboard.filter_departments(
        read_mart(folder, AGENT_MONTH), DEPARTMENTS_OF_INTEREST
    )


def fact_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample exported with the report: the first 200,000 deals in source order."""
    return dashboard.fact_sample(fact_deal(spark, data_dir))
