"""Queries for agent headcount, retention, churn and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.models.churn import churn_features
from deedflow.operators import conform, identity, workforce
from deedflow.plans import LAST_YEAR
from deedflow.plans.marts import agent_month_totals, dim_agent, load_dim_and_agent_month
from deedflow.sources.exports import read_export


def headcount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hires, departures, headcount and attrition per department and month."""
    return workforce.headcount_by_month(dim_agent(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and selling agents in each monthly recruitment cohort over 36 months."""
    agents = dim_agent(spark, data_dir)
    monthly_totals = agent_month_totals(spark, data_dir)
    return workforce.cohort_retention(agents, monthly_totals, through=f"{LAST_YEAR}-12")


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate observed churn and early-tenure fees by department, sex, age band and recruitment year."""
    segment_columns = ["department", "sex", "age", "joined_at"]
    return workforce.churn_by_segment(
        churn_features(*load_dim_and_agent_month(spark, data_dir), keep=segment_columns)
    )


def agent_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for agents with and without an early deal, right-censoring those who have not left."""
    features = churn_features(
        *load_dim_and_agent_month(spark, data_dir), keep=["joined_at", "left_at"]
    )
    return workforce.agent_survival(features, cutoff=f"{LAST_YEAR + 1}-01-01")


def agent_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agent ids that belong to the same person, linked transitively by shared email addresses."""
    return identity.cluster_agent_ids(
        conform.conform_agent_rows(read_export(spark, data_dir, "agent_export"))
    )


def person_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each cohort's apparent churn is due to people rejoining under a new id."""
    return identity.compute_person_churn(
        conform.conform_agent_rows(
            read_export(spark, data_dir, "agent_export"), keep=["row_no"]
        )
    )
