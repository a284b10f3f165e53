"""Queries for churn model features, scoring and evaluation."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from deedflow.models import churn, evaluation, segments
from deedflow.operators import dashboard
from deedflow.plans import LAST_YEAR
from deedflow.plans.marts import (
    dim_agent,
    load_dim_and_agent_month,
    create_scratch_table_folder,
)
from deedflow.stages.model import CHURN_PRED, read_mart
from deedflow.storage.scratch import materialize


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's churn label and sales features for the first six months of tenure."""
    return churn.churn_features(*load_dim_and_agent_month(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each agent's label and feature vector in MLlib format, and return them with one column per feature."""
    training_df = create_scratch_table_folder(spark, "churn").write(
        "training", churn.with_feature_vectors(churn_features(spark, data_dir))
    )
    feature_cols = [
        vector_to_array("features")[index].alias(name)
        for index, name in enumerate(churn.FEATURES)
    ]
    return training_df.select("agent_id", "label", *feature_cols)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 75/25 train/test split of the agents, stratified by churn label."""
    return churn.stratified_split(
        churn.with_churn_label(dim_agent(spark, data_dir)).select("agent_id", "churned")
    )


def fit_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the churn model and return its intercept and feature coefficients."""
    return churn.fit_churn(
        churn.build_split_features(*load_dim_and_agent_month(spark, data_dir))
    ).terms(spark)


def churn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the churn mart, which has a risk score for every agent."""
    marts = create_scratch_table_folder(spark)
    marts.write(
        CHURN_PRED, churn.churn_predictions(*load_dim_and_agent_month(spark, data_dir))
    )
    return read_mart(marts, CHURN_PRED)


def top_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 agents with the highest risk scores in the stored churn mart."""
    return dashboard.top_churn_risk(churn_predictions(spark, data_dir))


def churn_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the scores separate churned from retained agents on the holdout and training sets."""
    return evaluation.evaluate_scores(
        churn.score_agents(*load_dim_and_agent_month(spark, data_dir)), ["split"]
    )


def churn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn by risk decile on the holdout set."""
    return evaluation.calibration(
        churn.score_agents(*load_dim_and_agent_month(spark, data_dir)).filter(
            "split = 'test'"
        )
    )


def churn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on 3, 6 and 12 months of observation to show how early churn is predictable."""
    return evaluation.cross_validate(*load_dim_and_agent_month(spark, data_dir))


def churn_models_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score agents with a separate model for each department that has enough agents."""
    return churn.score_by_department(
        churn.churn_features(
            *load_dim_and_agent_month(spark, data_dir), keep=["department"]
        )
    )


def churn_horizon_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 36-month churn prediction on the latest yearly cohort whose outcomes are known."""
    features = churn.churn_features(
        *load_dim_and_agent_month(spark, data_dir), keep=["joined_at", "left_at"]
    )
    return evaluation.horizon_backtest(
        features, f"{LAST_YEAR - 3}-01-01", f"{LAST_YEAR - 2}-01-01"
    )


def _load_scores_and_agent_month(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dim, agent_month = load_dim_and_agent_month(spark, data_dir)
    agent_month = materialize(
        agent_month.select("agent_id", "ym", "compromises", "fees_ht", "tenure_months")
    )
    return churn.score_agents(dim, agent_month, keep=["department"]), agent_month


def fees_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of each department's ``LAST_YEAR`` fees is at risk from churn."""
    return churn.fees_at_risk(*_load_scores_and_agent_month(spark, data_dir), LAST_YEAR)


def retention_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five active agents with the most fees at risk per department, to prioritize manager outreach."""
    return churn.retention_watchlist(
        *_load_scores_and_agent_month(spark, data_dir), LAST_YEAR
    )


def agent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment agents into five early-activity profiles for coaching."""
    return segments.agent_segments(churn_features(spark, data_dir))
