"""Tests that queries expressible in SQL match DuckDB results on standard and edge-case exports."""

import pytest

from deedflow.plans import (
    churn,
    files,
    history,
    marts,
    quality,
    runs,
    sales,
    streams,
    workforce,
)
from deedflow.plans.sql import build_statement
from tests.helpers import assert_matches_sql

QUERIES_WITH_REFERENCE_SQL = [
    marts.dim_agent,
    marts.fact_deal,
    marts.agent_month_totals,
    marts.agent_month,
    marts.funnel,
    marts.kpis,
    marts.funnel_series,
    marts.department_options,
    marts.filter_departments,
    marts.fact_sample,
    runs.build_marts,
    churn.churn_features,
    churn.stratified_split,
    quality.parse_loss_audit,
    quality.deal_validation,
    quality.agent_conflicts,
    quality.funnel_dayfirst,
    quality.funnel_restatements,
    quality.mart_reconciliation,
    sales.fact_mandate,
    sales.mandate_funnel,
    sales.mandate_stock,
    sales.department_rollup,
    sales.agent_leaderboard,
    sales.tenure_ramp,
    sales.agent_month_panel,
    sales.funnel_trend,
    sales.fee_concentration,
    sales.deed_cohorts,
    sales.open_deal_backlog,
    sales.deed_fee_outlook,
    workforce.headcount_by_month,
    workforce.cohort_retention,
    workforce.churn_by_segment,
    workforce.agent_survival,
    workforce.agent_identity_clusters,
    workforce.person_churn,
    history.deal_upsert,
    history.agent_history,
    history.department_funnel_asof,
    streams.stream_dim_agent,
    streams.stream_mandate_match,
]


def test_discover_files_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        files.discover_files(spark, data_dir),
        data_dir,
        build_statement("discover_files"),
    )
