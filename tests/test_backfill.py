"""Test that incremental and streaming jobs match batch results with custom column aliases and day-first dates."""

from functools import partial

import pytest

from deedflow.backfill import Backfill
from deedflow.models.churn import churn_predictions
from deedflow.operators import conform, history, mandates, marts
from deedflow.operators.aliases import DEFAULT_ALIASES, completed
from deedflow.settings import ModelSettings
from deedflow.sources.exports import read_export
from tests.helpers import assert_rows_equal, to_row_tuples

ALIASES = {
    field: [f"My {name}" for name in names]
    for field, names in completed(DEFAULT_ALIASES).items()
}
STREAMED_TABLES = [
    "streamed_funnel",
    "streamed_agents",
    "streamed_scores",
    "streamed_matches",
]


def _recompute_job_output(read_table, job: str):
    dim_df = conform.dim_agent(read_table("agent_export"), dayfirst=True)
    fact_df = conform.fact_deal(
        read_table("deal_export"), ["row_no", "id_mandat AS mandate_id"], dayfirst=True
    )
    mandates_df = mandates.conform_mandate_rows(
        read_table("mandate_export"), dayfirst=True
    )
    mandates_df = (
        mandates_df.selectExpr("mandate_id", "created_at AS mandate_at")
        .dropna()
        .distinct()
    )
    signings_df = fact_df.select("row_no", "mandate_id", "compromise_signed_at")
    return {
        "marts": lambda: marts.agent_month(dim_df, fact_df),
        "current_deals": lambda: history.latest_deals(
            history.conform_deal_versions(read_table("deal_export"), dayfirst=True)
        ),
        "agent_history": lambda: history.agent_history(
            history.agent_updates(read_table("agent_export"), dayfirst=True)
        ),
        "streamed_funnel": lambda: marts.funnel(fact_df),
        "streamed_agents": lambda: dim_df,
        "streamed_scores": lambda: churn_predictions(
            dim_df, marts.agent_month(dim_df, fact_df)
        ),
        "streamed_matches": lambda: mandates.match_mandates(signings_df, mandates_df),
    }[job]()


@pytest.mark.parametrize(
    "job", ["marts", "current_deals", "agent_history", *STREAMED_TABLES]
)
def test_job_matches_batch_output_with_custom_settings(
    spark, awkward_dir, tmp_path, job
):
    read_table = partial(read_export, spark, awkward_dir)

    def read_with_custom_headers(name: str):
        df = read_table(name)
        metadata_cols = ("row_no", "received_at")
        return df.toDF(
            *[
                column if column in metadata_cols else f"my_{column}"
                for column in df.columns
            ]
        )

    expected_df = _recompute_job_output(read_table, job)
    actual_df = getattr(
        Backfill(
            spark,
            read_with_custom_headers,
            str(tmp_path),
            2025,
            ModelSettings(aliases=ALIASES, dayfirst=True),
        ),
        job,
    )()
    assert_rows_equal(
        actual_df.select(*expected_df.columns),
        to_row_tuples(expected_df),
        tolerance=1e-9,
    )


def test_dayfirst_changes_parsed_export_dates(spark, awkward_dir):
    deals_df = read_export(spark, awkward_dir, "deal_export")
    assert (
        not conform.fact_deal(deals_df)
        .exceptAll(conform.fact_deal(deals_df, dayfirst=True))
        .isEmpty()
    )
