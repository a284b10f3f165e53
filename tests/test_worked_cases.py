"""Test mandate stock and churn for returning agents against hand-calculated results."""

from datetime import datetime
from deedflow.operators.identity import compute_person_churn
from deedflow.operators.mandates import mandate_stock
from deedflow.session import create_local_dataframe
from tests.helpers import assert_rows_equal


def _parse_month(month: str | None) -> datetime | None:
    return month and datetime.strptime(month, "%Y-%m")


def test_renewal_extends_or_reopens_mandate(spark):
    mandates = [
        (1, "2022-01"),
        (1, "2022-01"),
        (1, "2022-10"),
        (2, "2022-01"),
        (2, "2023-06"),
        (3, "2022-01"),
    ]
    schema = "mandate_id LONG, created_at TIMESTAMP_NTZ, mandate_type STRING"
    mandates_df = create_local_dataframe(
        spark,
        [(mandate_id, _parse_month(month), "simple") for mandate_id, month in mandates],
        schema,
    )
    deals = [
        (1, _parse_month("2023-04")),
        (3, _parse_month("2022-03")),
        (3, _parse_month("2022-05")),
        (9, _parse_month("2022-03")),
    ]
    deals_df = create_local_dataframe(
        spark, deals, "mandate_id LONG, compromise_signed_at TIMESTAMP_NTZ"
    )
    stock_df = mandate_stock(mandates_df, deals_df, "2024-12").drop(
        "mandate_type", "months_of_supply"
    )
    assert stock_df.count() == 36
    assert_rows_equal(
        stock_df.filter("taken + agreed + renewed + lapsed > 0"),
        [
            ("2022-01", 3, 0, 0, 0, 3),
            ("2022-03", 0, 1, 0, 0, 2),
            ("2022-10", 1, 0, 1, 0, 2),
            ("2023-01", 0, 0, 0, 1, 1),
            ("2023-04", 0, 1, 0, 0, 0),
            ("2023-06", 1, 0, 0, 0, 1),
            ("2024-06", 0, 0, 0, 1, 0),
        ],
    )


def test_person_counts_as_returning_only_when_rejoining_after_leaving(spark):
    # Synthetic people: one leaves twice, one has two concurrent agent IDs, and two share an office mailbox.
    agents = [
        ("twice@example.com", "2020-01", "2020-06"),
        ("twice@example.com", "2021-01", "2021-06"),
        ("both@example.com", "2020-01", "2022-01"),
        ("both@example.com", "2021-01", None),
        ("bureau@example.com", "2020-01", "2020-02"),
        ("bureau@example.com", "2020-09", None),
    ]
    agents_df = create_local_dataframe(
        spark,
        [
            (row_no, str(row_no), email, _parse_month(joined_at), _parse_month(left_at))
            for row_no, (email, joined_at, left_at) in enumerate(agents)
        ],
        "row_no LONG, agent_id STRING, email STRING, joined_at TIMESTAMP_NTZ, left_at TIMESTAMP_NTZ",
    )
    assert_rows_equal(
        compute_person_churn(agents_df, office_mailboxes=["bureau"]),
        [(2020, 6, 4, 1, 4 / 6, 2 / 4)],
    )
