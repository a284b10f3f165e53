"""Test reconciliation of branch files against the central deal export using handwritten rows."""

from datetime import datetime

import pytest

from deedflow.plans.warehouse import branch_discrepancies, deal_ledger
from deedflow.session import create_local_dataframe
from deedflow.sources.exports import SCHEMAS, export_path
from tests.helpers import assert_rows_equal

HEADER = "N° dossier,Agent-ID,Date signature,Date acte,CA HT\n"
CONSISTENT_ROWS = """1,A7,2024-03-09 10:00,,100.001
1,0000007,09/03/2024,,
1,7.0,3/9/2024,,
1,,,,
3,A8,2024-05-04,01/07/2024,60
"""
CONFLICTING_ROWS = """1,17,2024-03-10,2024-06-01,90
2.0,7,2024-03-09,2024-06-01,100
,7,2024-03-09,,100
3,9,13/04/2024,2024-07-02,
"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("branches")
    base_date = datetime(2024, 8, 1)
    # Both files have the same name, so ingestion would keep only the one consistent with the central export.
    tables = {
        "raw_files": [
            (
                1,
                "local",
                "nice/ventes.csv",
                datetime(2024, 9, 1),
                (HEADER + CONSISTENT_ROWS).encode(),
            ),
            (
                2,
                "local",
                "lyon/ventes.csv",
                base_date,
                (HEADER + CONFLICTING_ROWS).encode(),
            ),
        ],
        "deal_export": [
            (1, 1, 6, None, "2020-01-01", "2020-02-02", "5", None, base_date),
            (2, 1, 7, None, "2024-03-09", None, "100", None, base_date),
            (3, 3, None, None, "04/05/2024", "2024-07-01", None, None, base_date),
            (4, 4, 7, None, None, None, "1", None, base_date),
        ],
    }
    for name, rows in tables.items():
        create_local_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            export_path(data_dir, name)
        )
    return str(data_dir)


def test_branch_discrepancies_reports_only_conflicts(spark, folder):
    issues = [
        "agent_differs",
        "signing_differs",
        "deed_missing_centrally",
        "fees_differ",
    ]
    expected = [(1, issue, 1) for issue in issues] + [(2, "missing_centrally", 2)]
    expected += [(4, "signing_differs", 3), (4, "deed_differs", 3)]
    assert_rows_equal(
        branch_discrepancies(spark, folder),
        [("lyon/ventes.csv", 0, "ventes", *row) for row in expected],
    )


def test_ledger_fills_nulls_from_latest_file_without_overwriting(spark, folder):
    march = datetime(2024, 3, 9)
    june = datetime(2024, 6, 1)
    assert_rows_equal(
        deal_ledger(spark, folder),
        [
            (1, "7", march, june, 100.0, "2024-03", True, 5, 1),
            (2, "7", march, june, 100.0, "2024-03", False, 1, 4),
            (
                3,
                "8",
                datetime(2024, 4, 5),
                datetime(2024, 7, 1),
                60.0,
                "2024-04",
                True,
                2,
                2,
            ),
            (4, "7", None, None, 1.0, None, True, 0, 0),
        ],
    )
