"""End-to-end pipeline tests: a worked example, settings, the CLI and failure recovery."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from deedflow.__main__ import main
from deedflow.errors import EmptyWarehouseError, MissingTableError, ReconciliationError
from deedflow.operators import conform, dashboard
from deedflow.plans import market, runs
from deedflow.runner import Outputs, run
from deedflow.settings import IngestSettings, MarketSettings, ModelSettings, Settings
from deedflow.sources.exports import read_export
from deedflow.stages import model
from tests.file_builders import AGENTS_CSV, DEALS_CSV, write_files
from tests.helpers import assert_rows_equal, to_row_tuples


@pytest.fixture
def settings(tmp_path) -> Settings:
    write_files(
        tmp_path, {"raw/agents.csv": AGENTS_CSV, "raw/2024/deals.csv": DEALS_CSV}
    )
    return Settings(
        str(tmp_path / "out"), IngestSettings(local_dir=str(tmp_path / "raw"))
    )


def _read_exported_lines(outputs: Outputs, name: str) -> list[str]:
    (part_file,) = Path(outputs.export_dir, name).glob("*.csv")
    return part_file.read_text().splitlines()


def test_pipeline_produces_expected_outputs(spark, settings):
    outputs = run(spark, settings, ["report", "model", "ingest"])
    assert_rows_equal(
        outputs.marts.read("dim_agent"),
        [
            ("A1", "ann@example.com", "01", datetime(2024, 1, 1), None, "F", 34.0),
            (
                "A2",
                "bo@example.com",
                "971",
                datetime(2024, 1, 17),
                datetime(2024, 9, 30),
                "M",
                None,
            ),
            ("A3", None, "2A", datetime(2024, 1, 16), None, None, None),
            ("A4", "di@example.com", None, None, None, "F", 41.0),
            ("A5", "ed@example.com", "75", datetime(2024, 3, 4), None, "M", 29.0),
        ],
    )
    agent_month_df = outputs.marts.read("mart_agent_month")
    assert_rows_equal(
        agent_month_df.select(
            "agent_id", "ym", "compromises", "deeds", "fees_ht", "tenure_months"
        ),
        [
            ("A1", "2024-01", 2, 1, 3000.5, 0),
            ("A1", "2024-07", 1, 0, 400.0, 6),
            ("A1", "2024-08", 1, 1, 800.0, 7),
            ("A1", None, 0, 1, 50.0, None),
            ("A2", "2024-01", 1, 0, 500.0, -1),
            ("A2", "2024-02", 1, 1, 0.0, 0),
            ("A3", "2024-01", 1, 0, 300.0, 0),
            ("A4", "2024-02", 1, 0, 700.0, None),
            ("ZZ", "2024-02", 1, 0, 900.0, None),
        ],
    )
    assert_rows_equal(
        outputs.marts.read("mart_churn_pred"),
        [
            ("A1", 0, 0.0, 3400.5, 3, 2),
            ("A2", 1, 0.0, 0.0, 1, 1),
            ("A3", 0, 0.0, 300.0, 1, 1),
            ("A4", 0, 0.0, 0.0, 0, 0),
            ("A5", 0, 0.0, 0.0, 0, 0),
        ],
    )
    assert _read_exported_lines(outputs, "funnel") == [
        "ym,compromises,deeds,fees_ht",
        "2024-01,4,1,3800.5",
        "2024-02,3,1,1600.0",
        "2024-07,1,0,400.0",
        "2024-08,1,1,800.0",
        ",0,1,50.0",
    ]
    assert [
        line[:2] for line in _read_exported_lines(outputs, "fact_sample")[1:]
    ] == "A1 A1 A1 A1 A2 A2 A3 A4 A1 ZZ".split()
    kpi_df = outputs.reports.read("report").filter(
        "section = 'kpi' AND generated_at IS NOT NULL"
    )
    expected = [
        ("ca_ht", "6 650 €", 6650.5),
        ("compromises", None, 9.0),
        ("deeds", None, 4.0),
    ]
    assert_rows_equal(kpi_df.select("metric", "label", "value"), expected)
    assert to_row_tuples(dashboard.get_department_options(agent_month_df, limit=2)) == [
        ("01", 1),
        ("2A", 2),
    ]
    assert [
        dashboard.filter_departments(agent_month_df, codes).count()
        for codes in ([], ["971", "971"], ["2a"])
    ] == [9, 2, 0]


def test_all_tables_setting_consolidates_branch_tables(spark, settings, tmp_path):
    write_files(
        tmp_path,
        {"raw/branch.csv": b"user_id,mail,signed_at\nB2,x@y,2024-01-01\nA1,later@y,\n"},
    )
    outputs = run(spark, replace(settings, model=ModelSettings(all_tables=True)))
    assert (
        outputs.marts.read("dim_agent").filter("agent_id = 'A1'").first().email
        == "ann@example.com"
    )
    assert outputs.marts.read("mart_churn_pred").count() == 6
    sample_agent_ids = [
        line[:2] for line in _read_exported_lines(outputs, "fact_sample")[1:]
    ]
    assert sample_agent_ids == "B2 A1 A1 A1 A1 A1 A2 A2 A3 A4 A1 ZZ".split()


def test_cli_applies_settings_file(spark, settings, tmp_path):
    write_files(
        tmp_path,
        {
            "raw/mine.csv": "Vendeur,Signé le\nA1,09/03/2024\n".encode(),
            "shared/x.csv": AGENTS_CSV,
        },
    )
    (tmp_path / "settings.yml").write_text(f"""
        output_dir: {settings.output_dir}
        ingest: {{local_dir: {tmp_path}/raw, remote_dir: {tmp_path}/shared, remote_enabled: false}}
        market: {{pages: {tmp_path}/absent, enabled: false}}
        model: {{deals_table: mine, dayfirst: true, aliases: {{compromise_signed_at: [Signé le]}}}}
    """)
    main([str(tmp_path / "settings.yml"), "--ingest", "--market"])
    with pytest.raises(SystemExit, match="1"):
        main([str(tmp_path / "settings.yml"), "--report"])
    main([str(tmp_path / "settings.yml"), "--model"])

    outputs = Outputs(spark, settings.output_dir)
    assert {path.name for path in Path(settings.output_dir).iterdir()} == {
        "warehouse",
        "marts",
    }
    assert_rows_equal(
        outputs.warehouse.catalog().select("table_name"),
        [("agents",), ("deals",), ("mine",)],
    )
    assert_rows_equal(
        outputs.marts.read("fact_deal"),
        [(1, "A1", datetime(2024, 3, 9), None, None, "2024-03")],
    )


def test_loads_example_settings():
    example = Settings.from_yaml(Path(__file__).parents[1] / "settings.example.yml")
    assert example.market == MarketSettings("/data/fetches/market_pages.parquet")
    assert (
        "sex" in example.model.aliases["agent_sex"]
        and "mail" in example.model.aliases["agent_email"]
    )


def test_rejects_stale_marts_after_failed_run(spark, settings, tmp_path):
    def fail_on_progress(written):
        raise OSError("made-up failure")

    run(spark, settings)
    write_files(tmp_path, {"raw/2024/deals.csv": DEALS_CSV + b"A5,2025-01-01,,1\n"})
    with pytest.raises(OSError):
        run(spark, settings, progress=fail_on_progress)
    with pytest.raises(MissingTableError, match="older than"):
        run(spark, settings, ["report"])
    outputs = run(
        spark, replace(settings, ingest=IngestSettings()), ["model", "report"]
    )
    assert _read_exported_lines(outputs, "funnel")[-2:] == [
        "2025-01,1,0,1.0",
        ",0,1,50.0",
    ]
    assert outputs.marts.read("fact_deal").count() == 11


def test_warehouse_with_only_underscore_prefixed_tables_is_treated_as_empty(
    spark, tmp_path
):
    write_files(tmp_path, {"raw/_draft.csv": DEALS_CSV})
    with pytest.raises(EmptyWarehouseError):
        run(
            spark,
            Settings(
                str(tmp_path / "out"), IngestSettings(local_dir=str(tmp_path / "raw"))
            ),
        )


def test_rejects_unknown_stage(spark, settings):
    with pytest.raises(ValueError, match="modle"):
        run(spark, settings, ["modle"])


def test_reconciliation_fails_for_inconsistent_marts(spark, settings):
    marts = run(spark, settings, ["ingest", "model"]).marts
    altered_rows = [
        row
        for row in to_row_tuples(marts.read(model.FUNNEL))
        if row[0] not in (None, "2024-07")
    ] + [("2024-07", 1, 0, 400.01)]
    marts.write(
        model.FUNNEL,
        spark.createDataFrame(altered_rows, marts.read(model.FUNNEL).schema),
    )
    with pytest.raises(ReconciliationError, match="months: 2024-07, undated"):
        model.reconcile_marts(marts)


def test_unresolved_fields_are_typed_nulls(spark, tiny_dir):
    minimal_df = spark.range(1).selectExpr("7.0D AS matricule", "id AS row_no")
    assert to_row_tuples(conform.dim_agent(minimal_df)) == [("7", *[None] * 6)]
    assert (
        conform.dim_agent(minimal_df).dtypes
        == conform.dim_agent(read_export(spark, tiny_dir, "agent_export")).dtypes
    )
    assert (
        conform.fact_deal(minimal_df).dtypes
        == conform.fact_deal(read_export(spark, tiny_dir, "deal_export")).dtypes
    )
