"""Single-stage and end-to-end runs, from the central exports to the marts, report and export bundle."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from deedflow.errors import MissingTableError
from deedflow.functions.money import money_sum
from deedflow.functions.sql import literal
from deedflow.plans.marts import dim_agent, fact_deal
from deedflow.runner import Outputs, run
from deedflow.settings import IngestSettings, MarketSettings, ModelSettings, Settings
from deedflow.sources.exports import export_path
from deedflow.stages import ingest, market, model, report
from deedflow.storage.scratch import scratch_folder

_CENTRAL_EXPORTS = ("agent_export", "deal_export", "mandate_export")
_MODEL = ModelSettings(order_column="row_no")


class _SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a stage."""


def _build_settings(
    spark: SparkSession, data_dir: str, export_names: tuple[str, ...]
) -> Settings:
    return Settings(
        output_dir=scratch_folder(spark, "run"),
        ingest=IngestSettings(
            local_dir=data_dir,
            only=[f"{name}.parquet" for name in export_names],
            standalone_bytes=0,
        ),
        market=MarketSettings(pages=export_path(data_dir, "market_pages")),
        model=_MODEL,
    )


def _build_outputs_with_marts(spark: SparkSession, data_dir: str) -> Outputs:
    outputs = Outputs(spark, scratch_folder(spark, "run"))
    model.write_marts(
        outputs.marts, dim_agent(spark, data_dir), fact_deal(spark, data_dir)
    )
    return outputs


def _total_fees_sql(table: DataFrame) -> str:
    sum_exprs = [
        money_sum(name) for name in ("fees_ht", "fees_0_6") if name in table.columns
    ]
    return f"{sum_exprs[0] if sum_exprs else 'double(NULL)'} AS fees"


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages and return the row count and total fees of each output table."""
    outputs = run(spark, _build_settings(spark, data_dir, _CENTRAL_EXPORTS))
    tables_by_stage = {
        "ingest": {name: outputs.warehouse.table(name) for name in _CENTRAL_EXPORTS},
        "market": {
            market.MARKET_TABLE: market.read_cached_table_rows(outputs.market),
            market.MARKET_LINKS: outputs.market.read(market.MARKET_LINKS),
        },
        "model": {name: outputs.marts.read(name) for name in model.MART_DEPENDENCIES},
        "report": {
            name: report.read_exported(spark, outputs.export_dir, name)
            for name in report.EXPORT_SCHEMAS
        },
    }
    summaries = [
        table.selectExpr(
            f"'{stage}' AS stage",
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            _total_fees_sql(table),
        )
        for stage, tables in tables_by_stage.items()
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, summaries)


def resume_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure partway through the model stage, rerun it from the warehouse, then run the report stage.

    Returns the exported funnel, which must match that of an uninterrupted run.
    """
    settings = _build_settings(spark, data_dir, ("agent_export", "deal_export"))

    def inject_failure(written_marts: list[str]) -> None:
        raise _SimulatedFailure(written_marts)

    run(spark, settings, ["ingest"])
    with suppress(_SimulatedFailure):
        run(spark, settings, ["model"], progress=inject_failure)
    try:
        run(spark, settings, ["report"])
    except MissingTableError:
        run(spark, settings, ["model"])
    else:
        raise RuntimeError("The report stage ran on unfinished marts.")
    return report.read_exported(
        spark, run(spark, settings, ["report"]).export_dir, "funnel"
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model stage on a warehouse of the central exports, and summarize each mart."""
    outputs = Outputs(spark, scratch_folder(spark, "run"))
    ingest.attach(
        outputs.warehouse,
        {name: export_path(data_dir, name) for name in _CENTRAL_EXPORTS},
    )
    model.build_marts(outputs.warehouse, outputs.marts, _MODEL)
    return model.summarize_marts(outputs.marts)


def build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, then compute and write the management report metrics from them."""
    outputs = _build_outputs_with_marts(spark, data_dir)
    return report.build_report(outputs.marts, outputs.reports).drop("generated_at")


def export_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, export them as CSV, then read back and summarize each dataset."""
    outputs = _build_outputs_with_marts(spark, data_dir)
    report.export_bundle(outputs.marts, outputs.export_dir)

    def summarize_dataset(name: str) -> DataFrame:
        df = report.read_exported(spark, outputs.export_dir, name)
        return df.selectExpr(
            f"'{name}' AS dataset",
            "count(*) AS row_count",
            f"{literal(','.join(df.columns))} AS cols",
            _total_fees_sql(df),
            " + ".join(f"count_if({column} IS NULL)" for column in df.columns)
            + " AS null_cells",
        )

    return reduce(DataFrame.union, map(summarize_dataset, report.EXPORT_SCHEMAS))
