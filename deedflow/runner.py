"""Batch pipeline entry point. Runs any subset of the ingest, market, model and report stages."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import SparkSession

from deedflow.session import run_concurrently
from deedflow.settings import Settings
from deedflow.stages.ingest import ingest_folders
from deedflow.stages.market import refresh_market
from deedflow.stages.model import ProgressCallback, build_marts, build_marts_from_all
from deedflow.stages.report import build_report, export_bundle
from deedflow.storage.paths import child, escape_glob
from deedflow.storage.tables import TableFolder
from deedflow.storage.warehouse import Warehouse

STAGES = ("ingest", "market", "model", "report")

_log = logging.getLogger(__name__)


class Outputs:
    """Storage locations for each stage's output under a single directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.warehouse = Warehouse(spark, child(output_dir, "warehouse"))
        self.market = TableFolder(spark, child(output_dir, "market"))
        self.marts = TableFolder(spark, child(output_dir, "marts"))
        self.reports = TableFolder(spark, child(output_dir, "reports"))
        self.export_dir = child(output_dir, "exports")


def run(
    spark: SparkSession,
    settings: Settings,
    stages: Collection[str] = STAGES,
    progress: ProgressCallback | None = None,
) -> Outputs:
    """Run the selected stages, always in the order of ``STAGES``.

    Each stage depends only on the persisted output of upstream stages, so a failed run can be
    resumed from the stage that failed.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose among {STAGES}."
        )
    outputs = Outputs(spark, settings.output_dir)
    ingest, market = settings.ingest, settings.market
    if "ingest" in stages:
        _log.info("Ingesting into %s", outputs.warehouse.root)
        remote_dir = ingest.remote_dir if ingest.remote_enabled else None
        ingest_folders(
            outputs.warehouse,
            ingest.local_dir,
            remote_dir,
            ingest.only,
            ingest.standalone_bytes,
        )
    if "market" in stages and market.enabled and market.pages:
        _log.info("Refreshing the market cache from %s", market.pages)
        refresh_market(spark.read.parquet(escape_glob(market.pages)), outputs.market)
    if "model" in stages and settings.model.all_tables:
        _log.info("Building the marts from all tables of agents and deals")
        build_marts_from_all(outputs.warehouse, outputs.marts, settings.model, progress)
    elif "model" in stages:
        source_tables = build_marts(
            outputs.warehouse, outputs.marts, settings.model, progress
        )
        _log.info(
            "Built the marts from the agents in %r and the deals in %r", *source_tables
        )
    if "report" in stages:
        _log.info("Writing the report and the export")
        run_concurrently(
            spark,
            partial(build_report, outputs.marts, outputs.reports),
            partial(export_bundle, outputs.marts, outputs.export_dir),
        )
    return outputs
