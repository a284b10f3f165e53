"""Queries that ingest raw files into a warehouse, profile it and build downstream tables."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.functions.sql import literal
from deedflow.operators import branches, catalog
from deedflow.operators.joins import skew_aware_join
from deedflow.plans import LAST_YEAR
from deedflow.plans.marts import create_scratch_table_folder
from deedflow.sources.exports import read_export
from deedflow.sources.raw_files import (
    LOCAL,
    REMOTE,
    SOURCE_FILE_EXPR,
    list_candidate_tables,
)
from deedflow.stages import consolidate, ingest, model, publish
from deedflow.storage.scratch import materialize, scratch_folder
from deedflow.storage.warehouse import Warehouse

# Select expressions for a human-readable summary of a stored table.
TABLE_SUMMARY_EXPRS = (SOURCE_FILE_EXPR, "row_count", "array_join(cols, ',') AS cols")


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse on shared scratch storage."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def _ingest_into_warehouse(
    spark: SparkSession, data_dir: str, origins: tuple[str, ...] = ingest.ORIGINS
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    ingest.ingest_files(warehouse, read_export(spark, data_dir, "raw_files"), origins)
    return warehouse


def _dry_run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog that ingestion would produce, without writing any rows."""
    return catalog.resolve_name_conflicts(
        list_candidate_tables(read_export(spark, data_dir, "raw_files"))
    )


def ingest_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the local folder recursively, normalizing headers and trimming text, and list the stored tables."""
    return (
        _ingest_into_warehouse(spark, data_dir, (LOCAL,))
        .catalog()
        .selectExpr("table_name", *TABLE_SUMMARY_EXPRS)
    )


def ingest_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the remote folder's top-level files, preserving raw values, and list the stored tables."""
    return (
        _ingest_into_warehouse(spark, data_dir, (REMOTE,))
        .catalog()
        .selectExpr("table_name", *TABLE_SUMMARY_EXPRS)
    )


def ingest_both_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both origins into one warehouse, and flag the local tables that overrode a remote one."""
    warehouse = _ingest_into_warehouse(spark, data_dir)
    remote_tables = warehouse.manifest(REMOTE).selectExpr(
        "table AS table_name", "true AS also_remote"
    )
    overrode_remote_expr = (
        f"origin = '{LOCAL}' AND also_remote IS NOT NULL AS overrode_remote"
    )
    tables = warehouse.catalog().join(remote_tables, "table_name", "left")
    return tables.selectExpr(
        "table_name", "origin", *TABLE_SUMMARY_EXPRS, overrode_remote_expr
    )


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both origins and read back their JSON manifests, which also list overridden remote tables."""
    warehouse = _ingest_into_warehouse(spark, data_dir)
    manifest_exprs = (
        "table AS table_name",
        "source_file",
        "rows AS row_count",
        "array_join(cols, ',') AS cols",
    )
    remote_manifest = warehouse.manifest(REMOTE).selectExpr(
        f"'{REMOTE}' AS origin", *manifest_exprs
    )
    return remote_manifest.union(
        warehouse.manifest(LOCAL).selectExpr(f"'{LOCAL}'", *manifest_exprs)
    )


def shadowed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readable tables that ingestion drops due to name collisions, such as each branch's ``export.csv``."""
    return catalog.find_shadowed_tables(
        list_candidate_tables(read_export(spark, data_dir, "raw_files"))
    )


def reingest_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest local files modified before ``LAST_YEAR``, then the rest, and mark tables as added, replaced or kept."""
    files = read_export(spark, data_dir, "raw_files")
    warehouse = create_scratch_warehouse(spark)
    is_before_cutoff = f"modified_at < TIMESTAMP_NTZ '{LAST_YEAR}-01-01'"
    initial_tables = ingest.ingest_files(
        warehouse, files.filter(is_before_cutoff), [LOCAL]
    )
    incremental_tables = ingest.ingest_files(
        warehouse, files.filter(f"NOT {is_before_cutoff}"), [LOCAL]
    )
    status_expr = "CASE WHEN sent_before AND sent_now THEN 'replaced' WHEN sent_now THEN 'added' ELSE 'kept' END AS status"
    return (
        warehouse.catalog()
        .join(
            initial_tables.selectExpr("table_name", "true AS sent_before"),
            "table_name",
            "left",
        )
        .join(
            incremental_tables.selectExpr("table_name", "true AS sent_now"),
            "table_name",
            "left",
        )
        .selectExpr("table_name", *TABLE_SUMMARY_EXPRS, status_expr)
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both origins and profile every stored column."""
    return consolidate.profile_columns(_ingest_into_warehouse(spark, data_dir))


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each table's columns to the canonical agent and deal fields."""
    return catalog.alias_bindings(_dry_run_catalog(spark, data_dir))


def alias_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headers that fuzzy-match an alias of an unresolved field, as candidates for the alias map."""
    return catalog.alias_near_misses(_dry_run_catalog(spark, data_dir))


def pick_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each table as an agent source and as a deal source, and flag the best match for each."""
    return catalog.pick_tables(materialize(_dry_run_catalog(spark, data_dir)))


def consolidate_deal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the deal tables of all branches and write them as one fact table."""
    return create_scratch_table_folder(spark).write(
        model.FACT_DEAL,
        consolidate.consolidated_deals(_ingest_into_warehouse(spark, data_dir)),
    )


def consolidate_agent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the agent tables of all branches and write them as one dimension table."""
    return create_scratch_table_folder(spark).write(
        model.DIM_AGENT,
        consolidate.consolidated_agents(_ingest_into_warehouse(spark, data_dir)),
    )


def export_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every warehouse table as typed Parquet under its own name, and describe the exported columns."""
    export_dir = scratch_folder(spark, "typed-tables")
    publish.export_tables(_ingest_into_warehouse(spark, data_dir), export_dir)
    return publish.exported_columns(spark, export_dir)


def _load_branch_and_central_deals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = create_scratch_warehouse(spark)
    staged_tables = ingest.stage_files(
        warehouse, read_export(spark, data_dir, "raw_files")
    )
    central_deals = branches.get_central_deals(
        read_export(spark, data_dir, "deal_export")
    )
    return consolidate.audited_deals(warehouse, staged_tables), central_deals


def branch_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deals in any readable branch file that are missing from or differ from the central export."""
    return branches.find_discrepancies(*_load_branch_and_central_deals(spark, data_dir))


def deal_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ledger with one row per transaction, filling gaps in the central export from branch files."""
    branch_deals, central_deals = _load_branch_and_central_deals(spark, data_dir)
    branch_deals = materialize(branch_deals)
    folder = create_scratch_table_folder(spark, "ledger")
    folder.write("unidentified_deals", branch_deals.filter("transaction_id IS NULL"))
    file_key_expr = "concat(origin, ':', path) AS file"
    file_metadata = read_export(spark, data_dir, "raw_files").selectExpr(
        file_key_expr, "modified_at", "file_id"
    )
    enriched_deals = skew_aware_join(
        branch_deals.selectExpr("*", file_key_expr),
        file_metadata,
        "file",
        "inner",
        spread_by="row_pos",
    )
    return folder.write("deal_ledger", branches.ledger(enriched_deals, central_deals))


def raw_zone_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw files, build the marts from the best-scoring agent and deal tables, and summarize each mart."""
    marts = create_scratch_table_folder(spark)
    agents_table, deals_table = model.build_marts(
        _ingest_into_warehouse(spark, data_dir), marts
    )
    source_table_exprs = (
        f"{literal(agents_table)} AS agents_table",
        f"{literal(deals_table)} AS deals_table",
    )
    return model.summarize_marts(marts).selectExpr(
        "mart", *source_table_exprs, "* EXCEPT (mart)"
    )


def branch_files_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw files, build the marts from all branch tables, and return the agent-month mart."""
    marts = create_scratch_table_folder(spark)
    model.build_marts_from_all(_ingest_into_warehouse(spark, data_dir), marts)
    return model.read_mart(marts, model.AGENT_MONTH)
