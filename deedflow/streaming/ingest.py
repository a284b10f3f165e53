"""Streaming ingestion of raw files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deedflow.operators.catalog import PRECEDENCE, resolve_name_conflicts
from deedflow.session import run_concurrently
from deedflow.sources.raw_files import discover
from deedflow.stages.ingest import ORIGINS
from deedflow.stages.packing import pack_files
from deedflow.storage.scratch import materialize
from deedflow.storage.warehouse import Warehouse
from deedflow.streaming.sinks import start_foreach_batch


def keep_warehouse(
    files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the warehouse and its manifests from a stream of ``origin, path, content``.

    An incoming table replaces the existing table of the same name unless the existing one has higher
    precedence. The result matches a single batch ingest regardless of arrival order, and a
    redelivered file replaces its own table.
    """
    spark = warehouse.spark

    def ingest_batch(label: str, batch_df: DataFrame) -> list[str]:
        """Ingest a batch of files and return the origins that gained or lost a table."""
        tables, rejected = pack_files(warehouse, label, discover(batch_df))
        candidates, _ = run_concurrently(
            spark,
            partial(materialize, resolve_name_conflicts(tables)),
            partial(warehouse.write_rejected, label, rejected),
        )
        if not warehouse.entries.exists:
            warehouse.entries.upsert(label, candidates)
            return list(ORIGINS)
        existing = warehouse.entries.lookup(candidates.select("table_name"))
        existing = existing.selectExpr(
            "table_name", f"{PRECEDENCE} AS rival", "origin AS ousted"
        )
        accepted = candidates.join(existing, "table_name", "left").filter(
            f"rival IS NULL OR {PRECEDENCE} >= rival"
        )
        accepted = materialize(accepted)
        origins = accepted.selectExpr(
            "array_union(collect_set(origin), collect_set(ousted))"
        )
        upsert = partial(
            warehouse.entries.upsert, label, accepted.drop("rival", "ousted")
        )
        return run_concurrently(spark, origins.first, upsert)[0][0]

    def process_batch(label: str, batch_df: DataFrame) -> None:
        # On replay, rewrite both manifests: the previous attempt may have stopped before writing either.
        changed_origins = (
            ORIGINS if label in warehouse.entries else ingest_batch(label, batch_df)
        )
        catalog = (
            materialize(warehouse.catalog())
            if len(changed_origins) > 1
            else warehouse.catalog()
        )
        run_concurrently(
            spark,
            *[
                partial(warehouse.write_manifest, origin, catalog)
                for origin in changed_origins
            ],
        )

    return start_foreach_batch(files, warehouse.root, process_batch, interval)
