"""Ingest stage: load raw files into warehouse tables, and write manifests and an unreadable-files report.

Headers are normalized, and strings from local files are trimmed. An ingested table fully overwrites
the stored table of the same name; other tables are unaffected. Local tables take precedence over
remote ones, as if the remote folder were loaded first. In practice both are decoded in one job and
registered in the catalog together.
"""

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from deedflow.errors import UnreadableFileError
from deedflow.functions.sql import literals
from deedflow.operators.catalog import resolve_name_conflicts
from deedflow.session import run_concurrently, create_local_dataframe
from deedflow.sources.folders import list_folder
from deedflow.sources.raw_files import LOCAL, REMOTE, discover, find_unreadable_files
from deedflow.stages import standalone
from deedflow.stages.packing import pack_files
from deedflow.storage.batches import AppendTable
from deedflow.storage.paths import resolve_existing_uri
from deedflow.storage.scratch import materialize, scratch_folder
from deedflow.storage.warehouse import (
    CATALOG_SCHEMA,
    DATASETS_AT_ONCE,
    EXTERNAL,
    Entry,
    Warehouse,
    scan_in_order,
)

ORIGINS = (REMOTE, LOCAL)
# Files of at least this size justify dedicated Spark jobs. The resulting table reads the same either way.
STANDALONE_BYTES = 32 << 20
_BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 << 10


def ingest_files(
    warehouse: Warehouse, files: DataFrame, origins: Sequence[str] = ORIGINS
) -> DataFrame:
    """Ingest a DataFrame of files (``origin, path, content``) and return the resulting catalog entries."""
    load_id = _generate_load_id()
    entries, rejected = pack_files(
        warehouse, load_id, discover(files).filter(f"origin IN ({literals(origins)})")
    )
    return _publish_load(warehouse, load_id, entries, rejected, origins)


def stage_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Stage a DataFrame of files for auditing and return all table entries, including name conflicts.

    Unreadable files are reported as in ``ingest_files``. The catalog and manifests are not modified.
    """
    load_id = _generate_load_id()
    entries, rejected = pack_files(warehouse, load_id, discover(files))
    jobs = partial(materialize, entries), partial(
        warehouse.write_rejected, load_id, rejected
    )
    return run_concurrently(warehouse.spark, *jobs)[0]


def ingest_folders(
    warehouse: Warehouse,
    local_dir: str | None = None,
    remote_dir: str | None = None,
    include_paths: Sequence[str] = (),
    standalone_bytes: int = STANDALONE_BYTES,
) -> DataFrame | None:
    """Ingest ``remote_dir`` (top level only) and ``local_dir`` (recursively), as in ``ingest_files``.

    Unset or missing folders are skipped; if both are, this is a no-op. ``include_paths`` restricts the
    run to the given relative paths. Datasets, and CSV or Parquet files that are explicitly included or
    at least ``standalone_bytes`` in size, are split across tasks; any other file is read by a single task.
    """
    spark = warehouse.spark
    load_id = _generate_load_id()
    recursive = not include_paths or any("/" in path for path in include_paths)
    listings = {
        origin: listing.withColumn("origin", F.lit(origin))
        for origin, folder in ((REMOTE, remote_dir), (LOCAL, local_dir))
        if folder
        and (
            listing := list_folder(
                spark, folder, recursive and origin == LOCAL, include_paths
            )
        )
        is not None
    }
    if not listings:
        return None
    files = discover(reduce(DataFrame.union, listings.values()))
    if include_paths:
        files = files.filter(f"path IN ({literals(include_paths)})")

    is_standalone = f"is_folder OR format IN ('csv', 'parquet') AND size_bytes >= {0 if include_paths else standalone_bytes}"
    entries, rejected = _store_standalone_files(
        warehouse, load_id, files.filter(is_standalone)
    )
    files_to_pack = files.filter(f"NOT ({is_standalone})")
    if cost_bytes := files_to_pack.selectExpr(
        f"sum(size_bytes + {_OPEN_COST_BYTES})"
    ).first()[0]:
        packed, unreadable = pack_files(
            warehouse,
            load_id,
            files_to_pack.repartition(cost_bytes // _BYTES_PER_TASK + 1),
        )
        entries = entries.union(packed)
        rejected = rejected.union(unreadable)
    return _publish_load(warehouse, load_id, entries, rejected, list(listings))


def ingest_csv(
    warehouse: Warehouse, name: str, path: str, schema: str | None = None
) -> DataFrame:
    """Ingest a CSV export of any size (a file or a folder of part files) as table ``name`` and return it.

    ``schema`` declares types by normalized column name and skips the schema inference pass;
    undeclared columns are strings. If the export is corrupt, raises ``UnreadableFileError`` and
    leaves the existing table unchanged.
    """
    load_id = _generate_load_id()
    df = standalone.read_typed_csv(warehouse.spark, path, schema)
    entry = standalone.store_table(
        warehouse, f"loads/{load_id}/table-0", df, name, LOCAL, str(path)
    )
    warehouse.entries.upsert(
        load_id, create_local_dataframe(warehouse.spark, [entry], CATALOG_SCHEMA)
    )
    return warehouse.table(name)


def attach(warehouse: Warehouse, datasets: Mapping[str, str]) -> None:
    """Register Parquet files or datasets as named external tables, without copying or trimming them."""
    spark = warehouse.spark

    def build_entry(name: str, path: str) -> Entry:
        df = scan_in_order(spark, path)
        return Entry.of_dataset(
            df,
            df.count(),
            name,
            LOCAL,
            str(path),
            EXTERNAL,
            resolve_existing_uri(spark, path),
        )

    entries = run_concurrently(
        spark, *[partial(build_entry, name, path) for name, path in datasets.items()]
    )
    warehouse.entries.upsert(
        _generate_load_id(),
        create_local_dataframe(spark, entries, CATALOG_SCHEMA).coalesce(1),
    )


def _generate_load_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"


def _store_standalone_files(
    warehouse: Warehouse, load_id: str, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Store each file as a standalone table and return the catalog entries and the unreadable files."""
    spark = warehouse.spark
    schema = f"{CATALOG_SCHEMA}, reason STRING"

    def try_store_file(index: int, file: Row) -> tuple:
        try:
            return (
                *standalone.store_file(
                    warehouse, f"loads/{load_id}/table-{index}", file
                ),
                None,
            )
        except UnreadableFileError as error:
            return (
                None,
                file.origin,
                file.path,
                *[None] * (len(Entry._fields) - 3),
                str(error),
            )

    # Collect one bounded batch of files at a time, spilling the results of earlier batches to storage.
    spilled = AppendTable(spark, scratch_folder(spark, "outcomes"))
    results = create_local_dataframe(spark, [], schema)
    for batch_index, batch in enumerate(
        batched(enumerate(files.toLocalIterator()), DATASETS_AT_ONCE)
    ):
        if batch_index:
            spilled.append(str(batch_index), results)
        results = create_local_dataframe(
            spark,
            run_concurrently(
                spark, *[partial(try_store_file, *file) for file in batch]
            ),
            schema,
        )
    results = results.union(spilled.read()) if spilled.exists else results
    return results.filter("reason IS NULL").drop("reason"), find_unreadable_files(
        results, ["origin", "path"]
    )


def _publish_load(
    warehouse: Warehouse,
    load_id: str,
    entries: DataFrame,
    rejected: DataFrame,
    origins: Sequence[str],
) -> DataFrame:
    """Upsert a load's catalog entries, write its reports, and return the entries deduplicated per origin."""
    spark = warehouse.spark
    resolved_entries, _ = run_concurrently(
        spark,
        partial(materialize, resolve_name_conflicts(entries, ["origin"])),
        partial(warehouse.write_rejected, load_id, rejected),
    )
    run_concurrently(
        spark,
        partial(
            warehouse.entries.upsert, load_id, resolve_name_conflicts(resolved_entries)
        ),
        *[
            partial(warehouse.write_manifest, origin, resolved_entries)
            for origin in origins
        ],
    )
    return resolved_entries
