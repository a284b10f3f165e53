"""Storing any number of small files in one dataset, with one job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.text import strip
from deedflow.sources.cells import common_family_sql, family_bitmask_sql
from deedflow.sources.raw_files import (
    LOCAL,
    explode_cells,
    decode,
    summarize_tables,
    find_unreadable_files,
)
from deedflow.storage.paths import write_parquet
from deedflow.storage.warehouse import PACKED, Entry, Warehouse

_TABLE_KEY = ["file_no", "sheet_pos"]


def pack_files(
    warehouse: Warehouse, load: str, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Store the rows of discovered files; return their catalog entries, and the files passed over.

    The rows go from decoder to Parquet without a shuffle. Only one row per column is shuffled,
    to infer the types.
    """
    location = f"loads/{load}/packed"
    keep = [
        "monotonically_increasing_id() AS file_no",
        "origin",
        "path",
        "stem",
        "format",
    ]
    trimmed = (
        f"IF(origin = '{LOCAL}', transform(cells, cell -> {strip('cell')}), cells)"
    )
    decoded = decode(files, keep).withColumns(
        {"cells": F.expr(trimmed), "location": F.lit(location)}
    )
    # A table's entry names one part file, so a task must not start a second.
    records = write_parquet(decoded, warehouse.path(location), maxRecordsPerFile=0)

    families = "coalesce(families, inferred, array_repeat('string', size(cols)))"
    entries = (
        summarize_tables(
            records,
            "head.families",
            "head.types",
            "location",
            "_metadata.file_name AS part",
            "file_no",
        )
        .join(
            _infer_type_families(records.filter("format != 'parquet'")),
            _TABLE_KEY,
            "left",
        )
        .withColumns({"families": F.expr(families), "layout": F.lit(PACKED)})
        .select(*Entry._fields)
    )
    return entries, find_unreadable_files(records, ["origin", "path"])


def _infer_type_families(records: DataFrame) -> DataFrame:
    """For each table with rows, the family of each column, judged on all of its cells."""
    return (
        explode_cells(records, _TABLE_KEY)
        .selectExpr("*", f"{family_bitmask_sql('value', 'kind')} AS fits")
        .groupBy(*_TABLE_KEY, "col_pos")
        .agg(F.expr(f"{common_family_sql('fits')} AS family"))
        .groupBy(*_TABLE_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(col_pos, family))).family AS inferred"
            )
        )
    )
