"""Scan the raw zone, reading any number of CSV files, workbooks and Parquet files in a single job.

The input is a DataFrame of files with ``origin``, ``path`` and either the file ``content`` or
the ``root`` folder to read from. Other columns, such as an id, are passed through.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedflow.errors import UnreadableFileError
from deedflow.functions.sql import literals
from deedflow.functions.text import table_name
from deedflow.sources.cells import common_family_sql, family_bitmask_sql
from deedflow.sources.csv_files import decode_csv
from deedflow.sources.folders import open_file
from deedflow.sources.headers import clean_headers
from deedflow.sources.parquet_files import decode_parquet, profile_parquet
from deedflow.sources.raw_table import (
    BOOLEAN,
    NUMBER,
    ROWS_PER_CHUNK,
    TEXT,
    TIME,
    Chunk,
    Opener,
)
from deedflow.sources.tasks import flat_map, map_batches, repartition_small_scan
from deedflow.sources.workbooks import decode_workbook

LOCAL, REMOTE = "local", "remote"
FORMATS = ("csv", "xlsx", "xls", "parquet")
# File identifier used in manifests and reports.
SOURCE_FILE_EXPR = f"concat(IF(origin = '{REMOTE}', 'drive:', ''), path) AS source_file"

_DECODERS = {"csv": decode_csv, "xlsx": decode_workbook, "parquet": decode_parquet}
_METADATA_SCHEMA = """
    sheet_pos INT, sheet_name STRING, signature STRING, reason STRING,
    head STRUCT<
        row_count BIGINT, headers ARRAY<STRING>, cols ARRAY<STRING>, families ARRAY<STRING>, types ARRAY<STRING>
    >
"""
_ROW_SCHEMA = "row_pos BIGINT, cells ARRAY<STRING>, kinds STRING"
_NULL_ROW_CHUNK = Chunk(pa.nulls(1, pa.list_(pa.string())), pa.nulls(1, pa.string()))


class _RecordGroup(NamedTuple):
    """Records sharing ``_METADATA_SCHEMA`` values: data rows starting at ``first_row``, or one metadata-only record."""

    about: dict
    first_row: int = 0
    chunk: Chunk = _NULL_ROW_CHUNK


def discover(files: DataFrame) -> DataFrame:
    """Select the files eligible for ingestion and add their ``format`` and ``stem``.

    Includes local files at any depth and direct children of the remote folder, provided they have
    a recognized extension. File contents are not inspected.
    """
    name_expr = "substring_index(path, '/', -1)"
    return (
        files.where(
            f"origin = '{LOCAL}' OR origin = '{REMOTE}' AND NOT contains(path, '/')"
        )
        .selectExpr("*", f"lower(substring_index({name_expr}, '.', -1)) AS format")
        .selectExpr(
            "*", f"left({name_expr}, length({name_expr}) - length(format) - 1) AS stem"
        )
        .where(f"format IN ({literals(FORMATS)}) AND stem != ''")
    )


def decode(
    files: DataFrame, passthrough_exprs: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Decode discovered files into records, each including the SQL expressions ``passthrough_exprs``.

    There are three record types. Each table produces one metadata record with ``head`` set, plus one
    data record per row with ``row_pos``, ``cells`` and the ``signature`` of its cleaned column names.
    An unreadable file produces one error record with the ``reason`` and no ``head`` record.
    ``max_rows`` limits output for previews and header scans; files are still validated in full.
    """
    inputs = repartition_small_scan(files).selectExpr(
        *passthrough_exprs, "format AS _format", _source(files)
    )
    metadata_schema = StructType.fromDDL(_METADATA_SCHEMA)
    metadata_arrow_schema = to_arrow_schema(metadata_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(["_format", "_source"])
            buffer = []
            buffered_rows = 0
            for file_idx, file_format in enumerate(batch["_format"].to_pylist()):
                for group in _pieces(
                    file_format,
                    _make_opener(batch["_source"][file_idx].as_py()),
                    max_rows,
                ):
                    buffer.append((file_idx, group))
                    buffered_rows += len(group.chunk.cells)
                    if buffered_rows >= ROWS_PER_CHUNK:
                        yield _build_record_batch(
                            passthrough, buffer, metadata_arrow_schema
                        )
                        buffer, buffered_rows = [], 0
            if buffer:
                yield _build_record_batch(passthrough, buffer, metadata_arrow_schema)

    return map_batches(
        inputs,
        decode_batches,
        StructType(
            [*inputs.schema[:-2], *metadata_schema, *StructType.fromDDL(_ROW_SCHEMA)]
        ),
    )


def _source(files: DataFrame) -> str:
    return f"{'content' if 'content' in files.columns else 'struct(root, path)'} AS _source"


def _make_opener(source: bytes | dict) -> Opener:
    return (
        partial(pa.BufferReader, source)
        if isinstance(source, bytes)
        else partial(open_file, **source)
    )


def _pieces(
    file_format: str, opener: Opener, max_rows: int | None
) -> Iterator[_RecordGroup]:
    try:
        if file_format not in _DECODERS:
            raise UnreadableFileError("unsupported format")
        for table in _DECODERS[file_format](opener):
            sheet = {"sheet_pos": table.sheet_pos, "sheet_name": table.sheet_name}
            cols, rows_read = clean_headers(table.headers), 0
            row_metadata = {**sheet, "signature": ",".join(cols)}
            for cells, kinds in table.chunks:
                rows_to_emit = (
                    len(cells)
                    if max_rows is None
                    else min(len(cells), max_rows - rows_read)
                )
                if rows_to_emit > 0:
                    yield _RecordGroup(
                        row_metadata,
                        rows_read + 1,
                        Chunk(cells[:rows_to_emit], kinds[:rows_to_emit]),
                    )
                rows_read += len(cells)
            yield _RecordGroup(
                {
                    **sheet,
                    "head": (
                        table.row_count,
                        table.headers,
                        cols,
                        table.families,
                        table.types,
                    ),
                }
            )
    except UnreadableFileError as error:
        yield _RecordGroup({"reason": str(error)})


def _build_record_batch(
    files: pa.RecordBatch,
    buffer: list[tuple[int, _RecordGroup]],
    metadata_schema: pa.Schema,
) -> pa.RecordBatch:
    """Expand ``(file index, record group)`` pairs into one batch without creating a Python object per row."""
    file_indices, groups = zip(*buffer)
    counts = np.array([len(group.chunk.cells) for group in groups])
    group_indices = np.repeat(np.arange(len(groups)), counts)
    first_rows = np.array([group.first_row for group in groups])
    row_pos = (first_rows - (counts.cumsum() - counts))[group_indices] + np.arange(
        len(group_indices)
    )
    passthrough = files.take(np.array(file_indices)[group_indices])
    metadata = pa.RecordBatch.from_pylist(
        [group.about for group in groups], metadata_schema
    ).take(group_indices)
    row_arrays = [
        pa.array(row_pos, mask=row_pos == 0),
        *map(pa.concat_arrays, zip(*[group.chunk for group in groups])),
    ]
    names = [
        *passthrough.schema.names,
        *metadata_schema.names,
        "row_pos",
        *Chunk._fields,
    ]
    return pa.record_batch(
        [*passthrough.columns, *metadata.columns, *row_arrays], names
    )


def summarize_tables(records: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return one row per table, including ``extra_exprs``. Records must be decoded with ``origin, path, stem``."""
    name_expr = f"{table_name('stem', 'sheet_name')} AS table_name"
    metadata_records = records.where("head IS NOT NULL")
    return metadata_records.selectExpr(
        name_expr,
        "origin",
        "path",
        "sheet_pos",
        "head.row_count",
        "head.cols",
        *extra_exprs,
    )


def list_candidate_tables(files: DataFrame) -> DataFrame:
    """Dry-run ingestion: list readable tables with row counts and columns, before resolving name collisions."""
    return summarize_tables(
        decode(discover(files), ["origin", "path", "stem"], max_rows=0)
    )


def find_unreadable_files(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys, reason`` for each file that failed to decode."""
    return records.where("reason IS NOT NULL").select(*keys, "reason")


def column_names(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the cleaned column names of every readable file and sheet."""
    return (
        decode(files, keys, max_rows=0)
        .selectExpr(*keys, "sheet_pos", "posexplode(head.cols) AS (at, column_name)")
        .selectExpr(*keys, "sheet_pos", "at + 1 AS col_pos", "column_name")
    )


def explode_cells(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode records into one row per data cell: ``keys, col_pos, value, kind``."""
    return records.selectExpr(
        *keys, "kinds", "posexplode(cells) AS (at, value)"
    ).selectExpr(
        *keys, "at + 1 AS col_pos", "value", "substr(kinds, at + 1, 1) AS kind"
    )


def explode_csv_cells(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per decoded CSV cell, with its value as an untrimmed string or null."""
    return explode_cells(records, [*keys, "row_pos"]).drop("kind")


def infer_csv_types(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Infer each CSV column's type from all of its values, and count its non-null and null values."""
    # Treat the metadata record as a row of nulls so that header-only files still report their columns.
    cells = decode(files.where("format = 'csv'"), keys).selectExpr(
        *keys,
        "row_pos",
        "posexplode(coalesce(cells, array_repeat(string(NULL), size(head.cols)))) AS (at, value)",
    )
    classified_cells = cells.selectExpr("*", f"{family_bitmask_sql('value')} AS fits")
    return classified_cells.groupBy(*keys, F.expr("at + 1 AS col_pos")).agg(
        F.expr(f"{common_family_sql('fits')} AS data_type"),
        F.expr("count(value) AS value_count"),
        F.expr("count(row_pos) - count(value) AS null_count"),
    )


def preview_csv(files: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """Return the cells in the first ``n`` rows of each CSV file, with their original headers."""
    return (
        decode(files.where("format = 'csv'"), keys, max_rows=n)
        .selectExpr(
            *keys,
            "row_pos",
            "cells",
            f"max(head.headers) OVER (PARTITION BY {', '.join(keys)}) AS headers",
        )
        .selectExpr(*keys, "row_pos", "headers", "posexplode(cells) AS (at, value)")
        .selectExpr(
            *keys, "row_pos", "at + 1 AS col_pos", "headers[at] AS header", "value"
        )
    )


def explode_workbook_cells(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each non-null workbook data cell in the value column for its type. Records must include ``stem``."""
    named_records = records.selectExpr(
        "*", f"{table_name('stem', 'sheet_name')} AS table_name"
    )
    return (
        explode_cells(named_records, [*keys, "sheet_pos", "row_pos", "table_name"])
        .where("value IS NOT NULL")
        .selectExpr(
            *keys,
            "sheet_pos",
            "row_pos",
            "col_pos",
            "table_name",
            f"IF(kind IN ('{TEXT}', '{BOOLEAN}'), value, NULL) AS text_value",
            f"IF(kind = '{NUMBER}', try_cast(value AS DOUBLE), NULL) AS number_value",
            f"IF(kind = '{TIME}', try_cast(value AS TIMESTAMP_NTZ), NULL) AS time_value",
        )
    )


def profile_parquet_columns(
    files: DataFrame, passthrough_exprs: Sequence[str]
) -> DataFrame:
    """Profile the top-level columns of each Parquet file. Unreadable files report only a ``reason``."""
    inputs = repartition_small_scan(files.where("format = 'parquet'")).selectExpr(
        *passthrough_exprs, _source(files)
    )
    schema = "col_pos INT, header STRING, data_type STRING, row_count BIGINT, null_count BIGINT, reason STRING"
    return flat_map(inputs, ["_source"], _profile_parquet_or_error, schema)


def _profile_parquet_or_error(source: bytes | dict) -> list[tuple]:
    try:
        return [(*column, None) for column in profile_parquet(_make_opener(source))]
    except UnreadableFileError as error:
        return [(None, None, None, None, None, str(error))]
