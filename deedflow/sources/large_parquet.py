"""Read a Parquet file or dataset of any size, distributing its row groups across tasks.

Spark's built-in reader rejects nanosecond timestamps and names that start with ``_``, and maps some
column types differently from ``parquet_files``. Reusing that module's type mapping ensures that a
table has the same types and values regardless of file size.
"""

import json
import posixpath
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from deedflow.errors import UnreadableFileError
from deedflow.operators.ordering import with_row_number
from deedflow.session import create_local_dataframe
from deedflow.sources.cells import parse_type_json
from deedflow.sources.folders import is_marker_sql, list_folder, open_file
from deedflow.sources.headers import ERROR, ROW_ORDER, clean_headers
from deedflow.sources.parquet_files import (
    INVALID_PARQUET_REASON,
    resolve_column_type,
    typed_column,
    unreadable_on_error,
    iter_validated_batches,
)
from deedflow.sources.tasks import flat_map, map_batches
from deedflow.storage.scratch import materialize

_ROW_GROUP_SCHEMA = "part STRING, row_group INT, rows BIGINT, bytes BIGINT, columns STRING, reason STRING"
_BYTES_PER_TASK = 128 << 20
# Placeholder that Hive and Spark use in directory names for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_large_parquet(
    spark: SparkSession, root: str, path: str, is_folder: bool
) -> tuple[DataFrame, list[str]]:
    """Read the table at ``path`` under the URI ``root`` and return it with each column's type family.

    Column names are normalized. ``ROW_ORDER`` numbers the rows from 1, with part files sorted by name.
    Columns missing from a part file are null, and ``key=value`` folders become string partition columns.
    A corrupt row group produces a row with the reason in ``ERROR``; a corrupt footer or a type conflict
    raises ``UnreadableFileError``.
    """
    if is_folder:
        root = posixpath.join(root, path)
        row_groups_df, part_schemas, num_row_groups, total_bytes = _read_footers(
            spark, root
        )
    else:
        root, name = posixpath.split(posixpath.join(root, path))
        row_groups = list(_read_row_group_metadata(root, name))
        last_rows = np.cumsum([num_rows for _, _, num_rows, *_ in row_groups]).tolist()
        row_groups_df = create_local_dataframe(
            spark,
            [(*group, last_row) for group, last_row in zip(row_groups, last_rows)],
            f"{_ROW_GROUP_SCHEMA}, last_row BIGINT",
        )
        part_schemas = [row_groups[0][-2:]]
        num_row_groups = len(row_groups)
        total_bytes = sum(group[3] for group in row_groups)

    column_types = _merged(part_schemas)
    schema = StructType().add(ROW_ORDER, "long").add(ERROR, "string")
    for name, (_, type_json) in column_types.items():
        schema.add(name, parse_type_json(type_json))
    num_tasks = min(
        num_row_groups,
        max(spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK),
    )
    splits_df = row_groups_df.where("rows > 0").select(
        "part", "row_group", "rows", "last_row"
    )
    decoded_df = map_batches(
        splits_df.repartition(num_tasks) if num_tasks > 1 else splits_df,
        partial(_decode_row_groups, root, schema),
        schema,
    )
    return decoded_df.to(StructType([*schema[2:], *schema[:2]])), [
        family for family, _ in column_types.values()
    ]


def _read_footers(
    spark: SparkSession, root: str
) -> tuple[DataFrame, list[tuple], int, int]:
    """Read part file footers on the executors, collecting only the distinct schemas, ordered by first part file."""
    parts_df = (
        list_folder(spark, root)
        .where(f"size_bytes > 0 AND NOT {is_marker_sql('path')}")
        .select("root", "path")
    )
    repartitioned_df = parts_df.repartition(spark.sparkContext.defaultParallelism)
    row_groups_df = materialize(
        flat_map(
            repartitioned_df,
            ["root", "path"],
            _read_row_group_metadata,
            _ROW_GROUP_SCHEMA,
        )
    )
    schema_stats = (
        row_groups_df.groupBy("columns", "reason")
        .agg(F.min("part"), F.count("*"), F.sum("bytes"))
        .collect()
    )
    if not schema_stats:
        raise UnreadableFileError(INVALID_PARQUET_REASON)
    part_schemas = [row[:2] for row in sorted(schema_stats, key=lambda row: row[2])]
    numbered_df = with_row_number(
        row_groups_df.where("rows > 0").drop("columns"),
        [],
        ["part", "row_group"],
        "last_row",
        "rows",
    )
    return (
        numbered_df,
        part_schemas,
        sum(row[3] for row in schema_stats),
        sum(row[4] for row in schema_stats),
    )


def _parse_partition_values(part: str) -> dict[str, str | None]:
    pairs = [folder.split("=", 1) for folder in part.split("/")[:-1] if "=" in folder]
    return {
        unquote(key): None if value == _NULL_PARTITION else unquote(value)
        for key, value in pairs
    }


def _read_row_group_metadata(root: str, part: str) -> Iterator[tuple]:
    """Yield a ``_ROW_GROUP_SCHEMA`` record for each row group of a file.

    A file that is unreadable or has no row groups yields a single record with a row count of 0.
    """
    try:
        with unreadable_on_error(INVALID_PARQUET_REASON):
            file = pq.ParquetFile(open_file(root, part))
            column_specs = [
                (field.name, *resolve_column_type(field.type))
                for field in file.schema_arrow
            ]
    except UnreadableFileError as error:
        yield part, 0, 0, 0, None, str(error)
        return
    partition_keys = [
        key
        for key in _parse_partition_values(part)
        if key not in file.schema_arrow.names
    ]
    column_specs += [(key, "string", StringType()) for key in partition_keys]
    names = clean_headers(header for header, _, _ in column_specs)
    schema_json = json.dumps(
        {
            name: (family, dtype.json())
            for name, (_, family, dtype) in zip(names, column_specs)
        }
    )
    row_groups = [
        file.metadata.row_group(index) for index in range(file.num_row_groups)
    ]
    for index, (num_rows, size_bytes) in enumerate(
        [(group.num_rows, group.total_byte_size) for group in row_groups] or [(0, 0)]
    ):
        yield part, index, num_rows, size_bytes, schema_json, None


def _merged(part_schemas: list[tuple]) -> dict[str, list[str]]:
    column_types: dict[str, list[str]] = {}
    for schema_json, reason in part_schemas:
        if reason:
            raise UnreadableFileError(reason)
        for name, type_info in json.loads(schema_json).items():
            if column_types.setdefault(name, type_info) != type_info:
                raise UnreadableFileError(f"parts with different types for {name}")
    return column_types


def _decode_row_groups(
    root: str, schema: StructType, pieces: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)

    def align_to_schema(columns: dict[str, pa.Array], num_rows: int) -> pa.RecordBatch:
        return pa.record_batch(
            [
                columns.get(field.name) or pa.nulls(num_rows, field.type)
                for field in arrow_schema
            ],
            arrow_schema,
        )

    for split in (split for batch in pieces for split in batch.to_pylist()):
        row_offset = split["last_row"] - split["rows"]
        # Open the file outside the try block so that a storage outage fails the task and Spark retries it.
        with open_file(root, split["part"]) as source:
            try:
                with unreadable_on_error(INVALID_PARQUET_REASON):
                    for batch in iter_validated_batches(
                        pq.ParquetFile(source), [split["row_group"]]
                    ):
                        for key, value in _parse_partition_values(
                            split["part"]
                        ).items():
                            if key not in batch.schema.names:
                                batch = batch.append_column(
                                    key,
                                    pa.repeat(
                                        pa.scalar(value, pa.string()), len(batch)
                                    ),
                                )
                        columns = dict(
                            zip(
                                clean_headers(batch.schema.names),
                                map(typed_column, batch.columns),
                            )
                        )
                        yield align_to_schema(
                            {
                                ROW_ORDER: pa.array(
                                    row_offset + 1 + np.arange(len(batch))
                                ),
                                **columns,
                            },
                            len(batch),
                        )
                        row_offset += len(batch)
            except UnreadableFileError as error:
                yield align_to_schema({ERROR: pa.array([str(error)])}, 1)
