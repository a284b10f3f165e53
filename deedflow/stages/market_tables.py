"""Cached tables of monitored pages in wide format, with each page's own column names and types."""

import hashlib
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.errors import MissingTableError
from deedflow.functions.text import null_if_missing
from deedflow.sources.folders import open_file
from deedflow.sources.tasks import flat_map
from deedflow.stages.market import MARKET_TABLE
from deedflow.storage.paths import child, escape_glob, resolve_uri
from deedflow.storage.small_tables import write_small_tables
from deedflow.storage.tables import TableFolder

WIDE_TABLES = "wide_tables"
_FETCHED_AT_COLUMN = "fetched_at"


def write_wide_tables(cache: TableFolder) -> None:
    """Write each URL's cached table to a separate Parquet file, and index the files in ``WIDE_TABLES``.

    Fully numeric columns are stored as doubles and all others as strings. The fetch time is the last column.
    """
    cell_struct = (
        f"struct(col_pos, row_pos, header, {null_if_missing('value')} AS value, number)"
    )
    cells = cache.read(MARKET_TABLE)
    num_partitions = max(
        cache.spark.sparkContext.defaultParallelism, cells.rdd.getNumPartitions()
    )
    cells_by_page = cells.repartition(num_partitions, "url").groupBy(
        "url", _FETCHED_AT_COLUMN
    )
    tables = cells_by_page.agg(
        F.expr(f"sort_array(collect_list({cell_struct})) AS cells")
    )
    with_file_names = tables.selectExpr(
        "*", "concat(sha2(url, 256), '.parquet') AS file"
    )
    written = write_small_tables(
        with_file_names, child(cache.folder, WIDE_TABLES), _to_wide_table, ["url"]
    )
    cache.write(WIDE_TABLES, written.drop("written"))


def read_wide_table(cache: TableFolder, url: str) -> DataFrame:
    """Read the wide table stored for ``url``."""
    if cache.read(WIDE_TABLES).filter(F.col("url") == url).isEmpty():
        raise MissingTableError(f"No table of {url} is cached.")
    file_name = f"{hashlib.sha256(url.encode()).hexdigest()}.parquet"
    return cache.spark.read.parquet(
        escape_glob(child(cache.folder, WIDE_TABLES, file_name))
    )


def read_wide_table_rows(cache: TableFolder) -> DataFrame:
    """Read all wide tables into one DataFrame, with tab-separated column names, types and values per row."""
    root = resolve_uri(cache.spark, child(cache.folder, WIDE_TABLES))
    files = cache.read(WIDE_TABLES).withColumn("root", F.lit(root))
    schema = f"row_pos INT, cols STRING, types STRING, cells STRING, {_FETCHED_AT_COLUMN} STRING"
    return flat_map(files, ["root", "file"], _iter_formatted_rows, schema)


def _to_wide_table(page: pa.RecordBatch) -> pa.Table:
    cells = page["cells"].flatten()
    num_rows = cells.field("row_pos")[-1].as_py()
    columns, used_names = {}, {_FETCHED_AT_COLUMN}
    for position, start in enumerate(range(0, len(cells), num_rows)):
        header, values, numbers = [
            cells.field(name)[start : start + num_rows]
            for name in ("header", "value", "number")
        ]
        base = header[0].as_py() or str(position)
        name = next(
            name
            for name in chain([base], (f"{base}.{n}" for n in count(1)))
            if name.lower() not in used_names
        )
        used_names.add(name.lower())
        columns[name] = (
            numbers if numbers.null_count == values.null_count < num_rows else values
        )
    return pa.table(
        {
            **columns,
            _FETCHED_AT_COLUMN: pa.repeat(page[_FETCHED_AT_COLUMN][0], num_rows),
        }
    )


def _iter_formatted_rows(root: str, file: str) -> Iterator[tuple]:
    def format_value(value: float | str | None) -> str:
        return (
            np.format_float_positional(value + 0.0, trim="-")
            if isinstance(value, float)
            else value or ""
        )

    table = pq.ParquetFile(open_file(root, file)).read(use_threads=False)
    cols = "\t".join(table.column_names[:-1])
    types = "\t".join(map(str, table.schema.types[:-1]))
    for row_pos, (*values, fetched_at) in enumerate(
        zip(*[column.to_pylist() for column in table.columns]), 1
    ):
        yield row_pos, cols, types, "\t".join(map(format_value, values)), fetched_at
