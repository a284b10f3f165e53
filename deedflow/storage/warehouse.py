"""The warehouse: cleaned source tables in Parquet, with a catalog keyed by table name.

Branch offices send many small tables, each with a different schema. Writing one Parquet dataset per
table would cost a job and a few tiny files each, and would rule out a combined scan. Small tables
are therefore *packed*: all rows of a load are stored in one dataset as arrays of cells, and the
catalog holds each table's column names and types. A large table is *standalone*: a regular typed
dataset. An *external* table is a dataset registered in place. ``table`` reads all three layouts.

    <root>/_catalog/                   one current entry per table name
    <root>/_manifest_<origin>.json/    the tables most recently delivered by the origin
    <root>/_rejected/<load>/           a load's unreadable files and their rejection reasons
    <root>/loads/<load>/               the table data

Data is written before its catalog entries, so readers never see a partially written table.
"""

from collections.abc import Callable
from functools import cached_property, partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.errors import EmptyWarehouseError, MissingTableError
from deedflow.functions.conversion import parse_cell_value, get_type_family
from deedflow.functions.sql import literal, quoted
from deedflow.operators.cleaning import normalize_columns
from deedflow.session import run_concurrently
from deedflow.sources.cells import cast_to_declared_type
from deedflow.sources.headers import ROW_ORDER
from deedflow.sources.raw_files import SOURCE_FILE_EXPR
from deedflow.storage.batches import KeyedTable
from deedflow.storage.paths import (
    child,
    escape_glob,
    list_committed_datasets,
    overwrite_writer,
)
from deedflow.storage.scratch import scratch_folder

PACKED = "packed"
STANDALONE = "standalone"
EXTERNAL = "external"
CATALOG_SCHEMA = """
    table_name STRING, origin STRING, path STRING, sheet_pos INT, row_count BIGINT,
    cols ARRAY<STRING>, families ARRAY<STRING>, layout STRING, location STRING,
    types ARRAY<STRING>, part STRING, file_no BIGINT
"""
PACKED_KEY = ["location", "file_no", "sheet_pos"]
# Each large table needs its own jobs. Their catalog entries are collected in batches of this size.
DATASETS_AT_ONCE = 1_000

_PACKED_SCHEMA = """
    location STRING, file_no BIGINT, sheet_pos INT, signature STRING, row_pos BIGINT, cells ARRAY<STRING>, kinds STRING
"""
_MANIFEST_SCHEMA = "source_file STRING, table STRING, rows BIGINT, cols ARRAY<STRING>"
_REJECTED_SCHEMA = "load STRING, origin STRING, path STRING, reason STRING"
_ROWS_PER_TASK = 250_000


class Entry(NamedTuple):
    """A row of the catalog.

    ``location`` is relative to the root unless the table is external. Within that location, a packed
    table's rows are identified by ``file_no`` and ``sheet_pos``, and are all stored in the Parquet
    file ``part``. ``types`` holds the Spark types declared by the source, serialized as JSON.
    """

    table_name: str
    origin: str
    path: str
    sheet_pos: int
    row_count: int
    cols: list[str]
    families: list[str]
    layout: str
    location: str
    types: list[str] | None = None
    part: str | None = None
    file_no: int | None = None

    @classmethod
    def of_dataset(
        cls,
        df: DataFrame,
        row_count: int,
        name: str,
        origin: str,
        path: str,
        layout: str,
        location: str,
    ) -> "Entry":
        fields = [field for field in df.schema if field.name != ROW_ORDER]
        cols = [field.name for field in fields]
        families = [get_type_family(field.dataType) for field in fields]
        return cls(name, origin, path, 0, row_count, cols, families, layout, location)


def scan_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or dataset with a merged schema, normalized column names and ``ROW_ORDER``.

    ``ROW_ORDER`` is a struct of the part file's path and the row index, so it requires no shuffle.
    """
    df = spark.read.option("mergeSchema", True).parquet(escape_glob(path))
    row_order = F.struct("_metadata.file_path", "_metadata.row_index")
    return df.select("*", row_order).toDF(*normalize_columns(df).columns, ROW_ORDER)


class Warehouse:
    """A snapshot of a warehouse directory taken on first use, plus any writes made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    @cached_property
    def entries(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path("_catalog"), ["table_name"])

    def path(self, *names: str) -> str:
        return child(self.root, *names)

    def catalog(self) -> DataFrame:
        """Return one row per stored table, with schema ``CATALOG_SCHEMA``."""
        if not self.entries.exists:
            raise EmptyWarehouseError(
                f"The warehouse at {self.root} is empty; run the ingest stage first."
            )
        return self.entries.read()

    def entry(self, name: str) -> Entry:
        """Look up a table's catalog entry by name."""
        row = self.catalog().filter(f"table_name = {literal(name)}").first()
        if row is None:
            raise MissingTableError(
                f"The warehouse at {self.root} has no table {name!r}."
            )
        return Entry(*row)

    def table(self, name: str, ordered: bool = False) -> DataFrame:
        """Read a table with its own schema, including the ``ROW_ORDER`` sort key if ``ordered`` is set."""
        df = self.open(self.entry(name))
        return df if ordered else df.drop(ROW_ORDER)

    def preview(self, name: str, n: int = 5) -> DataFrame:
        """Return the first ``n`` rows of a table, in source order."""
        return (
            self.table(name, ordered=True)
            .orderBy(quoted(ROW_ORDER))
            .limit(n)
            .drop(ROW_ORDER)
        )

    def open(self, entry: Entry) -> DataFrame:
        """Read the table described by a catalog entry, including ``ROW_ORDER``."""
        if entry.layout == EXTERNAL:
            return scan_in_order(self.spark, entry.location)
        if entry.layout == STANDALONE:
            stored_df = self.spark.read.parquet(escape_glob(self.path(entry.location)))
            return stored_df.select(*map(quoted, [*entry.cols, ROW_ORDER]))
        if entry.types is None:
            columns = [
                F.expr(parse_cell_value(f"cells[{i}]", family))
                for i, family in enumerate(entry.families)
            ]
        else:
            columns = [
                cast_to_declared_type(F.expr(f"cells[{i}]"), type_json)
                for i, type_json in enumerate(entry.types)
            ]
        return (
            self._packed([child(entry.location, entry.part)])
            .filter(f"file_no = {entry.file_no} AND sheet_pos = {entry.sheet_pos}")
            .select(*columns, "row_pos")
            .toDF(*entry.cols, ROW_ORDER)
        )

    def packed_rows(self, entries: DataFrame) -> DataFrame:
        """Read the loads containing the given packed ``entries`` in a single scan.

        The result has ``PACKED_KEY``, the column-name ``signature``, ``row_pos``, ``cells`` and ``kinds``.
        It also includes unrequested and superseded tables; join it to the entries to filter them out.
        """
        return self._packed(
            [
                location
                for (location,) in entries.select("location").distinct().collect()
            ]
        )

    def over_tables(
        self,
        entries: DataFrame,
        packed_fn: Callable[[DataFrame], DataFrame],
        dataset_fn: Callable[[Entry], DataFrame],
    ) -> DataFrame:
        """Transform any number of tables and union the results, using a plan with at most two branches.

        ``packed_fn`` receives the ``packed_rows`` of the packed ``entries``. The remaining tables are
        large, so ``dataset_fn`` is applied to each and its result is written by a separate job.
        """
        loads = (
            entries.selectExpr(f"IF(layout = '{PACKED}', location, NULL)")
            .distinct()
            .collect()
        )
        result = packed_fn(
            self._packed([location for (location,) in loads if location])
        )
        if all(location for (location,) in loads):
            return result
        scratch_dir = scratch_folder(self.spark, "tables")
        schema = result.schema.toNullable()

        def write_result(index: int, entry: Entry) -> None:
            dataset_fn(entry).toDF(*schema.names).to(schema).write.parquet(
                child(scratch_dir, str(index))
            )

        dataset_entries = enumerate(
            map(Entry._make, entries.filter(f"layout != '{PACKED}'").toLocalIterator())
        )
        for batch in batched(dataset_entries, DATASETS_AT_ONCE):
            run_concurrently(
                self.spark,
                *[partial(write_result, *indexed_entry) for indexed_entry in batch],
            )
        return result.union(
            self.spark.read.schema(schema).parquet(
                escape_glob(scratch_dir), recursiveFileLookup=True
            )
        )

    def locations_in_use(self) -> DataFrame:
        """Return the locations referenced by the catalog. Anything else under ``loads/`` may be expired."""
        return self.catalog().select("location").distinct()

    def write_manifest(self, origin: str, entries: DataFrame) -> None:
        """Overwrite an origin's JSON Lines manifest with its tables from ``entries``."""
        origin_entries = entries.filter(f"origin = {literal(origin)}")
        manifest = origin_entries.selectExpr(
            SOURCE_FILE_EXPR, "table_name AS table", "row_count AS rows", "cols"
        )
        overwrite_writer(manifest).json(self.path(f"_manifest_{origin}.json"))

    def manifest(self, origin: str) -> DataFrame:
        return self.spark.read.json(
            escape_glob(self.path(f"_manifest_{origin}.json")), _MANIFEST_SCHEMA
        )

    def write_rejected(self, load: str, files: DataFrame) -> None:
        report = files.selectExpr(
            f"{literal(load)} AS load", "origin", "path", "reason"
        )
        overwrite_writer(report).json(self.path("_rejected", load))

    def rejected_files(self) -> DataFrame:
        """Return ``load, origin, path, reason`` for every rejected file across all loads."""
        loads = list_committed_datasets(self.spark, self.path("_rejected"))
        return self.spark.read.json(
            [escape_glob(self.path("_rejected", load)) for load in loads],
            _REJECTED_SCHEMA,
        )

    def _packed(self, locations: list[str]) -> DataFrame:
        paths = [escape_glob(self.path(location)) for location in locations]
        return (
            self.spark.read.schema(_PACKED_SCHEMA)
            .parquet(*paths)
            .filter("row_pos IS NOT NULL")
        )


def with_entries(packed: DataFrame, entries: DataFrame) -> DataFrame:
    """Join packed rows to their catalog ``entries``, which must include ``PACKED_KEY`` and ``row_count``.

    The join key is salted by row range, with each entry replicated per range, to spread a large table across tasks.
    """
    salted_entries = entries.selectExpr(
        "*", f"explode(sequence(0, row_count DIV {_ROWS_PER_TASK})) AS _stretch"
    )
    salted_rows = packed.selectExpr("*", f"row_pos DIV {_ROWS_PER_TASK} AS _stretch")
    return salted_rows.join(salted_entries, [*PACKED_KEY, "_stretch"]).drop("_stretch")
