"""Queries that inspect and profile raw files before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators.ordering import with_row_number
from deedflow.plans.marts import create_scratch_table_folder
from deedflow.sources import raw_files
from deedflow.sources.exports import read_export
from deedflow.storage.scratch import materialize

_FILE_COLUMNS = ["file_id", "origin", "path", "format"]


def _discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_files.discover(read_export(spark, data_dir, "raw_files"))


def _report_and_drop_unreadable(records: DataFrame) -> DataFrame:
    """Write a report of unreadable files and return the remaining records, materializing first to decode only once."""
    records = materialize(records)
    create_scratch_table_folder(records.sparkSession, "quality").write(
        "unreadable_files", raw_files.find_unreadable_files(records, _FILE_COLUMNS)
    )
    return records.filter("reason IS NULL").drop("reason")


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate files for ingestion, numbered by path within each origin."""
    columns = [
        "file_id",
        "origin",
        "path",
        "format",
        "stem",
        "bigint(octet_length(content)) AS size_bytes",
    ]
    files = materialize(_discover_files(spark, data_dir).selectExpr(*columns))
    return with_row_number(files, ["origin"], ["path"], "position").drop(
        "position_total"
    )


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that ingestion skips as unreadable, with the reason, so that branches can resend them."""
    return raw_files.find_unreadable_files(
        raw_files.decode(_discover_files(spark, data_dir), _FILE_COLUMNS, max_rows=0),
        _FILE_COLUMNS,
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of every readable CSV file, and report the unreadable files."""
    records = raw_files.decode(
        _discover_files(spark, data_dir).filter("format = 'csv'"), _FILE_COLUMNS
    )
    return raw_files.explode_csv_cells(
        _report_and_drop_unreadable(records), ["file_id"]
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every CSV column from all rows of its file."""
    return raw_files.infer_csv_types(_discover_files(spark, data_dir), ["file_id"])


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed cells of every sheet in every readable workbook, and report the unreadable files."""
    records = raw_files.decode(
        _discover_files(spark, data_dir).filter("format = 'xlsx'"),
        [*_FILE_COLUMNS, "stem"],
    )
    return raw_files.explode_workbook_cells(
        _report_and_drop_unreadable(records), ["file_id"]
    )


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of every readable Parquet file, and report the unreadable files."""
    column_profiles = raw_files.profile_parquet_columns(
        _discover_files(spark, data_dir), _FILE_COLUMNS
    )
    return _report_and_drop_unreadable(column_profiles).drop("origin", "path", "format")


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized name of each column in each file and sheet."""
    return raw_files.column_names(_discover_files(spark, data_dir), ["file_id"])


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw rows of each ``.csv`` file in the remote folder, for the dashboard preview."""
    remote_csv_files = _discover_files(spark, data_dir).filter(
        f"origin = '{raw_files.REMOTE}' AND endswith(path, '.csv')"
    )
    return raw_files.preview_csv(remote_csv_files, ["path"])
