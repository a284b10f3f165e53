"""Read a large CSV or Parquet export in parallel and store it as a standalone typed dataset."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from deedflow.errors import UnreadableFileError
from deedflow.functions.conversion import parse_cell_value
from deedflow.functions.sql import quoted
from deedflow.functions.text import strip
from deedflow.operators.cleaning import trim_strings
from deedflow.sources.cells import common_family_sql, family_bitmask_sql
from deedflow.sources.headers import ERROR, ROW_ORDER
from deedflow.sources.large_csv import read_large_csv
from deedflow.sources.large_parquet import read_large_parquet
from deedflow.sources.raw_files import LOCAL
from deedflow.storage.paths import child, write_parquet
from deedflow.storage.scratch import materialize
from deedflow.storage.warehouse import STANDALONE, Entry, Warehouse


def store_file(warehouse: Warehouse, location: str, file: Row) -> Entry:
    """Store a listed file or dataset at ``location`` and return its catalog entry. Raises if it is corrupt."""
    source_info = file.stem, file.origin, file.path
    if file.format == "csv":
        return store_table(
            warehouse,
            location,
            read_typed_csv(warehouse.spark, child(file.root, file.path)),
            *source_info,
        )
    df, families = read_large_parquet(
        warehouse.spark, file.root, file.path, file.is_folder
    )
    return store_table(warehouse, location, df, *source_info)._replace(
        families=families
    )


def store_table(
    warehouse: Warehouse,
    location: str,
    df: DataFrame,
    name: str,
    origin: str,
    path: str,
) -> Entry:
    """Write ``df``, trimming strings if local, and return its catalog entry. Raises if any row has an ``ERROR``."""
    stored = write_parquet(
        trim_strings(df) if origin == LOCAL else df, warehouse.path(location)
    )
    first_error = f"min({quoted(ERROR)})" if ERROR in df.columns else "NULL"
    row_count, reason = stored.selectExpr("count(*)", first_error).first()
    if reason is not None:
        raise UnreadableFileError(reason)
    return Entry.of_dataset(
        stored.drop(ERROR), row_count, name, origin, path, STANDALONE, location
    )


def read_typed_csv(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a CSV with ``read_large_csv`` and cast it to ``schema``, or else to types inferred from all values."""
    raw_df = read_large_csv(spark, path)
    if schema is not None:
        cast_fields = [
            field
            for field in StructType.fromDDL(schema)
            if field.dataType != StringType()
        ]
        return raw_df.withColumns(
            {
                f.name: F.expr(strip(quoted(f.name))).try_cast(f.dataType)
                for f in cast_fields
            }
        )
    raw_df = materialize(raw_df)
    columns = [name for name in raw_df.columns if name not in (ROW_ORDER, ERROR)]
    bitmasks = raw_df.selectExpr(
        *[family_bitmask_sql(quoted(name)) for name in columns]
    ).toDF(*columns)
    families = bitmasks.selectExpr(
        *[common_family_sql(quoted(name)) for name in columns]
    ).first()
    return raw_df.withColumns(
        {
            name: F.expr(parse_cell_value(quoted(name), family))
            for name, family in zip(columns, families)
        }
    )
