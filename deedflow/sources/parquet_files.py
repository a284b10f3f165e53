"""Decode Parquet files with heterogeneous schemas or types that Spark's native reader does not support.

``typed_column`` defines the type conversion for every stored column, regardless of file size.
"""

import base64
import json
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import DataType, StringType, StructType

from deedflow.errors import UnreadableFileError
from deedflow.functions.conversion import get_type_family
from deedflow.sources.raw_table import ROWS_PER_CHUNK, Chunk, Opener, RawTable

INVALID_PARQUET_REASON = "not valid Parquet"


def profile_parquet(open_file: Opener) -> list[tuple[int, str, str, int, int]]:
    """Return each column's position, header, type family, row count and null/NaN count. Reads every page."""
    with unreadable_on_error(INVALID_PARQUET_REASON):
        file = pq.ParquetFile(open_file())
        null_counts = [0] * len(file.schema_arrow)
        for batch in iter_validated_batches(file):
            for idx, column in enumerate(batch.columns):
                null_counts[idx] += (
                    column.cast(_widen_arrow_type(column.type))
                    .is_null(nan_is_null=True)
                    .true_count
                )
        return [
            (
                idx + 1,
                field.name,
                resolve_column_type(field.type)[0],
                file.metadata.num_rows,
                null_counts[idx],
            )
            for idx, field in enumerate(file.schema_arrow)
        ]


def decode_parquet(open_file: Opener) -> list[RawTable]:
    """Decode a Parquet file into one table of string cells that round-trip to their declared types.

    The file is read in a single pass, so a corrupt page only raises when chunk iteration reaches it.
    """
    with unreadable_on_error(INVALID_PARQUET_REASON):
        file = pq.ParquetFile(open_file())
        headers = file.schema_arrow.names
        column_types = [resolve_column_type(field.type) for field in file.schema_arrow]

    def iter_chunks() -> Iterator[Chunk]:
        with unreadable_on_error(INVALID_PARQUET_REASON):
            for batch in iter_validated_batches(file) if headers else ():
                yield Chunk.of_columns(
                    [_cast_to_strings(typed_column(column)) for column in batch.columns]
                )

    families = [family for family, _ in column_types]
    types = [data_type.json() for _, data_type in column_types]
    return [
        RawTable(
            headers,
            file.metadata.num_rows,
            iter_chunks(),
            families=families,
            types=types,
        )
    ]


@contextmanager
def unreadable_on_error(reason: str) -> Iterator[None]:
    try:
        yield
    except UnreadableFileError:
        raise
    except (pa.ArrowException, OSError, OverflowError, ValueError) as error:
        raise UnreadableFileError(reason) from error


def iter_validated_batches(
    file: pq.ParquetFile, row_groups: list[int] | None = None
) -> Iterator[pa.RecordBatch]:
    for batch in file.iter_batches(ROWS_PER_CHUNK, row_groups, use_threads=False):
        batch.validate(full=True)
        yield batch


def _widen_arrow_type(arrow_type: pa.DataType) -> pa.DataType:
    """Return the closest Spark-compatible Arrow type that can represent every value."""
    if pa.types.is_dictionary(arrow_type):
        return _widen_arrow_type(arrow_type.value_type)
    if pa.types.is_unsigned_integer(arrow_type):
        return pa.decimal128(20, 0) if arrow_type == pa.uint64() else pa.int64()
    return pa.float32() if pa.types.is_float16(arrow_type) else arrow_type


def resolve_column_type(arrow_type: pa.DataType) -> tuple[str, DataType]:
    """Return a column's type family and Spark type. Unsupported types fall back to string."""
    if (
        pa.types.is_null(arrow_type)
        or pa.types.is_time(arrow_type)
        or pa.types.is_duration(arrow_type)
    ):
        return "other", StringType()
    if pa.types.is_decimal(arrow_type) and arrow_type.precision > 38:
        return "decimal", StringType()
    try:
        spark_type = from_arrow_type(
            _widen_arrow_type(arrow_type), prefer_timestamp_ntz=True
        )
    except PySparkTypeError:
        return "other", StringType()
    nullable_type = StructType().add("value", spark_type).toNullable()[0].dataType
    return (
        "long" if pa.types.is_integer(arrow_type) else get_type_family(spark_type)
    ), nullable_type


def typed_column(column: pa.Array) -> pa.Array:
    """Cast a column to the type from ``resolve_column_type``. Only sub-microsecond precision is lost."""
    data_type = resolve_column_type(column.type)[1]
    column = column.cast(_widen_arrow_type(column.type))
    if data_type == StringType():
        return _cast_to_strings(column)
    if pa.types.is_timestamp(column.type) and column.type.unit == "ns":
        column = pc.floor_temporal(column.cast(pa.timestamp("ns")), unit="microsecond")
    return pc.cast(
        column,
        options=pc.CastOptions(to_arrow_type(data_type), allow_time_truncate=True),
    )


def _cast_to_strings(column: pa.Array) -> pa.Array:
    if pa.types.is_nested(column.type):
        # Nested values are converted via Python objects, which cannot represent every value (e.g. years past 9999).
        with unreadable_on_error("nested value out of range"):
            values = column.to_pylist()
        strings = [
            (
                None
                if value is None
                else json.dumps(_to_json_value(value), default=_scalar_to_string)
            )
            for value in values
        ]
        return pa.array(strings, pa.string())
    if "binary" in str(column.type) or isinstance(column.type, pa.BaseExtensionType):
        return pa.array(
            [
                None if value is None else _scalar_to_string(value)
                for value in column.to_pylist()
            ],
            pa.string(),
        )
    if pa.types.is_timestamp(column.type) and column.type.tz:
        utc_strings = column.cast(pa.timestamp(column.type.unit)).cast(pa.string())
        return pc.binary_join_element_wise(utc_strings, "Z", "")
    # Format floats as doubles so they parse back to the same value at either precision.
    return (
        column.cast(pa.float64()) if pa.types.is_floating(column.type) else column
    ).cast(pa.string())


def _to_json_value(value):
    """Recursively convert map entries to key/value objects, since JSON only allows string keys."""
    if isinstance(value, tuple):
        value = dict(zip(("key", "value"), value))
    if isinstance(value, dict):
        return {name: _to_json_value(item) for name, item in value.items()}
    return (
        [_to_json_value(item) for item in value] if isinstance(value, list) else value
    )


def _scalar_to_string(value) -> str:
    return base64.b64encode(value).decode() if isinstance(value, bytes) else str(value)


def cast_from_strings(strings: pa.Array, arrow_type: pa.DataType) -> pa.Array:
    """Parse decoded string cells back into an array of ``arrow_type``."""
    if pa.types.is_nested(arrow_type):
        return pa.array(
            [
                text and _from_json_value(json.loads(text), arrow_type)
                for text in strings.to_pylist()
            ],
            arrow_type,
        )
    if pa.types.is_binary(arrow_type):
        return pa.array(
            [_from_json_value(text, arrow_type) for text in strings.to_pylist()],
            arrow_type,
        )
    return strings.cast(arrow_type)


def _from_json_value(value, arrow_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_map(arrow_type):
        return [
            (
                _from_json_value(e["key"], arrow_type.key_type),
                _from_json_value(e["value"], arrow_type.item_type),
            )
            for e in value
        ]
    if pa.types.is_list(arrow_type):
        return [_from_json_value(item, arrow_type.value_type) for item in value]
    if pa.types.is_struct(arrow_type):
        return {
            field.name: _from_json_value(value[field.name], field.type)
            for field in arrow_type
        }
    return (
        base64.b64decode(value)
        if pa.types.is_binary(arrow_type)
        else pa.scalar(value).cast(arrow_type).as_py()
    )
