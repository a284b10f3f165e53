"""Type inference and casting for cells decoded as strings."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructField,
    StructType,
)

from deedflow.functions.parsing import is_boolean, is_integer, is_number
from deedflow.sources.raw_table import BOOLEAN, NUMBER, TEXT, TIME

# One bit flag per type family, in order of precedence.
_FAMILY_BITS = {"long": 1, "double": 2, "boolean": 4, "timestamp": 8}


def family_bitmask_sql(cell: str, kind: str = "NULL") -> str:
    """Build SQL for the bitmask of a cell's compatible type families. A null cell matches all and yields null.

    A workbook cell matches only its declared ``kind``. CSV text matches every family it can be parsed as.
    """
    return f"""CASE
        WHEN {cell} IS NULL THEN NULL
        WHEN {kind} = '{NUMBER}' THEN {_FAMILY_BITS["double"]}
        WHEN {kind} = '{TIME}' THEN {_FAMILY_BITS["timestamp"]}
        WHEN {kind} IN ('{TEXT}', '{BOOLEAN}') THEN 0
        WHEN {is_number(cell)} THEN {_FAMILY_BITS["double"]} + IF({is_integer(cell)}, {_FAMILY_BITS["long"]}, 0)
        WHEN {is_boolean(cell)} THEN {_FAMILY_BITS["boolean"]}
        ELSE 0
    END"""


def common_family_sql(bitmask_column: str) -> str:
    """Build aggregate SQL for the preferred type family common to all bitmasks: ``string`` if none, or if all are null."""
    when_clauses = " ".join(
        f"WHEN (bit_and({bitmask_column}) & {bit}) > 0 THEN '{family}'"
        for family, bit in _FAMILY_BITS.items()
    )
    return f"CASE {when_clauses} ELSE 'string' END"


def parse_type_json(type_json: str) -> DataType:
    """Parse a Spark data type from its JSON representation."""
    field = {
        "name": "cell",
        "type": json.loads(type_json),
        "nullable": True,
        "metadata": {},
    }
    return StructField.fromJson(field).dataType


def cast_to_declared_type(cell: Column, type_json: str) -> Column:
    """Cast a string-encoded Parquet cell back to the type declared in the file's schema."""
    data_type = parse_type_json(type_json)
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return _restore_maps(
            F.from_json(cell, _to_json_compatible_type(data_type)), data_type
        )
    return (
        F.unbase64(cell)
        if isinstance(data_type, BinaryType)
        else cell.try_cast(data_type)
    )


def _to_json_compatible_type(data_type: DataType) -> DataType:
    """Return the schema of a nested value's JSON encoding, in which maps are arrays of key-value structs."""
    if isinstance(data_type, MapType):
        data_type = ArrayType(
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_json_compatible_type(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_json_compatible_type(field.dataType))
                for field in data_type
            ]
        )
    return data_type


def _restore_maps(value: Column, data_type: DataType) -> Column:
    """Recursively convert the arrays of key-value structs in a parsed value back into maps."""
    if _to_json_compatible_type(data_type) == data_type:
        return value
    if isinstance(data_type, MapType):
        keys = F.transform(
            value, lambda entry: _restore_maps(entry["key"], data_type.keyType)
        )
        values = F.transform(
            value, lambda entry: _restore_maps(entry["value"], data_type.valueType)
        )
        return F.map_from_arrays(keys, values)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _restore_maps(item, data_type.elementType)
        )
    fields = [
        _restore_maps(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return F.when(value.isNotNull(), F.struct(*fields))
