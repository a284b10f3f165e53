"""Convert raw values of any type to the string, timestamp and numeric types used in the marts.

The same field can arrive as a string from one branch office and as a float or date from another,
so each conversion takes the value's type *family*, as returned by ``get_type_family``.
"""

from collections.abc import Callable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from deedflow.functions.parsing import finite_or_null, parse_number, parse_timestamp
from deedflow.functions.text import strip

Conversion = Callable[[str, str], str]

_TYPE_FAMILIES = {
    "long": IntegralType,
    "double": (FloatType, DoubleType),
    "decimal": DecimalType,
    "string": StringType,
    "boolean": BooleanType,
    "date": DateType,
    "timestamp": (TimestampType, TimestampNTZType),
    "struct": StructType,
    "array": ArrayType,
    "map": MapType,
}
# Default SQL type for each scalar family, used when no more specific type is known.
SQL_TYPES = {
    "string": "STRING",
    "long": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP_NTZ",
}
# No single SQL type fits every decimal, so decimal cells are converted from their string form.
_DECIMAL_TEXT = "decimal text"


def get_type_family(data_type: DataType) -> str:
    """Return the family of a Spark type, e.g. ``long`` for any integer type, or ``other`` if none matches."""
    return next(
        (
            name
            for name, types in _TYPE_FAMILIES.items()
            if isinstance(data_type, types)
        ),
        "other",
    )


def _format_plain_decimal(number: str) -> str:
    """Format a number in its shortest decimal form, avoiding the scientific notation of a string cast."""
    return f"format_number({number}, concat('0.', repeat('#', 340)))"


def as_text(value: str, family: str) -> str:
    """Trim a string or format a number as plain digits, so that ``7`` and ``7.0`` match as join keys."""
    if family == "string":
        return strip(value)
    if family == "long":
        return f"string({value})"
    if family == "decimal":
        return _format_plain_decimal(value)
    if family == _DECIMAL_TEXT:
        # Only values below 1e-6 are rendered in scientific notation.
        expanded = _format_plain_decimal(f"try_cast({value} AS DECIMAL(38, 38))")
        return rf"IF(contains({value}, 'E'), {expanded}, regexp_replace({value}, r'\.0*\z|(\.\d*[1-9])0+\z', '$1'))"
    if family == "double":
        is_integral = f"{value} = rint({value}) AND abs({value}) < 1e18"
        return f"IF({is_integral}, string(bigint({value})), {_format_plain_decimal(finite_or_null(f'double({value})'))})"
    return "CAST(NULL AS STRING)"


def as_integer(value: str, family: str) -> str:
    """Convert an integral value of any numeric type, or a string of digits, to a 64-bit integer."""
    return (
        f"try_cast({value if family == 'long' else as_text(value, family)} AS BIGINT)"
    )


def as_timestamp(value: str, family: str, dayfirst: bool = False) -> str:
    """Cast a date or timestamp to ``TIMESTAMP_NTZ``, or parse a string leniently. Numbers become null."""
    if family == "string":
        return parse_timestamp(value, dayfirst)
    return (
        f"CAST({value if family in ('date', 'timestamp') else 'NULL'} AS TIMESTAMP_NTZ)"
    )


def as_number(value: str, family: str) -> str:
    """Cast a finite number to a double, or parse a string leniently. Anything else becomes null."""
    if family == "string":
        return parse_number(value)
    if family in ("long", "double", "decimal", _DECIMAL_TEXT):
        return finite_or_null(f"try_cast({value} AS DOUBLE)")
    return "CAST(NULL AS DOUBLE)"


def parse_cell_value(cell: str, family: str) -> str:
    """Cast a decoded string cell to the SQL type of its column's scalar family."""
    return (
        cell
        if family == "string"
        else f"try_cast({strip(cell)} AS {SQL_TYPES[family]})"
    )


def convert_cell(convert: Conversion, cell: str, family_expr: str) -> str:
    """Apply a conversion to a trimmed cell, using ``family_expr`` to get the type family for each row."""
    # Unsigned 64-bit integers belong to the ``long`` family but may overflow BIGINT.
    decimal_clause = f"WHEN {family_expr} = 'decimal' OR {family_expr} = 'long' AND try_cast({cell} AS BIGINT) IS NULL"
    when_clauses = " ".join(
        f"WHEN {family_expr} = '{name}' THEN {convert(f'try_cast({cell} AS {sql_type})', name)}"
        for name, sql_type in SQL_TYPES.items()
    )
    return (
        f"CASE {decimal_clause} THEN {convert(cell, _DECIMAL_TEXT)} {when_clauses} END"
    )
