"""Clean the headers and string values of a raw table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from deedflow.functions.sql import quoted
from deedflow.functions.text import strip
from deedflow.sources.headers import clean_headers


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize column names and make them unique: ``Date Entrée`` becomes ``date_entree``."""
    return df.toDF(*clean_headers(df.columns))


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim surrounding whitespace in every string column. Nulls, other types and nested values are unchanged."""
    return df.selectExpr(
        *[
            f"{strip(name) if isinstance(field.dataType, StringType) else name} AS {name}"
            for field, name in zip(df.schema, map(quoted, df.columns))
        ]
    )
