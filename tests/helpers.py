"""Test helpers for comparing results and running DuckDB reference queries."""

import math
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from deedflow.plans.sql import build_statement
from deedflow.sources.exports import SCHEMAS, export_path


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the exports in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if Path(path := export_path(data_dir, name)).exists():
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return pa.table(connection.sql(sql))


def get_reference_rows(data_dir: str, name: str) -> list[dict]:
    """Return the expected rows for a named query by running its DuckDB statement."""
    return run_duckdb_query(data_dir, build_statement(name)).to_pylist()


def to_row_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def to_column_dict(table: pa.Table) -> dict[str, list]:
    """Return each column's values, replacing NaNs with the ``math.nan`` object so the lists compare equal."""
    return {
        name: [v if v == v else math.nan for v in values]
        for name, values in table.to_pydict().items()
    }


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class ShuffleMetrics(NamedTuple):
    columns: list[str]
    rows: int
    size: int
    partitions: int


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute ``df`` and return the metrics for each shuffle in its physical plan."""

    def walk_plan(node) -> Iterator[ShuffleMetrics]:
        if node.nodeName() == "Exchange":
            num_rows, size_bytes = (
                node.metrics().apply(name).value()
                for name in ("shuffleRecordsWritten", "dataSize")
            )
            yield ShuffleMetrics(
                list(node.schema().fieldNames()),
                num_rows,
                size_bytes,
                node.numPartitions(),
            )
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-12,
) -> None:
    """Assert that the rows match in any order, comparing floats within a relative or absolute ``tolerance``."""

    def sort_key(row: Sequence) -> tuple:
        return [repr(v) for v in row if not isinstance(v, float)], [
            v for v in row if isinstance(v, float)
        ]

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual_rows = sorted(
        to_row_tuples(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected_rows = sorted(expected, key=sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the DuckDB result of ``sql``."""
    actual_table = actual.toArrow()
    expected_table = run_duckdb_query(data_dir, sql)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert expected_table.num_rows > 0
    assert_rows_equal(to_row_tuples(actual_table), to_row_tuples(expected_table))
