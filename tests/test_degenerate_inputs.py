"""Every query copes with exports that have no rows, or one row with every optional value missing."""

import inspect
import pkgutil
import traceback
from datetime import datetime
from functools import partial
from importlib import import_module

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from deedflow import plans
from deedflow.errors import EmptyWarehouseError
from deedflow.session import run_concurrently, create_local_dataframe
from deedflow.sources.exports import SCHEMAS, export_path

QUERIES = [
    function
    for module in pkgutil.iter_modules(plans.__path__, "deedflow.plans.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if function.__module__ == module.name
    and name[0] != "_"
    and function.__annotations__["return"] is DataFrame
]
_REQUIRED_COLUMN_DEFAULTS = {
    "row_no": 1,
    "file_id": 1,
    "page_id": 1,
    "origin": "local",
    "path": "a.csv",
    "content": b"",
    "url": "",
}
_REQUIRED_COLUMN_DEFAULTS |= dict.fromkeys(
    ["received_at", "modified_at", "fetched_at"], datetime(2024, 1, 1)
)


@pytest.fixture(scope="module", params=[0, 1], ids=["no rows", "one bare row"])
def bare_dir(request, spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("bare")
    for name, schema in SCHEMAS.items():
        rows = [
            [
                _REQUIRED_COLUMN_DEFAULTS.get(column)
                for column in StructType.fromDDL(schema).names
            ]
        ] * request.param
        pq.write_table(
            create_local_dataframe(spark, rows, schema).toArrow(),
            export_path(folder, name),
        )
    return str(folder)


def test_only_the_queries_that_must_choose_a_table_fail(spark, bare_dir):
    def failure(query) -> type[Exception] | None:
        try:
            assert all(
                value == value
                for row in query(spark, bare_dir).collect()
                for value in row
            ), "NaN"
        except Exception as error:
            traceback.print_exc()
            return type(error)
        return None

    outcomes = zip(
        QUERIES,
        run_concurrently(spark, *[partial(failure, query) for query in QUERIES]),
    )
    assert len(QUERIES) > 90
    assert {query.__name__: error for query, error in outcomes if error} == {
        "pick_tables": EmptyWarehouseError,
        "raw_zone_to_marts": EmptyWarehouseError,
    }
