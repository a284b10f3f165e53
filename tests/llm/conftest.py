"""Use small Arrow batches so that groups, tiles and conversations span batch boundaries."""

import pytest

_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="package", autouse=True)
def small_batches(spark):
    spark.conf.set(_ARROW_BATCH_SIZE_KEY, 97)
    yield
    spark.conf.unset(_ARROW_BATCH_SIZE_KEY)
