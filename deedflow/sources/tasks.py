"""Helpers for applying a lightweight Python decoder to the rows of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import deedflow

_ROWS_PER_BATCH = 4096


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Call ``mapInArrow`` with ``func`` pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(deedflow)
    return df.mapInArrow(func, schema)


def flat_map(
    df: DataFrame,
    input_cols: Sequence[str],
    decode: Callable[..., Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Expand each row into the rows yielded by calling ``decode`` on its ``input_cols`` values.

    The input columns are dropped and the others are passed through to each output row. Output is
    emitted in small Arrow batches, regardless of how many rows one input produces.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    passthrough_cols = [field.name for field in passthrough_fields]
    decoded_schema = StructType.fromDDL(schema)
    decoded_fields = list(to_arrow_schema(decoded_schema))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = (
                (idx, row)
                for idx in range(len(batch))
                for row in decode(*[batch[name][idx].as_py() for name in input_cols])
            )
            for chunk in batched(decoded, _ROWS_PER_BATCH):
                source_indices, rows = zip(*chunk)
                indices = pa.array(source_indices, pa.int32())
                columns = {name: batch[name].take(indices) for name in passthrough_cols}
                for field, values in zip(decoded_fields, zip(*rows)):
                    columns[field.name] = pa.array(values, field.type)
                yield pa.record_batch(columns)

    return map_batches(
        df, decode_batches, StructType([*passthrough_fields, *decoded_schema])
    )


def repartition_small_scan(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan that is small on disk but expensive to decode across all cores.

    Large scans already have many partitions per core and are not shuffled. A small scan can have one
    partition per core yet hold all its rows in two, because Parquet row groups are not splittable.
    If ``df`` is a scan filtered by a join, pass the original scan as ``like``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores) if (like or df).rdd.getNumPartitions() < 2 * cores else df
    )
