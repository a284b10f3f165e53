"""Streaming sources backed by Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedflow.storage.paths import ZSTD_OPTIONS, escape_glob, get_content_summary


def read_file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(escape_glob(landing_dir))
    )


def replay_as_stream(
    table: DataFrame, landing_dir: str, schema: StructType | str, num_batches: int = 3
) -> DataFrame:
    """Append a stored table to a landing directory and stream the directory in about ``num_batches`` batches.

    This backfills a streaming job through the same code path that processes new rows.
    """
    spark = table.sparkSession
    partitioned_df = (
        table
        if table.rdd.getNumPartitions() >= 2 * num_batches
        else table.repartition(2 * num_batches)
    )
    partitioned_df.write.mode("append").options(**ZSTD_OPTIONS).parquet(landing_dir)
    num_data_files = get_content_summary(spark, landing_dir)[1] - 1
    return read_file_stream(
        spark, landing_dir, schema, math.ceil(num_data_files / num_batches)
    )
