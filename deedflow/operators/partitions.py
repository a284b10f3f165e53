"""Scale hash partition counts with data volume."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_PARTITION = 250_000


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def align_partition_count(spark: SparkSession, min_partitions: float) -> int:
    """Return a divisor or multiple of the session's shuffle partition count that is at least ``min_partitions``.

    Rows already shuffled by a key can be split into that many hash buckets of the key with few files per task.
    """
    shuffle_partitions = _get_shuffle_partitions(spark)
    if min_partitions > shuffle_partitions:
        return shuffle_partitions << math.ceil(
            math.log2(min_partitions / shuffle_partitions)
        )
    return next(
        count
        for count in range(max(1, math.ceil(min_partitions)), shuffle_partitions + 1)
        if shuffle_partitions % count == 0
    )


def sized_shuffle(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated row ``count``. Assumes no hot keys.

    Spark sizes partitions by compressed bytes, although a sort or hash table needs many times that much
    memory, and never exceeds the session's shuffle partition count. Small inputs use Spark's own sizing.
    """
    spark = rows.sparkSession
    min_partitions = count / ROWS_PER_PARTITION
    if min_partitions <= min(
        _get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(*keys)
    return rows.repartition(align_partition_count(spark, min_partitions), *keys)
