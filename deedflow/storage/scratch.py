"""Intermediate results, stored in the shared directory configured by ``spark.checkpoint.dir``.

No result is held only in an executor's memory or on its local disk, so results survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deedflow.storage.paths import child, write_parquet


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="deedflow-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    app_dir = f"deedflow-{spark.sparkContext.applicationId}"
    return child(_get_checkpoint_dir(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage. Use for results that are read more than once."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_scratch(
    df: DataFrame, prefix: str, partition_by: Sequence[str] | None = None, **options
) -> DataFrame:
    """Materialize ``df`` as Parquet, which gives the optimizer accurate size statistics and enables pruning."""
    return write_parquet(
        df, scratch_folder(df.sparkSession, prefix), partition_by, **options
    )
