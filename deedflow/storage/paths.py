"""Path and dataset utilities that use the session's Hadoop configuration."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Writer options for the Parquet files appended by incremental and streaming jobs.
ZSTD_OPTIONS = {"compression": "zstd"}
_SUCCESS = "_SUCCESS"


def child(folder: str, *names: str) -> str:
    """Join ``names`` onto the path ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", str(path))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that creates a ``_SUCCESS`` marker regardless of the cluster default."""
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None, **options
) -> DataFrame:
    """Overwrite the dataset at ``path`` and read it back, so that downstream steps do not recompute it."""
    overwrite_writer(df).options(**options).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def get_commit_time(spark: SparkSession, dataset: str) -> int | None:
    """Return a dataset's commit time in epoch milliseconds, or None if it has not been committed."""
    filesystem, marker = _resolve_hadoop_path(spark, child(dataset, _SUCCESS))
    return (
        filesystem.getFileStatus(marker).getModificationTime()
        if filesystem.exists(marker)
        else None
    )


def list_committed_datasets(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the committed datasets directly under ``folder``."""
    filesystem, pattern = _resolve_hadoop_path(
        spark, child(escape_glob(folder), "*", _SUCCESS)
    )
    return sorted(
        marker.getPath().getParent().getName()
        for marker in filesystem.globStatus(pattern) or []
    )


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the files and folders directly under ``folder``."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def get_content_summary(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the total size in bytes and the number of files under ``folder``."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    summary = filesystem.getContentSummary(path)
    return summary.getLength(), summary.getFileCount()


def drop_data_files(spark: SparkSession, dataset: str) -> None:
    """Delete everything but the ``_SUCCESS`` marker. Use only on datasets the caller just wrote and superseded."""
    for name in children(spark, dataset):
        if name != _SUCCESS:
            filesystem, path = _resolve_hadoop_path(spark, child(dataset, name))
            filesystem.delete(path, True)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` like ``resolve_existing_uri``, without requiring it to exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, str(path))
    hadoop_path = filesystem.makeQualified(hadoop_path)
    missing_segments = []
    while not filesystem.exists(hadoop_path):
        missing_segments.insert(0, hadoop_path.getName())
        hadoop_path = hadoop_path.getParent()
    return child(filesystem.resolvePath(hadoop_path).toString(), *missing_segments)


def resolve_existing_uri(spark: SparkSession, path: str) -> str | None:
    """Return the fully qualified URI of ``path``, resolved through any mount table, or None if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return (
        filesystem.resolvePath(hadoop_path).toString()
        if filesystem.exists(hadoop_path)
        else None
    )
