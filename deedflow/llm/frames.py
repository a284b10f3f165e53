"""DataFrame helpers shared by the corpus operators."""

import threading
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import deedflow
from deedflow.llm.arrays import CHUNK_BYTES, text_slices
from deedflow.storage.scratch import materialize

# Composite key that identifies and orders documents. ``variant`` only distinguishes rows that share an id.
DOCUMENT_KEY = ("doc", "variant")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and let Spark delete its upstream shuffle files.

    Spark would otherwise retain them until garbage collection, so a multi-step job would need
    disk space for all of its shuffles combined rather than just the largest.
    """
    conf = df.sparkSession.conf
    # A DataFrame reads this setting on creation, so override it only while creating one.
    with _CONF_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df = df.alias("settled")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(df)


def quoted_col(name: str) -> Column:
    """Return a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(quoted_col(name)), F.lit(""))


def to_keyed_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc, variant, text`` and nest the other columns in a ``rest`` struct to avoid name collisions."""
    other_cols = [quoted_col(name) for name in docs.columns if name != text_col]
    return docs.select(
        quoted_col(id_col).cast("long").alias("doc"),
        F.hash(quoted_col(text_col)).alias("variant"),
        quoted_col(text_col).alias("text"),
        F.struct(*other_cols).alias("rest"),
    )


def join_document_results(keyed_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left-join one small result row to each keyed document, using a shuffle hash join to avoid sorting the texts."""
    return keyed_df.join(results_df.hint("shuffle_hash"), list(DOCUMENT_KEY), "left")


def original_columns(names: Sequence[str], text_col: str) -> list[Column]:
    """Return the input columns of ``to_keyed_documents``, using the current value of ``text``."""
    return [
        (F.col("text") if name == text_col else F.col("rest")[name]).alias(name)
        for name in names
    ]


def unpack_documents(
    df: DataFrame, names: Sequence[str], text_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Unpack keyed documents and append ``output_cols``, dropping any input columns with the same names."""
    return df.select(
        *original_columns(
            [name for name in names if name.lower() not in output_cols], text_col
        ),
        *output_cols
    )


def text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable:
    """Create a UDF that calls ``func(texts, *other_cols)`` on Arrow arrays of bounded size."""

    def apply_in_chunks(texts: pa.Array, *other_cols: pa.Array) -> pa.Array:
        chunks = text_slices(texts, chunk_bytes) or [slice(0, 0)]
        return pa.concat_arrays(
            [
                func(texts[chunk], *[col[chunk] for col in other_cols])
                for chunk in chunks
            ]
        )

    return make_arrow_udf(apply_in_chunks, return_type)


def make_arrow_udf(func: Callable[..., pa.Array], return_type: str) -> Callable:
    """Create an Arrow UDF that is pickled by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(deedflow)
    return F.arrow_udf(lambda *columns: func(*columns), return_type)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``spark.sql.shuffle.partitions`` partitions, for compute-heavy stages.

    An explicit count prevents adaptive query execution from coalescing small partitions into one slow task.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding group size."""
    cloudpickle.register_pickle_by_value(deedflow)
    return repartition_by_keys(df, *keys).groupBy(*keys).applyInArrow(func, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Any], data: Any
) -> Callable[[], Any]:
    """Broadcast ``data`` and return a getter that builds and caches ``factory(data)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_create


def sample_by_hash(
    df: DataFrame, key: Column, total_rows: int, limit: int
) -> DataFrame:
    """Sample up to ``limit`` of ``total_rows`` rows by lowest hash of ``key``, independent of partitioning."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(1 << 62))
    # Pre-filter to avoid taking the top ``limit`` rows from every partition.
    candidates_df = df.filter(
        key_hash < min(1.0, 1.2 * limit / max(total_rows, 1)) * (1 << 62)
    )
    return candidates_df.orderBy(key_hash).limit(limit)
