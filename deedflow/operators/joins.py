"""Join strategies for skewed keys."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from deedflow.session import create_local_dataframe
from deedflow.storage.scratch import materialize

BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK = 100_000
# Limits on the broadcast list of hot keys and on the replication of their matching right-side rows.
# Any key omitted from the list has under 1/200,000 of the rows, which is no more than one task's share.
_MAX_HOT_KEYS = 200_000
_MAX_SALTS = 16_384
_COUNT_BUCKETS = 16_384
# This many keys per 64-bit word gives about 2% false positives. The Bloom filter size is capped for broadcasting.
_BLOOM_KEYS_PER_WORD = 6
_MAX_BLOOM_WORDS = 1 << 21


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed ``left`` to ``right``. Supports left and inner joins.

    ``right`` is materialized and its size estimated. If it fits within ``BROADCAST_BYTES``, it is broadcast
    to avoid shuffling ``left``. Otherwise, this falls back to ``salted_join`` with the same arguments.
    """
    right = materialize(right)
    if right.selectExpr(total_size_sql(right)).first()[0] <= BROADCAST_BYTES:
        return left.join(F.broadcast(right), key, how)
    return salted_join(left, right, key, how, spread_by=spread_by, counted=counted)


def row_size_sql(df: DataFrame) -> str:
    """Build SQL that conservatively estimates row size in bytes, assuming string and fixed-width columns."""
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    return " + ".join([f"{16 * (len(df.columns) + 2)}L", *string_sizes])


def total_size_sql(df: DataFrame) -> str:
    """Build aggregate SQL that estimates the size of ``df`` in bytes by summing ``row_size_sql``."""
    return f"coalesce(sum({row_size_sql(df)}), 0)"


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join two large DataFrames, salting each key in ``left`` that has too many rows for one task.

    Rows are first counted by join key. Rows with a hot key are then salted with a hash of ``spread_by``,
    an expression that distinguishes them, and only their matching rows in ``right`` are replicated.
    The salt is deterministic, so a retried task sends each row to the same partition. Unlike
    AQE skew handling, this works regardless of the surrounding query plan.

    If ``left`` is expensive to compute, pass a cheaper DataFrame with a similar key distribution as ``counted``.
    """
    hot_keys = _find_hot_keys(left if counted is None else counted, key)
    if not hot_keys:
        return left.join(right, key, how)
    key_type = left.schema[key].dataType.simpleString()
    salt_counts = F.broadcast(
        create_local_dataframe(
            left.sparkSession, hot_keys, f"_hot_key {key_type}, _salts INT"
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(salt_counts, F.expr(f"{key} <=> _hot_key"), "left")
        return joined.withColumn("_salt", F.expr(salt_expr)).drop("_hot_key", "_salts")

    salted_left = add_salt(left, f"pmod(hash({spread_by}), coalesce(_salts, 1))")
    replicated_right = add_salt(right, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return salted_left.join(replicated_right, [key, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, key: str) -> list[Row]:
    """Return the keys with too many rows for one task, and the number of salts each needs.

    Rows are first counted in a fixed number of hash buckets, since only an oversized bucket can contain a hot key.
    """
    bucket_expr = f"pmod(hash({key}), {_COUNT_BUCKETS})"
    exceeds_threshold = f"count > {ROWS_PER_TASK}"
    hot_buckets = (
        df.groupBy(F.expr(f"{bucket_expr} AS cell"))
        .count()
        .filter(exceeds_threshold)
        .collect()
    )
    if not hot_buckets:
        return []
    return (
        df.filter(
            f"{bucket_expr} IN ({', '.join(str(row.cell) for row in hot_buckets)})"
        )
        .groupBy(key)
        .count()
        .filter(exceeds_threshold)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .selectExpr(key, f"int(least(ceil(count / {ROWS_PER_TASK}), {_MAX_SALTS}))")
        .collect()
    )


def cast_to_match(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Cast the columns of ``df`` to their types in ``reference``, so that equal values have the same hash."""
    return df.select(
        *[
            F.col(name).try_cast(reference.schema[name].dataType).alias(name)
            for name in df.columns
        ]
    )


def with_bloom_filter_flag(
    df: DataFrame, keys: DataFrame, count: int, name: str
) -> DataFrame:
    """Add the flag ``name``, true for all rows that ``null_safe_semi_join`` would keep plus some false positives.

    ``df`` is checked against a broadcast Bloom filter of ``keys``, so it is not shuffled. ``count`` is the
    approximate number of distinct rows in ``keys``. Above about twelve million, the false positive rate rises.
    """
    num_words = min(count // _BLOOM_KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)
    hash_expr = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"pmod(shiftright({hash_expr}, 18), {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom = (
        cast_to_match(keys, df)
        .groupBy(F.expr(f"{word_index} AS _word"))
        .agg(F.expr(f"bit_or({mask}) AS _bits"))
    )
    joined = df.join(F.broadcast(bloom), F.expr(f"{word_index} = _word"), "left")
    return joined.withColumn(
        name, F.expr(f"(({mask}) & ~coalesce(_bits, 0)) = 0")
    ).drop("_word", "_bits")


def null_safe_semi_join(
    df: DataFrame, keys: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys`` on all of its columns, using null-safe equality.

    Set ``broadcast`` only after checking the size of ``keys``.
    """
    renamed_keys = keys.distinct().toDF(*[f"_wanted_{name}" for name in keys.columns])
    condition = " AND ".join(f"{name} <=> _wanted_{name}" for name in keys.columns)
    return df.join(
        F.broadcast(renamed_keys) if broadcast else renamed_keys,
        F.expr(condition),
        "left_semi",
    )
