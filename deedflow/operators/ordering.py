"""Exact, skew-resistant ranks, running sums and lags that split large groups across tasks.

A standard window sorts each group in a single task, which fails on hot keys such as a churn class,
the head office or a frequently fetched page. Here rows are first range-partitioned into *slices*:
contiguous ranges numbered in sort order. Windows run within each slice, and state from earlier
slices is carried over through a summary with one row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.storage.scratch import materialize

SLICE_COLUMN = "_slice"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# Expected number of top-n rows in the sample that ``take_ordered`` uses to estimate a cutoff.
_PROBES = 100

SortOrder = Sequence[Column | str]


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to the SQL sort ``order``.

    Spark applies the limit before and after the shuffle, so each input partition shuffles one row per key.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    )
    return (
        df.selectExpr("*", f"{row_number_expr} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def rank_top_n(df: DataFrame, order: SortOrder, n: int, output_col: str) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a 1-based rank in ``output_col``.

    The unpartitioned window runs over those rows only, so ``n`` should be small enough for a report.
    """
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order)))
    )


def take_ordered(df: DataFrame, order: str, n: int) -> DataFrame:
    """Return exactly the ``n`` rows with the lowest values of ``order``, a unique integer or struct column.

    A plain top-n sends n rows from every partition to one task, which does not scale to large n.
    A small sample estimates a cutoff that keeps about 2n rows, and that filter is pushed down to the
    scan. The cutoff is applied only after a count confirms that at least n rows pass it.
    """
    sample = (
        df.select(order)
        .sample(min(1.0, _PROBES / max(n, 1)), seed=0)
        .orderBy(order)
        .limit(2 * _PROBES)
    )
    sample_size, cutoff = sample.selectExpr("count(*)", f"max({order})").first()
    if sample_size == 2 * _PROBES:
        upper_bound = (
            F.struct(*map(F.lit, cutoff))
            if isinstance(cutoff, tuple)
            else F.lit(cutoff)
        )
        candidates = df.filter(
            F.col(order) <= upper_bound.cast(df.schema[order].dataType)
        )
        if candidates.count() >= n:
            df = candidates
    return df.orderBy(order).limit(n)


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition by ``keys`` and ``order`` into roughly equal slices, with the partition ID in ``SLICE_COLUMN``.

    Spark resamples the range boundaries on each evaluation, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def with_running_sums(
    sliced_df: DataFrame, keys: Sequence[str], order: SortOrder, sums: Mapping[str, str]
) -> DataFrame:
    """For each ``name: expr`` in ``sums``, add the inclusive running sum ``name`` and the total ``<name>_total``.

    Both are computed per ``keys``. ``sliced_df`` needs a ``SLICE_COLUMN`` that is non-decreasing along
    ``order``: either the one ``with_range_slices`` adds, or an evenly distributed sort key prefix.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    # A struct key makes the join null-safe and lets it share one shuffle with the window below.
    join_key = f"struct({', '.join([*keys, SLICE_COLUMN])}) AS _part"
    offsets = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(*[F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()])
        .selectExpr(
            join_key,
            *[
                f"coalesce(sum({name}) OVER ({partition_by} ORDER BY {SLICE_COLUMN} {_PRECEDING_ROWS_FRAME}), 0) AS _{name}"
                for name in sums
            ],
            *[f"sum({name}) OVER ({partition_by}) AS {name}_total" for name in sums],
        )
    )
    slice_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.expr(f"sum({expr})").over(slice_window) + F.expr(f"_{name}")
        for name, expr in sums.items()
    }
    return (
        sliced_df.selectExpr("*", join_key)
        .join(offsets, "_part")
        .withColumns(running_sums)
        .drop("_part", *[f"_{name}" for name in sums])
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    weight: str = "1",
) -> DataFrame:
    """Add the 1-based row number within ``keys`` as ``output_col``, and the group size as ``<output_col>_total``.

    Each row spans ``weight`` positions and is numbered with the last of them.
    """
    return with_running_sums(
        with_range_slices(df, keys, order), keys, order, {output_col: weight}
    ).drop(SLICE_COLUMN)


def with_previous_non_null(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the last non-null ``value`` among preceding rows with the same ``keys``.

    ``sliced_df`` must come from ``with_range_slices`` with the same keys and the same ascending, unique ``order``.
    """
    group_key = f"struct({', '.join(keys)})"
    sort_keys = ", ".join([*keys, *order])
    last_non_null = f"max_by(struct({group_key} AS key, {value} AS value), struct({sort_keys})) FILTER (WHERE {value} IS NOT NULL)"
    # Safe to broadcast: one row per slice, and there are no more slices than shuffle partitions.
    carryover = (
        sliced_df.groupBy(SLICE_COLUMN)
        .agg(F.expr(f"{last_non_null} AS _last"))
        .selectExpr(
            SLICE_COLUMN,
            f"last(_last, true) OVER (ORDER BY {SLICE_COLUMN} {_PRECEDING_ROWS_FRAME}) AS _handed_on",
        )
    )
    slice_window = f"PARTITION BY {', '.join([*keys, SLICE_COLUMN])} ORDER BY {', '.join(order)} {_PRECEDING_ROWS_FRAME}"
    previous_expr = f"coalesce(last({value}, true) OVER ({slice_window}), IF(_handed_on.key = {group_key}, _handed_on.value, NULL))"
    return (
        sliced_df.join(F.broadcast(carryover), SLICE_COLUMN)
        .withColumn(output_col, F.expr(previous_expr))
        .drop("_handed_on")
    )
