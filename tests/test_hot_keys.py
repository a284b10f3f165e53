"""Test that skew-aware operators match their standard equivalents and distribute hot keys across tasks."""

import random
import re

import pytest

from deedflow.operators import components, joins
from deedflow.operators.ordering import (
    SLICE_COLUMN,
    take_ordered,
    with_row_number,
    with_running_sums,
    with_range_slices,
    with_previous_non_null,
)
from deedflow.plans import churn, history, marts, quality, sales, streams, workforce
from deedflow.plans.sql import build_statement
from deedflow.session import create_local_dataframe
from tests.helpers import assert_matches_sql, assert_rows_equal, to_row_tuples


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: 60% one hot key, 20% null keys, and sparse values with long runs of nulls."""
    key_expr = "CASE WHEN id % 5 = 0 THEN NULL WHEN id % 5 < 4 THEN 'hot' ELSE string(id % 37) END AS key"
    return spark.range(0, 3000, 1, 3).selectExpr(
        "id", key_expr, "IF(id % 97 = 1 AND id < 600, id, NULL) AS value"
    )


@pytest.fixture
def at_scale(monkeypatch):
    """Lower the broadcast and hot key thresholds so that small test data triggers skew handling."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_standard_join(spark, rows, how, at_scale):
    right_df = create_local_dataframe(
        spark, [("hot", 1), ("hot", 2), ("3", 3), (None, 4)], "key STRING, partner INT"
    )
    salted_df = joins.skew_aware_join(rows, right_df, "key", how, spread_by="id")
    assert salted_df.columns == rows.join(right_df, "key", how).columns
    assert_rows_equal(salted_df, to_row_tuples(rows.join(right_df, "key", how)))


def test_salted_join_distributes_hot_key_across_partitions(rows, at_scale):
    joined_df = joins.salted_join(
        rows, rows.select("key").distinct().hint("merge"), "key", spread_by="id"
    )
    partition_sizes_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert partition_sizes_df.agg({"count": "max"}).first()[0] < 1200


@pytest.mark.parametrize(
    "query",
    [
        quality.deal_validation,
        workforce.agent_identity_clusters,
        history.agent_history,
        streams.stream_mandate_match,
    ],
)
def test_queries_match_reference_sql_with_salted_joins(
    spark, awkward_dir, at_scale, query
):
    assert_matches_sql(
        query(spark, awkward_dir), awkward_dir, build_statement(query.__name__)
    )


def test_range_slices_split_hot_key(rows):
    assert (
        with_range_slices(rows, ["key"], ["id"])
        .groupBy("key", SLICE_COLUMN)
        .count()
        .agg({"count": "max"})
        .first()[0]
        < 1000
    )


def test_running_sums_match_window_function(rows):
    actual_df = with_running_sums(
        with_range_slices(rows, ["key"], ["id"]), ["key"], ["id"], {"so_far": "id"}
    ).drop(SLICE_COLUMN)
    expected_df = rows.selectExpr(
        "*",
        "sum(id) OVER (PARTITION BY key)",
        "sum(id) OVER (PARTITION BY key ORDER BY id)",
    )
    assert_rows_equal(actual_df, to_row_tuples(expected_df))


def test_row_number_without_partition_keys(rows):
    assert_rows_equal(
        with_row_number(rows, [], ["id"], "place").select("id", "place", "place_total"),
        [(n, n + 1, 3000) for n in range(3000)],
    )


def test_previous_non_null_propagates_across_slices_but_not_keys(rows):
    actual_df = with_previous_non_null(
        with_range_slices(rows, ["key"], ["id"]), ["key"], ["id"], "value", "previous"
    ).drop(SLICE_COLUMN)
    assert_rows_equal(
        actual_df,
        to_row_tuples(
            rows.selectExpr(
                "*", "lag(value) IGNORE NULLS OVER (PARTITION BY key ORDER BY id)"
            )
        ),
    )


@pytest.mark.parametrize("n", [0, 5, 500, 3000, 9000])
def test_take_ordered_returns_exact_first_n_rows(rows, n):
    unsorted_df = rows.selectExpr("id * 7919 % 3001 - 40 AS place")
    assert (
        to_row_tuples(take_ordered(unsorted_df, "place", n))
        == sorted(to_row_tuples(unsorted_df))[:n]
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(2000), 2000)
    leaves = range(5000, 6000)
    edges = [
        *zip(chain, chain[1:]),
        *((n, n + 1) for n in range(2000, 4000)),
        *((9999, n) for n in leaves),
    ]
    edges += [(-1, -2), (-1, -2), (7777, 7777)]
    expected = [(n, 0) for n in range(1, 2000)] + [(n, 2000) for n in range(2001, 4001)]
    expected += [(n, 5000) for n in [*leaves[1:], 9999]] + [(-1, -2)]
    assert_rows_equal(
        components.connected_components(
            create_local_dataframe(spark, edges, "a INT, b INT").repartition(5)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "query",
    [
        marts.agent_month,
        churn.stratified_split,
        quality.agent_conflicts,
        sales.department_rollup,
        sales.agent_month_panel,
        sales.funnel_trend,
        sales.fee_concentration,
        sales.mandate_funnel,
        workforce.headcount_by_month,
        workforce.cohort_retention,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, tiny_dir, capsys, query
):
    query(spark, tiny_dir).explain()
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Arrow|commentaire",
        capsys.readouterr().out,
    )
