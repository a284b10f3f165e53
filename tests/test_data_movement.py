"""Test shuffle volume, file rewrites and task sizes with broadcast joins disabled."""

import pytest
from pyspark.sql import functions as F

from deedflow.operators import conform, joins, marts, partitions, quality
from deedflow.stages.incremental import IncrementalMarts
from deedflow.storage.batches import AppendTable, KeyedTable
from tests.helpers import assert_rows_equal, to_row_tuples, collect_shuffle_metrics


@pytest.fixture(autouse=True)
def nothing_is_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("kind, add", [(AppendTable, "append"), (KeyedTable, "upsert")])
def test_lookup_avoids_full_table_shuffle(spark, tmp_path, kind, add):
    table = kind(spark, tmp_path, ["key"], bucket_bytes=1_000_000)
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key", "xxhash64(id) AS value")
    getattr(table, add)("a", df)
    actual_df = table.lookup(
        spark.range(0, 30_000, 50).selectExpr("int(nullif(id - id % 100, 0)) AS key")
    )
    assert sum(shuffle.rows for shuffle in collect_shuffle_metrics(actual_df)) < 3_000
    assert_rows_equal(
        actual_df, to_row_tuples(df.filter("key IS NULL OR key % 100 = 0"))
    )


def test_lookup_returns_all_rows_for_hot_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    table = AppendTable(spark, tmp_path, ["key"], bucket_bytes=20_000)
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id DIV 6 AS value"
    )
    table.append("a", df)
    expected_df = df.filter("key IS NULL OR key IN (7, 2998)")
    assert_rows_equal(
        table.lookup(expected_df.select("key")), to_row_tuples(expected_df)
    )
    assert expected_df.exceptAll(
        table.lookup(expected_df.select("key"), exact=False)
    ).isEmpty()


def test_large_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], bucket_bytes=5_000)
    table.upsert("a", spark.range(1000).selectExpr("id", "xxhash64(id) AS value"))
    existing_files = set(table.read().inputFiles())
    updates_df = spark.range(2000).selectExpr("id", "xxhash64(-id) AS value")
    table.upsert("b", updates_df)
    assert existing_files < set(table.read().inputFiles())
    assert_rows_equal(table.read(), to_row_tuples(updates_df))


def summed(rows):
    return rows.groupBy("key").agg(F.expr("sum(value) AS value"))


def test_merge_is_idempotent_and_supports_bucket_lookup(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, tmp_path, ["key"], bucket_bytes=3_000)

    batches = [
        spark.range(size).selectExpr("nullif(id, 0) AS key", "id + 1 AS value")
        for size in (2000, 5000, 3)
    ]
    for batch_idx, batch_df in enumerate(batches):
        open_table().merge(f"{batch_idx}@noon", batch_df, summed)
        open_table().merge(f"{batch_idx}@noon", batch_df, summed)
    assert len(list(tmp_path.iterdir())) == len(batches)
    assert {
        len(list(bucket.glob("*.parquet"))) for bucket in tmp_path.glob("*/_part=*")
    } == {1}
    assert_rows_equal(
        open_table().read(),
        to_row_tuples(summed(batches[0].union(batches[1]).union(batches[2]))),
    )
    assert_rows_equal(
        open_table().lookup(spark.range(1).selectExpr("2 AS key")), [(2, 9)]
    )


def test_large_merge_handles_empty_result(spark, tmp_path):
    df = spark.range(2000).selectExpr("id AS key", "id AS value")
    KeyedTable(spark, tmp_path, ["key"], bucket_bytes=3_000).merge(
        "a", df, lambda rows: rows.filter("hash(key) = 0")
    )
    assert KeyedTable(spark, tmp_path, ["key"]).read().toArrow().to_pydict() == {
        "key": [],
        "value": [],
    }


def agent_export(spark, count):
    return spark.range(count).selectExpr(
        "id AS row_no",
        "id AS id_conseiller",
        "'2020-01-01' AS date_entree",
        "'2024-12-31' AS date_sortie",
    )


def test_validation_does_not_shuffle_raw_values_of_valid_deals(spark):
    deals_df = spark.range(5000).selectExpr(
        "id AS row_no",
        "IF(id = 1, 0, id) AS transaction_id",
        "CASE id WHEN 2 THEN NULL WHEN 3 THEN 999 ELSE id % 500 END AS id_conseiller",
        "element_at(array('?', '2019-12-31', '2025-01-01', '2024-12-31 10:00'), int(IF(id IN (3, 4, 5), id - 2, 4)))"
        " AS date_compromis",
        "'' AS date_acte",
        "IF(id = 6, '-1', '100') AS honoraires_ht",
    )
    invalid_df = quality.find_invalid_deals(
        deals_df, conform.dim_agent(agent_export(spark, 500))
    )
    assert (
        sum(
            shuffle.rows
            for shuffle in collect_shuffle_metrics(invalid_df)
            if "raw_fees_ht" in shuffle.columns
        )
        < 500
    )
    issues = (
        "repeated_transaction",
        "no_agent",
        "unknown_agent undated",
        "before_joining",
        "after_leaving",
    )
    assert_rows_equal(
        invalid_df.selectExpr("row_no", "array_join(issues, ' ')"),
        enumerate([*issues, "negative_fees"], 1),
    )


def test_agent_month_partition_size_stays_bounded_as_data_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 1000)
    monkeypatch.setattr("deedflow.storage.batches.BUCKET_BYTES", 200_000)
    agents_df = agent_export(spark, 500)
    job = IncrementalMarts(spark, tmp_path)
    signed_date_expr = (
        "string(add_months(DATE '2020-01-15', int(id DIV 500))) AS date_compromis"
    )
    deals_df = spark.range(12_000).selectExpr(
        "id AS row_no", "id % 500 AS id_conseiller", signed_date_expr
    )
    job.apply(
        "first", agents_df.filter("row_no < 400"), deals_df.filter("row_no < 6000")
    )
    job.apply(
        "second", agents_df.filter("row_no >= 400"), deals_df.filter("row_no >= 6000")
    )

    agent_month_df = job.agent_month.read()
    batch_df = job.agent_month.batch("second")
    for df, task_col in (
        (agent_month_df, F.spark_partition_id()),
        (batch_df, F.input_file_name()),
    ):
        assert (
            df.select(task_col.alias("task"))
            .groupBy("task")
            .count()
            .agg({"count": "max"})
            .first()[0]
            <= 1200
        )
    assert_rows_equal(
        agent_month_df,
        to_row_tuples(
            marts.agent_month(conform.dim_agent(agents_df), conform.fact_deal(deals_df))
        ),
    )
