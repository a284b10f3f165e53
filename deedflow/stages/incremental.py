"""Update stored tables incrementally from deliveries instead of rebuilding them.

Every delivery has a label, and each table tracks the labels it has applied. This makes deliveries
idempotent: replaying one is a no-op, and retrying an interrupted one updates only the remaining
tables. ``aliases`` and ``dayfirst`` are the same as in the batch run; see ``ModelSettings.rules``.
"""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators import conform, history, marts
from deedflow.operators.aliases import DEFAULT_ALIASES, Aliases
from deedflow.operators.partitions import sized_shuffle
from deedflow.session import run_concurrently
from deedflow.storage.batches import AppendTable, KeyedTable
from deedflow.storage.paths import ZSTD_OPTIONS, child
from deedflow.storage.scratch import write_scratch

# Estimated number of stored months updated per agent in a delivery. Only used to size tasks and files.
_MONTHS_PER_AGENT = 12


def split_deliveries_by_year(*exports: DataFrame) -> Iterator[tuple]:
    """Split exports into backfill deliveries by ``received_at`` year, yielding ``(label, *dfs)`` oldest first.

    Each export is written once, partitioned by year, so a delivery scans only its own partition.
    """
    spark = exports[0].sparkSession

    def partition_by_year(df: DataFrame) -> DataFrame:
        with_year = df.selectExpr("*", "year(received_at) AS received_in")
        return write_scratch(
            with_year, "deliveries", partition_by=["received_in"], **ZSTD_OPTIONS
        )

    partitioned = run_concurrently(
        spark, *[partial(partition_by_year, df) for df in exports]
    )
    years = reduce(
        DataFrame.union, [df.select("received_in") for df in partitioned]
    ).distinct()
    # Empty exports still yield one delivery so that the tables get created.
    for year in sorted(row.received_in for row in years.collect()) or [0]:
        yield str(year), *[
            df.filter(f"received_in = {year}").drop("received_in") for df in partitioned
        ]


class IncrementalMarts:
    """Maintains the dimension, fact table and both monthly marts, matching a full rebuild after each delivery."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        aliases: Aliases = DEFAULT_ALIASES,
        dayfirst: bool = False,
    ):
        self.rules = {"aliases": aliases, "dayfirst": dayfirst}
        self.spark = spark
        self.dim_agent = KeyedTable(spark, child(folder, "dim_agent"), ["agent_id"])
        self.fact_deal = AppendTable(spark, child(folder, "fact_deal"))
        self.funnel = KeyedTable(spark, child(folder, "mart_funnel"), ["ym"])
        self.agent_month = KeyedTable(
            spark, child(folder, "mart_agent_month"), ["agent_id", "ym"]
        )

    def apply(self, label: str, agents: DataFrame, deals: DataFrame) -> None:
        """Apply a delivery of raw agent and deal rows. Both must include ``row_no``."""
        deduplicate = partial(conform.dedup_agents, order="row_no")
        run_concurrently(
            self.spark,
            lambda: self.dim_agent.merge(
                label,
                conform.conform_agent_rows(agents, ["row_no"], **self.rules),
                deduplicate,
            ),
            lambda: self.fact_deal.append(
                label, conform.fact_deal(deals, ["row_no"], **self.rules)
            ),
        )
        run_concurrently(
            self.spark,
            partial(self._revise_funnel, label),
            partial(self._revise_agent_months, label),
        )

    def _revise_funnel(self, label: str) -> None:
        batch_totals = marts.funnel(self.fact_deal.batch(label))
        self.funnel.merge(
            label,
            batch_totals,
            lambda df: df.groupBy("ym").agg(*marts.rollup_measure_aggs()),
        )

    def _revise_agent_months(self, label: str) -> None:
        """Upsert the agent-months with new deals, plus all months for the agents in the delivery.

        Pre-aggregating deals by month removes agent skew, so a single shuffle by agent covers the
        aggregation with the stored months, the join and the table's bucketing.
        """
        keys = self.agent_month.keys
        deals = self.fact_deal.batch(label)
        agents = self.dim_agent.batch(label).select("agent_id")
        expected_rows = deals.count() + _MONTHS_PER_AGENT * agents.count()
        shuffle_by_agent = partial(
            sized_shuffle, keys=["agent_id"], count=expected_rows
        )
        batch_totals = marts.agent_month_totals(deals)
        if self.agent_month.exists:
            existing_totals = self.agent_month.lookup(
                deals.select(*keys), agents
            ).select(*batch_totals.columns)
            totals = (
                shuffle_by_agent(batch_totals.union(existing_totals))
                .groupBy(*keys)
                .agg(*marts.rollup_measure_aggs())
            )
        else:
            totals = shuffle_by_agent(batch_totals)
        # Force a sort-merge join: the dimension is far smaller on disk than in memory, so Spark would broadcast it.
        affected_agents = self.dim_agent.lookup(
            agents.union(deals.select("agent_id"))
        ).hint("merge")
        self.agent_month.upsert(
            label, marts.with_agent_attributes(totals, affected_agents), expected_rows
        )


class CurrentDeals:
    """Maintains the most recently received version of each transaction, regardless of delivery order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        aliases: Aliases = DEFAULT_ALIASES,
        dayfirst: bool = False,
    ):
        self.rules = {"aliases": aliases, "dayfirst": dayfirst}
        self.spark = spark
        self.deals = KeyedTable(
            spark, child(folder, "current_deals"), ["transaction_id"]
        )
        self.unidentified = AppendTable(spark, child(folder, "unidentified_deals"))

    def apply(self, label: str, deals: DataFrame) -> None:
        """Merge raw deal rows. Rows without a transaction ID are quarantined unchanged in a separate table."""
        transaction_id_expr = conform.id_expression(
            deals, "transaction_id", self.rules["aliases"]
        )
        run_concurrently(
            self.spark,
            lambda: self.deals.merge(
                label,
                history.conform_deal_versions(deals, **self.rules),
                history.latest_deals,
            ),
            lambda: self.unidentified.append(
                label, deals.filter(f"{transaction_id_expr} IS NULL")
            ),
        )


class AgentHistory:
    """Maintains each agent's versions and validity periods (SCD Type 2), regardless of delivery order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        aliases: Aliases = DEFAULT_ALIASES,
        dayfirst: bool = False,
    ):
        self.rules = {"aliases": aliases, "dayfirst": dayfirst}
        self.updates = AppendTable(spark, child(folder, "agent_updates"), ["agent_id"])
        self.versions = KeyedTable(
            spark, child(folder, "agent_history"), ["agent_id", "version"]
        )

    def apply(self, label: str, agents: DataFrame) -> None:
        """Apply a delivery of raw agent rows and rebuild the history of the affected agents.

        All updates are retained, since a late-arriving one can split a version collapsed from consecutive duplicates.
        An update never reduces the number of versions, so no stored rows need to be deleted.
        """
        if label in self.versions:
            return
        self.updates.append(label, history.agent_updates(agents, **self.rules))
        affected_updates = self.updates.lookup(
            self.updates.batch(label).select("agent_id")
        )
        self.versions.upsert(label, history.agent_history(affected_updates))
