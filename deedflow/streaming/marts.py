"""Streaming updates for the funnel, the agent dimension and the churn scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deedflow.functions.money import money_sum
from deedflow.models.churn import (
    OBSERVATION_MONTHS,
    ChurnModel,
    with_churn_label,
    filter_early_tenure,
)
from deedflow.operators import conform, marts
from deedflow.operators.aliases import DEFAULT_ALIASES, Aliases
from deedflow.storage.batches import KeyedTable
from deedflow.storage.paths import ZSTD_OPTIONS
from deedflow.storage.scratch import materialize, write_scratch
from deedflow.streaming.sinks import start_foreach_batch


def keep_funnel(
    deals: DataFrame,
    table: KeyedTable,
    interval: str | None = None,
    aliases: Aliases = DEFAULT_ALIASES,
    dayfirst: bool = False,
) -> StreamingQuery:
    """Incrementally aggregate raw deals into the funnel ``table``, keyed by ``ym``."""

    def process_batch(label: str, batch_df: DataFrame) -> None:
        batch_funnel = materialize(marts.funnel(batch_df))
        table.merge(
            label,
            batch_funnel,
            lambda df: df.groupBy("ym").agg(*marts.rollup_measure_aggs()),
        )

    return start_foreach_batch(
        conform.fact_deal(deals, (), aliases, dayfirst),
        table.path,
        process_batch,
        interval,
    )


def keep_dim_agent(
    agents: DataFrame,
    table: KeyedTable,
    interval: str | None = None,
    aliases: Aliases = DEFAULT_ALIASES,
    dayfirst: bool = False,
) -> StreamingQuery:
    """Merge agents into ``table``, keeping the lowest ``row_no`` per ``agent_id`` regardless of arrival order."""
    first_record = F.expr(
        f"min_by(struct({', '.join(conform.AGENT_COLUMNS)}, row_no), row_no) AS first"
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("agent_id")
            .agg(first_record, F.expr("sum(rows_seen) AS rows_seen"))
            .select("first.*", "rows_seen")
        )

    conformed_df = conform.conform_agent_rows(
        agents, ["row_no", "1L AS rows_seen"], aliases, dayfirst
    )
    return start_foreach_batch(
        conformed_df,
        table.path,
        lambda label, batch_df: table.merge(label, batch_df, deduplicate),
        interval,
    )


def keep_churn_scores(
    deals: DataFrame,
    dim: DataFrame,
    model: ChurnModel,
    table: KeyedTable,
    interval: str | None = None,
    months: int = OBSERVATION_MONTHS,
    aliases: Aliases = DEFAULT_ALIASES,
    dayfirst: bool = False,
) -> StreamingQuery:
    """Upsert churn features and scores into ``table``, keyed by ``agent_id``, for a static dimension and model.

    Every agent's features are initialized to zero. The table also stores ``joined_at``, so a batch
    only needs the rows for its own agents, and a short ``active_months`` array per agent, so a month
    whose deals span several batches is counted once.
    """
    static_columns = ["agent_id", "churned", "joined_at"]

    def upsert_scores(label: str, features: DataFrame) -> None:
        table.upsert(
            label,
            model.score(
                features.selectExpr("*", "bigint(size(active_months)) AS months_obs")
            ),
        )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        totals = write_scratch(
            marts.agent_month_totals(batch_df), "batch", **ZSTD_OPTIONS
        )
        # Avoid a broadcast join: both sides are much larger in memory than their file sizes suggest.
        agents = table.lookup(totals.select("agent_id")).hint("merge")
        monthly_df = marts.with_tenure(totals.join(agents, "agent_id"))
        feature_aggs = [
            F.expr(f"round(first(fees_0_6) + {money_sum('fees_ht')}, 6) AS fees_0_6"),
            F.expr("first(compromises_0_6) + sum(compromises) AS compromises_0_6"),
            F.expr(
                "array_sort(array_union(first(active_months), collect_list(ym))) AS active_months"
            ),
        ]
        upsert_scores(
            label,
            filter_early_tenure(monthly_df, months)
            .groupBy(*static_columns)
            .agg(*feature_aggs),
        )

    initial_features = [
        "0D AS fees_0_6",
        "0L AS compromises_0_6",
        "CAST(array() AS ARRAY<STRING>) AS active_months",
    ]
    upsert_scores(
        "start", with_churn_label(dim).selectExpr(*static_columns, *initial_features)
    )
    return start_foreach_batch(
        conform.fact_deal(deals, (), aliases, dayfirst),
        table.path,
        process_batch,
        interval,
    )
