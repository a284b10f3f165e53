"""Model stage: build the five data marts from warehouse tables."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame

from deedflow.errors import MissingTableError
from deedflow.functions.money import money_sum
from deedflow.functions.sql import quoted
from deedflow.models.churn import OBSERVATION_MONTHS, churn_predictions
from deedflow.operators import conform, quality
from deedflow.operators.catalog import select_best_tables
from deedflow.operators.marts import agent_month, funnel
from deedflow.session import run_concurrently
from deedflow.settings import ModelSettings
from deedflow.sources.headers import ROW_ORDER
from deedflow.stages.consolidate import consolidated_agents, consolidated_deals
from deedflow.storage.tables import TableFolder
from deedflow.storage.warehouse import Entry, Warehouse

DIM_AGENT, FACT_DEAL = "dim_agent", "fact_deal"
AGENT_MONTH = "mart_agent_month"
FUNNEL = "mart_funnel"
CHURN_PRED = "mart_churn_pred"
# Maps each mart to its upstream marts.
MART_DEPENDENCIES = {
    DIM_AGENT: (),
    FACT_DEAL: (),
    AGENT_MONTH: (DIM_AGENT, FACT_DEAL),
    FUNNEL: (FACT_DEAL,),
    CHURN_PRED: (DIM_AGENT, FACT_DEAL, AGENT_MONTH),
}

# Called after each step with the names of the marts just written. May raise to abort the stage.
ProgressCallback = Callable[[list[str]], None]


def build_marts(
    warehouse: Warehouse,
    marts: TableFolder,
    settings: ModelSettings = ModelSettings(),
    on_progress: ProgressCallback | None = None,
) -> tuple[str, str]:
    """Build the marts from one agents table and one deals table, and return both table names.

    Uses the highest-scoring warehouse tables unless ``settings`` overrides them.
    """
    agents, deals = (Entry(*row) for row in select_best_tables(warehouse.catalog()))
    agents = warehouse.entry(settings.agents_table) if settings.agents_table else agents
    deals = warehouse.entry(settings.deals_table) if settings.deals_table else deals

    def get_order_column(entry: Entry) -> str:
        return (
            settings.order_column if settings.order_column in entry.cols else ROW_ORDER
        )

    dim = conform.dim_agent(
        warehouse.open(agents), get_order_column(agents), **settings.rules
    )
    row_no = (
        quoted(ROW_ORDER)
        if get_order_column(deals) == ROW_ORDER
        else f"bigint({quoted(get_order_column(deals))})"
    )
    fact = conform.fact_deal(
        warehouse.open(deals), [f"{row_no} AS row_no"], **settings.rules
    )
    write_marts(marts, dim, fact, settings.observation_months, on_progress)
    return agents.table_name, deals.table_name


def build_marts_from_all(
    warehouse: Warehouse,
    marts: TableFolder,
    settings: ModelSettings = ModelSettings(),
    on_progress: ProgressCallback | None = None,
) -> None:
    """Build the marts from all agents and deals tables. Each row retains its source table name."""
    dim = consolidated_agents(warehouse, settings.aliases, settings.dayfirst)
    fact = consolidated_deals(warehouse, settings.aliases, settings.dayfirst)
    write_marts(marts, dim, fact, settings.observation_months, on_progress)


def write_marts(
    marts: TableFolder,
    dim: DataFrame,
    fact: DataFrame,
    observation_months: int = OBSERVATION_MONTHS,
    on_progress: ProgressCallback | None = None,
) -> None:
    """Overwrite all five marts. Each reads its upstream marts from storage, so strings are parsed only once."""
    dim, monthly = write_sales_marts(marts, dim, fact, on_progress)
    _write(
        marts,
        {CHURN_PRED: churn_predictions(dim, monthly, observation_months)},
        on_progress,
    )


def write_sales_marts(
    marts: TableFolder,
    dim: DataFrame,
    fact: DataFrame,
    on_progress: ProgressCallback | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite all marts except churn predictions; return the stored agent dimension and agent-month mart."""
    dim, fact = _write(marts, {DIM_AGENT: dim, FACT_DEAL: fact}, on_progress)
    monthly, _ = _write(
        marts, {AGENT_MONTH: agent_month(dim, fact), FUNNEL: funnel(fact)}, on_progress
    )
    return dim, monthly


def _write(
    marts: TableFolder,
    tables: dict[str, DataFrame],
    on_progress: ProgressCallback | None,
) -> list[DataFrame]:
    stored = run_concurrently(
        marts.spark, *[partial(marts.write, name, df) for name, df in tables.items()]
    )
    if on_progress:
        on_progress(list(tables))
    return stored


def read_mart(marts: TableFolder, name: str) -> DataFrame:
    """Read a mart, raising if it is missing or stale (older than its inputs after an interrupted run)."""
    mart = marts.read(name)
    written_at = marts.written_at(name)
    for upstream in MART_DEPENDENCIES[name]:
        if (marts.written_at(upstream) or 0) > written_at:
            raise MissingTableError(
                f"{name} is older than {upstream}; run the model stage to its end."
            )
    return mart


def reconcile_marts(
    marts: TableFolder, observation_months: int = OBSERVATION_MONTHS
) -> DataFrame:
    """Validate that monthly totals match across the stored marts, and return the monthly fee breakdown."""
    dim, fact, monthly, funnel_df = (
        read_mart(marts, name) for name in (DIM_AGENT, FACT_DEAL, AGENT_MONTH, FUNNEL)
    )
    quality.check_monthly_totals(funnel(fact), monthly, funnel_df)
    return quality.fee_breakdown(funnel_df, monthly, dim, observation_months)


def summarize_marts(marts: TableFolder) -> DataFrame:
    """Return each mart's row count, distinct agent count and totals; null where a metric does not apply."""
    distinct_agent_count = "count(DISTINCT agent_id)"
    agent_count = "count(agent_id)"
    monthly_totals = (
        "coalesce(sum(compromises), 0)",
        "coalesce(sum(deeds), 0)",
        money_sum("fees_ht"),
    )
    metrics_by_mart = {
        DIM_AGENT: (agent_count, "NULL", "NULL", "NULL"),
        FACT_DEAL: (
            distinct_agent_count,
            "count(compromise_signed_at)",
            "count(deed_at)",
            money_sum("fees_ht"),
        ),
        AGENT_MONTH: (distinct_agent_count, *monthly_totals),
        FUNNEL: ("NULL", *monthly_totals),
        CHURN_PRED: (
            agent_count,
            "coalesce(sum(compromises_0_6), 0)",
            "NULL",
            money_sum("fees_0_6"),
        ),
    }
    summaries = [
        marts.read(name).selectExpr(
            f"'{name}' AS mart",
            "count(*) AS row_count",
            f"bigint({agents}) AS agents",
            f"bigint({compromises}) AS compromises",
            f"bigint({deeds}) AS deeds",
            f"double({fees}) AS fees",
        )
        for name, (agents, compromises, deeds, fees) in metrics_by_mart.items()
    ]
    return reduce(DataFrame.union, summaries)
