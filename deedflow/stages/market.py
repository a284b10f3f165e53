"""Market stage: cache the latest table and links of each monitored page."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.dates import iso_seconds
from deedflow.operators.joins import skew_aware_join
from deedflow.operators.ordering import first_per_key
from deedflow.session import run_concurrently
from deedflow.sources.pages import (
    SUCCESSFUL_FETCH_CONDITION,
    parse_pages,
    format_fetched_at,
    explode_table_cells,
)
from deedflow.sources.tasks import repartition_small_scan
from deedflow.storage.scratch import materialize
from deedflow.storage.tables import TableFolder

MARKET_TABLE = "market_table"
MARKET_LINKS = "market_links"
PAGE_STATUS = "page_status"
FAILED_FETCHES = "failed_fetches"
_FETCH_COLUMNS = ["url", "page_id", "fetched_at"]


def refresh_market(pages: DataFrame, cache: TableFolder) -> None:
    """Rebuild the cache from all stored fetches.

    A page's links come from its latest successful fetch, and its table from the latest successful
    fetch that contains one. A failed fetch therefore never replaces cached content, and a maintenance
    page keeps the previous table. Failed fetches are written to a separate table.

    The latest successful fetches are selected on a narrow projection, and their HTML is read once
    for both outputs. Older fetches are parsed only for URLs that still have no table, and only if
    they contain a table tag.
    """
    spark = pages.sparkSession
    successful = pages.filter(SUCCESSFUL_FETCH_CONDITION).select(
        *_FETCH_COLUMNS, "html"
    )
    status = materialize(
        pages.groupBy("url").agg(
            F.expr(
                f"max(struct(fetched_at, page_id)) FILTER (WHERE {SUCCESSFUL_FETCH_CONDITION}) AS links_fetch"
            ),
            F.expr(f"count_if(NOT {SUCCESSFUL_FETCH_CONDITION}) AS failed_fetches"),
        )
    )
    latest_raw = skew_aware_join(
        successful,
        status.select("links_fetch.page_id"),
        "page_id",
        "inner",
        spread_by="page_id",
    )
    latest = materialize(parse_pages(repartition_small_scan(latest_raw, like=pages)))

    without_table = latest.filter("size(table_rows) = 0").selectExpr(
        "url", "page_id AS latest_id"
    )
    older = skew_aware_join(
        successful.filter("html RLIKE '(?i)<table'"),
        without_table,
        "url",
        "inner",
        spread_by="page_id",
    )
    older = parse_pages(
        repartition_small_scan(
            older.filter("page_id != latest_id").drop("latest_id"), like=pages
        ),
        limit=0,
    )
    fallback = first_per_key(
        older.filter("size(table_rows) > 0"), ["url"], "fetched_at DESC, page_id DESC"
    )
    tables = latest.filter("size(table_rows) > 0").unionByName(materialize(fallback))

    def explode_structs(parsed: DataFrame, column: str) -> DataFrame:
        return format_fetched_at(parsed).selectExpr(
            *_FETCH_COLUMNS, f"inline({column})"
        )

    table_fetches = tables.selectExpr(
        "url", "struct(fetched_at, page_id) AS table_fetch"
    )
    parse_failures = latest.filter("problem IS NOT NULL").select(
        *_FETCH_COLUMNS, "problem"
    )
    failed = (
        pages.filter(f"NOT {SUCCESSFUL_FETCH_CONDITION}")
        .drop("html")
        .unionByName(parse_failures, allowMissingColumns=True)
    )
    run_concurrently(
        spark,
        partial(cache.write, PAGE_STATUS, status.join(table_fetches, "url", "left")),
        partial(
            cache.write,
            MARKET_TABLE,
            explode_table_cells(explode_structs(tables, "table_rows"), _FETCH_COLUMNS),
        ),
        partial(cache.write, MARKET_LINKS, explode_structs(latest, "links")),
        partial(cache.write, FAILED_FETCHES, failed),
    )


def read_cached_table_rows(cache: TableFolder) -> DataFrame:
    """Return one record per cached data row. The cache itself stores one record per cell."""
    return cache.read(MARKET_TABLE).filter("col_pos = 1")


def summarize_cache(cache: TableFolder) -> DataFrame:
    """Return each URL's cached row and link counts, their fetch times, and its failed fetch count."""
    row_counts = (
        read_cached_table_rows(cache)
        .groupBy("url")
        .agg(F.expr("count(*) AS table_rows"))
    )
    link_counts = (
        cache.read(MARKET_LINKS).groupBy("url").agg(F.expr("count(*) AS link_count"))
    )
    return (
        cache.read(PAGE_STATUS)
        .join(row_counts, "url", "left")
        .join(link_counts, "url", "left")
        .selectExpr(
            "url",
            "coalesce(table_rows, 0) AS table_rows",
            f"{iso_seconds('table_fetch.fetched_at')} AS table_fetched_at",
            "coalesce(link_count, 0) AS link_count",
            f"{iso_seconds('links_fetch.fetched_at')} AS links_fetched_at",
            "failed_fetches",
        )
    )
