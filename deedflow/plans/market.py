"""Competitor and price queries over the monitored market pages."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators import market
from deedflow.plans.marts import dim_agent, funnel, create_scratch_table_folder
from deedflow.sources import pages
from deedflow.sources.exports import read_export
from deedflow.stages import market_tables
from deedflow.stages.market import MARKET_TABLE, summarize_cache, refresh_market
from deedflow.storage.tables import TableFolder


def _load_successful_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.filter_successful_fetches(read_export(spark, data_dir, "market_pages"))


def extract_html_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of each fetched page's first table, with their headers and numeric values."""
    return pages.extract_html_table(_load_successful_fetches(spark, data_dir))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first 300 links of each fetched page, with the fetch timestamp."""
    links = pages.extract_links(
        pages.format_fetched_at(_load_successful_fetches(spark, data_dir)),
        ["page_id", "fetched_at"],
    )
    return links.select("page_id", "link_pos", "text", "href", "fetched_at")


def _build_market_cache(spark: SparkSession, data_dir: str) -> TableFolder:
    cache = create_scratch_table_folder(spark, "market")
    refresh_market(read_export(spark, data_dir, "market_pages"), cache)
    return cache


def market_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the market stage and summarize the cache contents per URL."""
    return summarize_cache(_build_market_cache(spark, data_dir))


def market_table_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page's cached table in wide format with its own schema, and read the rows back."""
    cache = _build_market_cache(spark, data_dir)
    market_tables.write_wide_tables(cache)
    return market_tables.read_wide_table_rows(cache)


def fees_vs_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-over-year growth in the network's fees and in the published house price indices."""
    price_growth = market.compute_price_growth(
        _build_market_cache(spark, data_dir).read(MARKET_TABLE)
    )
    return market.fees_vs_prices(funnel(spark, data_dir), price_growth)


def market_network_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each competitor network's monthly headcount from all ranking pages."""
    return market.network_series(
        pages.extract_table_rows(
            _load_successful_fetches(spark, data_dir), ["page_id", "fetched_at"]
        )
    )


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's monthly share of all agents and its rank among competitors."""
    return market.market_share(
        market_network_series(spark, data_dir), dim_agent(spark, data_dir)
    )


def market_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect links to studies and data files added to or removed from each page between fetches."""
    return market.detect_link_changes(
        pages.extract_link_sets(
            _load_successful_fetches(spark, data_dir), ["page_id", "url", "fetched_at"]
        )
    )
