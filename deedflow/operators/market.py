"""Track competitor networks and published studies using the stored market pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.dates import key_to_index, key_year, month_key
from deedflow.functions.money import money_sum
from deedflow.functions.sql import literal
from deedflow.operators.marts import drop_undated_month
from deedflow.operators.months import by_month
from deedflow.operators.ordering import (
    with_row_number,
    with_range_slices,
    with_previous_non_null,
)
from deedflow.operators.workforce import count_joiners_and_leavers
from deedflow.sources.pages import cell_number_sql
from deedflow.storage.scratch import materialize


def network_series(
    table_rows: DataFrame, name_header: str = "réseau", size_header: str = "conseillers"
) -> DataFrame:
    """Return each competitor's monthly headcount, taken from its latest ranking row in that month.

    ``table_rows`` is the output of ``extract_table_rows`` with ``page_id`` and ``fetched_at``.
    """

    def cell_by_header(header: str) -> str:
        return (
            f"get(cells, int(array_position(headers, {literal(header.lower())})) - 1)"
        )

    return (
        table_rows.withColumn(
            "headers", F.expr("transform(headers, header -> lower(header))")
        )
        .selectExpr(
            "*",
            f"{cell_by_header(name_header)} AS name",
            f"{cell_by_header(size_header)} AS size",
        )
        .selectExpr("*", f"{cell_number_sql('size')} AS headcount")
        .filter("name IS NOT NULL AND headcount IS NOT NULL")
        .groupBy(
            F.expr("lower(name) AS network"), F.expr(f"{month_key('fetched_at')} AS ym")
        )
        .agg(
            F.expr(
                "max_by(headcount, struct(fetched_at, page_id, -row_pos)) AS headcount"
            ),
            F.expr("count(*) AS observations"),
        )
        .selectExpr(
            "*",
            "headcount - lag(headcount) OVER (PARTITION BY network ORDER BY ym) AS change",
        )
    )


def market_share(series: DataFrame, dim: DataFrame) -> DataFrame:
    """Compute the network's headcount share and rank per observed month, forward-filling competitor headcounts."""
    series = materialize(
        series.selectExpr(
            "network", "ym", f"{key_to_index('ym')} AS month", "headcount"
        )
    )
    observed_months = series.selectExpr("month", "ym", "0L AS moves").distinct()
    # Safe to broadcast: there is only one row per observed month.
    own_headcount = (
        observed_months.union(
            count_joiners_and_leavers(dim).selectExpr(
                "month", "NULL", "joiners - leavers"
            )
        )
        .selectExpr("month", "ym", f"sum(moves) OVER ({by_month([])}) AS own_agents")
        .filter("ym IS NOT NULL")
    )
    last_month = series.selectExpr("coalesce(max(month), 0)").first()[0]
    return (
        series.selectExpr(
            "*",
            f"coalesce(lead(month) OVER ({by_month(['network'])}) - 1, {last_month}) AS until",
        )
        .selectExpr("headcount", "explode(sequence(month, until)) AS month")
        .join(F.broadcast(own_headcount), "month")
        .groupBy("ym")
        .agg(
            F.expr("count(*) AS rivals"),
            F.expr("sum(headcount) AS rival_agents"),
            F.expr("max(own_agents) AS own_agents"),
            F.expr(
                "try_divide(max(own_agents), max(own_agents) + sum(headcount)) AS share"
            ),
            F.expr("1 + count_if(headcount > own_agents) AS own_rank"),
        )
    )


def compute_price_growth(
    cells: DataFrame, year_header: str = "année", index_header: str = "indice"
) -> DataFrame:
    """Compute the median year-over-year index ratio (``price_ratio``) and the number of ``sources`` per ``year``.

    ``cells`` holds the cached tables in long format. A source counts only if it publishes an index for
    both the year and the previous one. Ratios are independent of each source's base year.
    """

    def number_by_header(header: str) -> str:
        return f"min_by(number, col_pos) FILTER (WHERE lower(header) = {literal(header.lower())})"

    source_window = "OVER (PARTITION BY url ORDER BY year)"
    ratio_counts = (
        cells.filter(F.lower("header").isin(year_header.lower(), index_header.lower()))
        .repartition("url")
        .groupBy("url", "row_pos")
        .agg(
            F.expr(f"{number_by_header(year_header)} AS year"),
            F.expr(f"{number_by_header(index_header)} AS level"),
        )
        .filter("year = try_cast(year AS INT) AND level > 0")
        .groupBy("url", "year")
        .agg(F.expr("min_by(level, row_pos) AS level"))
        .selectExpr(
            "year",
            f"IF(lag(year) {source_window} = year - 1, level / lag(level) {source_window}, NULL) AS ratio",
        )
        .filter("ratio IS NOT NULL")
        .groupBy(F.expr("int(year) AS year"), "ratio")
        .count()
    )
    median_bounds = [
        f"max(IF(({numerator}) DIV 2 > place - count, ratio, NULL))"
        for numerator in ("total + 1", "total + 2")
    ]
    ranked = with_row_number(
        ratio_counts, ["year"], ["ratio"], "place", "count"
    ).withColumnRenamed("place_total", "total")
    return ranked.groupBy("year").agg(
        F.expr("sum(count) AS sources"),
        F.expr(f"({' + '.join(median_bounds)}) / 2 AS price_ratio"),
    )


def fees_vs_prices(funnel: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare fee growth per signing year with price growth, to separate real growth from house price inflation.

    ``prices`` is the output of ``compute_price_growth``.
    """
    by_year = drop_undated_month(funnel).groupBy(F.expr(f"{key_year('ym')} AS year"))
    totals = by_year.agg(
        F.expr("sum(compromises) AS compromises"),
        F.expr(f"{money_sum('fees_ht')} AS fees_ht"),
    )
    prior_year_fees = (
        "max(fees_ht) OVER (ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return (
        totals.join(prices, "year", "left")
        .fillna(0, "sources")
        .selectExpr(
            "*",
            f"IF({prior_year_fees} > 0, fees_ht / {prior_year_fees}, NULL) AS fees_ratio",
        )
        .selectExpr("*", "try_divide(fees_ratio, price_ratio) AS real_ratio")
    )


def detect_link_changes(link_sets: DataFrame) -> DataFrame:
    """Return the links added or removed between consecutive fetches of each page.

    ``link_sets`` is the output of ``extract_link_sets`` with ``page_id``, ``url`` and ``fetched_at``.
    """
    order = ["fetched_at", "page_id"]
    # Range partitioning evaluates its input twice, so materialize it to parse the pages only once.
    fetches = with_range_slices(materialize(link_sets), ["url"], order)
    changes_expr = """stack(2,
        'added', array_except(hrefs, previous.hrefs), 'removed', array_except(previous.hrefs, hrefs)
    ) AS (change, changed)"""
    return (
        with_previous_non_null(
            fetches, ["url"], order, "struct(page_id, hrefs)", "previous"
        )
        .selectExpr(
            "page_id", "url", "previous.page_id AS previous_page_id", changes_expr
        )
        .selectExpr(
            "page_id", "explode(changed) AS href", "url", "previous_page_id", "change"
        )
    )
