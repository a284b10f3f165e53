"""Extract tables and links from stored market page fetches.

The input has one row per fetch, with columns ``page_id, url, fetched_at, http_status, html``.
Each page is parsed once, in the task that reads it.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.errors import OversizedTableError
from deedflow.functions.dates import iso_seconds
from deedflow.functions.parsing import parse_number
from deedflow.sources.markup import links, table_rows
from deedflow.sources.tasks import flat_map, repartition_small_scan

SUCCESSFUL_FETCH_CONDITION = (
    "(http_status IS NOT NULL AND http_status < 400 AND html IS NOT NULL)"
)
LINKS_PER_PAGE = 300
_TABLE_ROW_SCHEMA = "row_pos INT, headers ARRAY<STRING>, cells ARRAY<STRING>"
_LINK_SCHEMA = "link_pos INT, text STRING, href STRING"


def filter_successful_fetches(pages_df: DataFrame) -> DataFrame:
    """Filter to successful fetches, repartitioning small inputs for parsing."""
    return repartition_small_scan(pages_df.filter(SUCCESSFUL_FETCH_CONDITION))


def format_fetched_at(df: DataFrame) -> DataFrame:
    """Format the ``fetched_at`` timestamp as an ISO 8601 string with second precision."""
    return df.withColumn("fetched_at", F.expr(iso_seconds("fetched_at")))


def cell_number_sql(value: str) -> str:
    """Build a SQL expression that parses a table cell as a number, treating commas as thousands separators."""
    return parse_number(f"replace({value}, ',')")


def extract_table_rows(
    fetches_df: DataFrame, keep_cols: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Extract the data rows of each page's first table as ``keep_cols, row_pos, headers, cells``.

    ``headers`` and ``cells`` are arrays. A table whose spans would expand to tens of millions of cells
    produces a single error row instead, with ``row_pos`` 0 and the reason as its only cell.
    """
    return flat_map(
        fetches_df.select(*keep_cols, "html"),
        ["html"],
        _parse_data_rows_or_error,
        _TABLE_ROW_SCHEMA,
    )


def extract_html_table(
    fetches_df: DataFrame, keep_cols: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Extract each page's first table in long format: ``keep_cols, row_pos, col_pos, header, value, number``."""
    return explode_table_cells(extract_table_rows(fetches_df, keep_cols), keep_cols)


def explode_table_cells(rows_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode extracted table rows into long format, with one row per cell."""
    return rows_df.selectExpr(
        *keep_cols, "row_pos", "headers", "posexplode(cells) AS (at, value)"
    ).selectExpr(
        *keep_cols,
        "row_pos",
        "at + 1 AS col_pos",
        "headers[at] AS header",
        "value",
        f"{cell_number_sql('value')} AS number",
    )


def parse_pages(fetches_df: DataFrame, limit: int = LINKS_PER_PAGE) -> DataFrame:
    """Replace ``html`` with the arrays ``table_rows`` and ``links`` (up to ``limit``) and any error in ``problem``."""

    def parse_page(page: str) -> list[tuple]:
        page_links = list(_parse_links(limit, page))
        try:
            return [(list(_parse_data_rows(page)), page_links, None)]
        except OversizedTableError as error:
            return [([], page_links, str(error))]

    schema = f"table_rows ARRAY<STRUCT<{_TABLE_ROW_SCHEMA}>>, links ARRAY<STRUCT<{_LINK_SCHEMA}>>, problem STRING"
    return flat_map(fetches_df, ["html"], parse_page, schema)


def extract_links(
    fetches_df: DataFrame,
    keep_cols: Sequence[str] = ("page_id",),
    limit: int = LINKS_PER_PAGE,
) -> DataFrame:
    """Extract each page's first ``limit`` links as ``keep_cols, link_pos, text, href``. URLs are not resolved."""
    return flat_map(
        fetches_df.select(*keep_cols, "html"),
        ["html"],
        partial(_parse_links, limit),
        _LINK_SCHEMA,
    )


def extract_link_sets(
    fetches_df: DataFrame,
    keep_cols: Sequence[str] = ("page_id",),
    limit: int = LINKS_PER_PAGE,
) -> DataFrame:
    """Return one row per page with ``keep_cols`` and the distinct ``hrefs`` of its first ``limit`` links.

    Pages without links get an empty array.
    """
    return flat_map(
        fetches_df.select(*keep_cols, "html"),
        ["html"],
        partial(_parse_link_set, limit),
        "hrefs ARRAY<STRING>",
    )


def _parse_data_rows(page: str) -> Iterator[tuple]:
    rows = table_rows(page)
    num_columns = max((len(values) for _, values in rows), default=0)
    headers_by_column = zip_longest(
        [None] * num_columns, *[values for is_header, values in rows if is_header]
    )
    headers = [
        " ".join(dict.fromkeys(filter(None, values))) or None
        for values in headers_by_column
    ]
    data_rows = [values for is_header, values in rows if num_columns and not is_header]
    for row_pos, values in enumerate(data_rows, 1):
        yield row_pos, headers, values + [None] * (num_columns - len(values))


def _parse_data_rows_or_error(page: str) -> Iterator[tuple]:
    try:
        yield from _parse_data_rows(page)
    except OversizedTableError as error:
        yield 0, [None], [str(error)]


def _parse_links(limit: int, page: str) -> Iterator[tuple]:
    return (
        (link_pos, *link) for link_pos, link in enumerate(islice(links(page), limit), 1)
    )


def _parse_link_set(limit: int, page: str) -> list[tuple]:
    return [(sorted({href for _, href in islice(links(page), limit)}),)]
