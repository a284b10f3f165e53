"""Tests for table and link extraction from stored HTML pages, and the derived market metrics."""

from datetime import datetime
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedflow.errors import MissingTableError
from deedflow.operators.market import fees_vs_prices, compute_price_growth
from deedflow.plans import market
from deedflow.session import create_local_dataframe
from deedflow.sources.exports import SCHEMAS, export_path
from deedflow.sources.markup import links, table_rows
from deedflow.sources.pages import extract_html_table
from deedflow.stages import market as market_stage
from deedflow.stages import market_tables
from deedflow.storage.tables import TableFolder
from tests import plain_pages
from tests.awkward_exports import write_edge_case_exports
from tests.helpers import assert_rows_equal, get_reference_rows, to_row_tuples

HEAD, DATA = True, False


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<table><tr><th>Network<th>Agents<tr><td>North<td>1,200</table>",
            [(HEAD, "Network|Agents"), (DATA, "North|1,200")],
        ),
        ("<table><tr><td>a</table><table><tr><td>b</table>", [(DATA, "a")]),
        ("<p>none</p><!-- <table><tr><td>a --><script>'<table><tr><td>b'</script>", []),
        (
            "<TABLE><TR><TD COLSPAN=2>a<td rowspan='2'>b<tr><td>c",
            [(DATA, "a|a|b"), (DATA, "c|-|b")],
        ),
        (
            "<table><tr><td rowspan=9 colspan=x>a<td colspan=0>b</table>",
            [(DATA, "a|b")],
        ),
        (
            "<table><tfoot><tr><th>f<tbody><tr><th>h<tr><td>b<tr><th>c</table>",
            [(HEAD, "h"), (DATA, "b"), (DATA, "c"), (DATA, "f")],
        ),
        ("<table><thead><td>h</thead><tr><th>b</table>", [(HEAD, "h"), (DATA, "b")]),
        ("<table><tr><table><tbody><tr><td>x</table><td>a</table>", [(DATA, "a")]),
        pytest.param(
            "<table><td>" + "<b>x" * 2000 + "</i><td>y",
            [(DATA, "x" * 2000 + "|y")],
            id="deep nesting",
        ),
        pytest.param(
            "<table><td>"
            + "<b><i>" * 600
            + "<span style=display:none><span></span>9</span>1",
            [(DATA, "1")],
            id="hidden deep down",
        ),
        ('<table><td><li style="display:none"><b>x<li>shown', [(DATA, "shown")]),
        (
            '<table><td><li style="display:none"><ul><li>x</ul><li>shown',
            [(DATA, "shown")],
        ),
        pytest.param(
            "<table><td colspan=1200>a<td>b",
            [(DATA, "a|" * 1200 + "b")],
            id="wide span",
        ),
        (
            "<table><td rowspan=99999999999 colspan=00000000002>a<tr><td>b",
            [(DATA, "a|a"), (DATA, "a|a|b")],
        ),
        ("<table><tr><th>a<thead><tr><th>h</table>", [(HEAD, "h"), (DATA, "a")]),
        (
            "<table><caption>no</caption><td>a</tr><td>b</table>",
            [(DATA, "a"), (DATA, "b")],
        ),
        (
            "<table><tr><td>a<table><tr><td>b<td>c</tr></table>d<td>e</table>",
            [(DATA, "abcd|e")],
        ),
        (
            "<table><tr style='DISPLAY : none'><td>x<tr><td>a<b style=display:none>x<td>b</table>",
            [(DATA, "a|b")],
        ),
        (
            "<table><tr><td style=display:none>x<td>a<img style=display:none>b</table>",
            [(DATA, "ab")],
        ),
        (
            "<table><tr><td>&nbsp;a<br/>b \n&amp; 1 < 2</b></div><td> </table>",
            [(DATA, "a b & 1 < 2|-")],
        ),
        (
            "<table><form><tr><td title='a > b'><ul><li>x<li>y</td></tr></form></table>",
            [(DATA, "xy")],
        ),
    ],
)
def test_table_rows(page, expected):
    assert [
        (is_header, "|".join(text or "-" for text in texts))
        for is_header, texts in table_rows(page)
    ] == expected


@pytest.mark.parametrize(
    "page, expected",
    [
        ('<a href="/x"> Price <b>index</b></a>', [("Priceindex", "/x")]),
        ('<a name="top">t</a><a href="">e</a><A HREF>f</A>', [("e", ""), ("f", "")]),
        (
            '<a href="?a=1&amp;b=2&region=3&copy=4">&nbsp;q</a>',
            [("q", "?a=1&b=2&region=3&copy=4")],
        ),
        (
            '<!-- <a href="/x">x</a> --><style><a href="/y"></style><script><a href="/z">',
            [],
        ),
        (
            "<a title='href=no >' data-href=no href=../x/ href=no><img src=i></a>",
            [("", "../x/")],
        ),
        pytest.param(
            f"<a href=x>&#{'9' * 5000};</a>",
            [(f"&#{'9' * 5000};", "x")],
            id="absurd entity",
        ),
        (
            "<ul><li><a href=' 1 '>one<li><a href=2><p>two</p>!</ul>after",
            [("one", " 1 "), ("two!", "2")],
        ),
    ],
)
def test_links(page, expected):
    assert list(links(page)) == expected


_TAGS = "table tr td th thead tfoot caption a b br li script".split()
_HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/")] + [
    "<td rowspan=2>",
    "<tr style=display:none>",
    "<a href=",
    "<!--",
    *"<>\"'x&",
]


@given(st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=30).map("".join))
def test_parsers_handle_malformed_html(page):
    assert all(
        text != "" for _, texts in table_rows("<table>" + page) for text in texts
    )
    assert all(isinstance(href, str) for _, href in links(page))


def _build_ranking_html(*rows: str) -> str:
    return (
        "<table><tr><th>RÉSEAU<th>Conseillers<th>conseillers"
        + "".join(f"<tr><td>{row}" for row in rows)
        + "</table>"
    )


@pytest.fixture(scope="module", params=["given", "odd"])
def pages_dir(request, data_dir, tmp_path_factory) -> str:
    if request.param == "given":
        return data_dir
    folder = tmp_path_factory.mktemp("pages")
    dst_gap_time = datetime(2024, 3, 31, 2, 30, 0, 5)
    # Synthetic fetches covering tied timestamps, failed requests, and a page whose table becomes empty.
    fetches = [
        (
            5,
            "a",
            datetime(2024, 1, 1),
            200,
            _build_ranking_html("Nord<td>1,200<td>9", "NORD<td>7", "Sud<td>n.c.")
            + "<a href=1></a>",
        ),
        (
            2,
            "a",
            dst_gap_time,
            200,
            _build_ranking_html("Sud<td>3")
            + "<a href=1></a><a href=2></a><a href=2></a>",
        ),
        (
            3,
            "a",
            dst_gap_time,
            301,
            _build_ranking_html("Sud<td>4", "<td>5")
            + "".join(f"<a href={n}>{n}</a>" for n in range(2, 305)),
        ),
        (
            1,
            "a",
            datetime(2024, 6, 1),
            200,
            "<p>En maintenance</p><table><tr><th>Réseau</table>",
        ),
        (4, "a", datetime(2024, 7, 1), 503, _build_ranking_html("Nord<td>1")),
        (6, "A", datetime(2024, 8, 1), None, _build_ranking_html("Nord<td>1")),
        (7, "b", datetime(2024, 9, 1), 200, None),
        (8, "b", datetime(2024, 9, 2), 200, _build_ranking_html("nord<td>0")),
        (9, "c", datetime(2024, 9, 2), 200, ""),
    ]
    column_names = ["page_id", "url", "fetched_at", "http_status", "html"]
    pq.write_table(
        pa.table(list(map(list, zip(*fetches))), column_names),
        export_path(folder, "market_pages"),
    )
    write_edge_case_exports(folder)
    return str(folder)


@pytest.fixture(scope="module")
def fetches(pages_dir) -> list[dict]:
    """Return all fetches, oldest first, with ``cells`` and ``links`` parsed for the successful ones."""
    pages = pq.read_table(export_path(pages_dir, "market_pages")).to_pylist()
    for page in pages:
        page["stamp"] = page["fetched_at"].isoformat(timespec="seconds")
        page["good"] = page["html"] is not None and (page["http_status"] or 400) < 400
        page["cells"] = (
            plain_pages.extract_table_cells(page["html"]) if page["good"] else []
        )
        page["links"] = plain_pages.links(page["html"]) if page["good"] else []
    return sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"]))


def _group_by_url(fetches: list[dict]):
    return [
        (url, list(pages))
        for url, pages in groupby(
            sorted(fetches, key=lambda p: p["url"]), key=lambda p: p["url"]
        )
    ]


def _compute_expected_series(fetches: list[dict]) -> list[tuple]:
    observations = {}
    for page in fetches:
        for _, cells in groupby(reversed(page["cells"]), key=lambda cell: cell[0]):
            row = {
                (header or "").lower(): (value, number)
                for _, _, header, value, number in cells
            }
            name = row.get("réseau", [None])[0]
            headcount = row.get("conseillers", [None])[-1]
            if name is not None and headcount is not None:
                observations.setdefault((name.lower(), page["stamp"][:7]), []).append(
                    headcount
                )
    rows = []
    for (network, ym), headcounts in sorted(observations.items()):
        change = (
            headcounts[-1] - rows[-1][2] if rows and rows[-1][0] == network else None
        )
        rows.append((network, ym, headcounts[-1], len(headcounts), change))
    return rows


def test_extract_html_table(spark, pages_dir, fetches):
    expected = [(page["page_id"], *cell) for page in fetches for cell in page["cells"]]
    assert_rows_equal(market.extract_html_table(spark, pages_dir), expected)


def test_extract_links(spark, pages_dir, fetches):
    expected = [
        (p["page_id"], pos, *link, p["stamp"])
        for p in fetches
        for pos, link in enumerate(p["links"], 1)
    ]
    assert_rows_equal(market.extract_links(spark, pages_dir), expected)


def test_market_refresh(spark, pages_dir, fetches):
    expected = []
    for url, pages in _group_by_url(fetches):
        table_stats = [(0, None)] + [
            (page["cells"][-1][0], page["stamp"]) for page in pages if page["cells"]
        ]
        link_stats = [(0, None)] + [
            (len(page["links"]), page["stamp"]) for page in pages if page["good"]
        ]
        expected.append(
            (
                url,
                *table_stats[-1],
                *link_stats[-1],
                sum(not page["good"] for page in pages),
            )
        )
    assert_rows_equal(market.market_refresh(spark, pages_dir), expected)


def _create_pages_df(spark, *pages: tuple[str, str]):
    """Create a DataFrame of successful fetches from ``(url, html)`` pairs, given oldest first."""
    rows = [
        (i, url, datetime(2024, 1, i), 200, html)
        for i, (url, html) in enumerate(pages, 1)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["market_pages"])


def test_older_fetches_are_parsed_only_when_latest_has_no_table(
    spark, tmp_path, monkeypatch
):
    parsed_ids = []
    parse_pages = market_stage.parse_pages

    def parse_pages_spy(fetches, **options):
        parsed_ids.extend(to_row_tuples(fetches.select("page_id")))
        return parse_pages(fetches, **options)

    monkeypatch.setattr(market_stage, "parse_pages", parse_pages_spy)
    table = _build_ranking_html("Nord<td>1")
    oversized_table = "<table><td colspan=999999999999>x"
    cache = TableFolder(spark, tmp_path)
    pages = _create_pages_df(
        spark,
        ("a", table),
        ("a", table),
        ("b", table),
        ("b", "<p>no table"),
        ("b", oversized_table),
    )
    market_stage.refresh_market(pages, cache)
    assert sorted(parsed_ids) == [(2,), (3,), (5,)]
    assert_rows_equal(
        market_stage.read_cached_table_rows(cache).select("url", "page_id"),
        [("a", 2), ("b", 3)],
    )
    expected_errors = [(5, "table of more than 20000000 cells")]
    assert_rows_equal(
        cache.read(market_stage.FAILED_FETCHES).select("page_id", "problem"),
        expected_errors,
    )
    assert_rows_equal(
        extract_html_table(pages).filter("row_pos = 0").select("page_id", "value"),
        expected_errors,
    )


def test_cached_table_converts_to_wide_format(spark, tmp_path):
    html = "<table><tr><th>Réseau<th>N<th>n<th><th>Fetched_at"
    html += "<tr><td>Nord<td>1,200<td>7<td>NA<td>-0<tr><td>3<td>n/a<td>x"
    cache = TableFolder(spark, tmp_path)
    fetched_at = "2024-01-01T00:00:00"
    market_stage.refresh_market(
        _create_pages_df(spark, ("https://a/?x", html), ("b", "<p>")), cache
    )
    market_tables.write_wide_tables(cache)
    wide_df = market_tables.read_wide_table(cache, "https://a/?x")
    assert wide_df.columns == ["Réseau", "N", "n.1", "3", "Fetched_at.1", "fetched_at"]
    assert to_row_tuples(wide_df) == [
        ("Nord", 1200.0, "7", None, 0.0, fetched_at),
        ("3", None, "x", None, None, fetched_at),
    ]
    types = "string\tdouble\tstring\tstring\tdouble"
    serialized_rows = market_tables.read_wide_table_rows(cache).select(
        "row_pos", "types", "cells"
    )
    assert_rows_equal(
        serialized_rows, [(1, types, "Nord\t1200\t7\t\t0"), (2, types, "3\t\tx\t\t")]
    )
    with pytest.raises(MissingTableError):
        market_tables.read_wide_table(cache, "b")


def test_fees_vs_prices_uses_median_price_index_growth(spark):
    def build_index_html(*rows: str) -> str:
        return "<table><tr><th>ANNÉE<th>Indice<th>indice" + "".join(
            f"<tr><td>{row}<td>1" for row in rows
        )

    pages = _create_pages_df(
        spark,
        (
            "a",
            build_index_html(
                "2022<td>100", "2023<td>0", "2023<td>110", "2023<td>500", "2024<td>110"
            ),
        ),
        ("b", build_index_html("2022<td>50", "2023<td>65", "2025<td>70")),
        ("c", build_index_html("2022<td>10", "2023<td>11")),
        ("d", build_index_html("2022<td>1", "2023<td>9")),
    )
    months = [
        ("2022-01", 1, 100.0),
        ("2023-01", 2, 100.0),
        ("2023-02", 1, 140.0),
        ("2025-01", 1, 9.0),
        (None, 0, 5.0),
    ]
    funnel = create_local_dataframe(
        spark, months, "ym STRING, compromises LONG, fees_ht DOUBLE"
    )
    missing_growth = 0, None, None, None
    assert_rows_equal(
        fees_vs_prices(
            funnel, compute_price_growth(extract_html_table(pages, ["url"]))
        ),
        [
            (2022, 1, 100.0, *missing_growth),
            (2023, 3, 240.0, 4, 1.2, 2.4, 2.0),
            (2025, 1, 9.0, *missing_growth),
        ],
    )


def test_market_network_series(spark, pages_dir, fetches):
    assert_rows_equal(
        market.market_network_series(spark, pages_dir),
        _compute_expected_series(fetches),
    )


def test_market_share(spark, pages_dir, fetches):
    series = _compute_expected_series(fetches)
    expected = []
    agents = [
        a
        for a in get_reference_rows(pages_dir, "dim_agent")
        if a["agent_id"] and a["joined_at"]
    ]
    for ym in {row[1] for row in series}:
        competitor_counts = {
            network: headcount
            for network, month, headcount, *_ in series
            if month <= ym
        }.values()
        own_count = sum(
            f"{a['joined_at']:%Y-%m}" <= ym < f"{a['left_at'] or datetime.max:%Y-%m}"
            for a in agents
        )
        expected.append(
            (
                ym,
                len(competitor_counts),
                sum(competitor_counts),
                own_count,
                own_count / (own_count + sum(competitor_counts)),
                1 + sum(n > own_count for n in competitor_counts),
            )
        )
    assert_rows_equal(market.market_share(spark, pages_dir), expected)


def test_market_link_changes(spark, pages_dir, fetches):
    expected = []
    for url, pages in _group_by_url([page for page in fetches if page["good"]]):
        for before, after in pairwise(pages):
            old, new = ({href for _, href in page["links"]} for page in (before, after))
            expected += [
                (
                    after["page_id"],
                    h,
                    url,
                    before["page_id"],
                    "added" if h in new else "removed",
                )
                for h in old ^ new
            ]
    assert_rows_equal(market.market_link_changes(spark, pages_dir), expected)
