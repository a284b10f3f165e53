"""Reference implementation of HTML extraction that builds and traverses a tree using the standard library parser."""

from html.parser import HTMLParser
from itertools import count, takewhile

from tests import plain_rules


class Node:
    def __init__(self, tag: str, attributes: list):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.children = []

    def elements(self, *tags: str) -> list["Node"]:
        """Return the visible child elements matching any of the given tags."""
        return [
            child
            for child in self.children
            if isinstance(child, Node) and child.tag in tags and not child.hidden
        ]

    def walk(self):
        yield self
        for child in self.children:
            yield from child.walk() if isinstance(child, Node) else [child]

    @property
    def hidden(self) -> bool:
        return "display:none" in (self.attributes.get("style") or "").replace(" ", "")

    def shown_text(self) -> str:
        texts = [
            child.shown_text() if isinstance(child, Node) else child
            for child in self.children
        ]
        return "" if self.hidden else " " if self.tag == "br" else "".join(texts)


class _HtmlTreeParser(HTMLParser):
    _ENDS = {"td": "td th", "th": "td th", "tr": "td th tr", "li": "li"}
    _ENDS |= dict.fromkeys(["tbody", "tfoot"], "td th tr thead tbody tfoot")

    def __init__(self, page: str):
        super().__init__()
        self.open = [Node("", [])]
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        while self.open[-1].tag in self._ENDS.get(tag, "").split():
            self.open.pop()
        self.open[-1].children.append(node := Node(tag, attrs))
        if tag not in ("br", "img", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if tag in [node.tag for node in self.open]:
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.open[-1].children.append(data)

    def find(self, tag: str) -> list[Node]:
        return [
            node
            for node in self.open[0].walk()
            if isinstance(node, Node) and node.tag == tag
        ]


def links(page: str) -> list[tuple[str, str]]:
    anchors = [a for a in _HtmlTreeParser(page).find("a") if "href" in a.attributes][
        :300
    ]
    return [
        (
            "".join(t.strip() for t in a.walk() if isinstance(t, str)),
            a.attributes["href"] or "",
        )
        for a in anchors
    ]


def _build_cell_grid(rows: list[Node]) -> list[dict[int, str]]:
    grid = [{} for _ in rows]
    for row_idx, row in enumerate(rows):
        for cell in row.elements("td", "th"):
            start_col = next(
                col_idx for col_idx in count() if col_idx not in grid[row_idx]
            )
            col_indices = range(
                start_col, start_col + int(cell.attributes.get("colspan", 1))
            )
            for spanned_row in grid[
                row_idx : row_idx + int(cell.attributes.get("rowspan", 1))
            ]:
                spanned_row.update(
                    dict.fromkeys(col_indices, " ".join(cell.shown_text().split()))
                )
    return grid


def extract_table_cells(page: str) -> list[tuple]:
    """Return ``(row_pos, col_pos, header, value, number)`` for each data cell in the first table."""
    table = next(iter(_HtmlTreeParser(page).find("table")), Node("table", []))

    def get_section_rows(section_tag: str) -> list[Node]:
        return [
            row
            for section in table.elements(section_tag)
            for row in section.elements("tr")
        ]

    header_rows = get_section_rows("thead")
    body_rows = get_section_rows("tbody") + table.elements("tr")
    if not header_rows:
        header_rows = list(takewhile(lambda row: not row.elements("td"), body_rows))
        body_rows = body_rows[len(header_rows) :]
    header_grid = _build_cell_grid(header_rows)
    data_grid = _build_cell_grid(body_rows) + _build_cell_grid(
        get_section_rows("tfoot")
    )
    col_indices = range(
        max((max(row, default=-1) + 1 for row in header_grid + data_grid), default=0)
    )
    headers = [
        " ".join({row[col_idx]: None for row in header_grid if row.get(col_idx)})
        or None
        for col_idx in col_indices
    ]
    return [
        (
            row_pos,
            col_idx + 1,
            headers[col_idx],
            row.get(col_idx) or None,
            plain_rules.number(row.get(col_idx, "").replace(",", "")),
        )
        for row_pos, row in enumerate(data_grid, 1)
        for col_idx in col_indices
    ]
