"""Extract the first table and the links from an HTML page, tolerating malformed markup."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.entities import html5
from itertools import groupby
from typing import NamedTuple

from deedflow.errors import OversizedTableError
from deedflow.functions.text import WHITE_SPACE

_HTML_WHITESPACE = r"\t\n\f\r "
_TAG_BODY_PATTERN = rf"""(?:[^>=]++|=[{_HTML_WHITESPACE}]*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN_RE = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?]))*+)                               # text, up to one of:
    (?: <(script|style)(?=[{_HTML_WHITESPACE}/>]).*?(?:</\2[{_HTML_WHITESPACE}]*>|\Z)   # an element that holds no markup
      | <(/?[a-z][^{_HTML_WHITESPACE}/>]*+)({_TAG_BODY_PATTERN})>?                      # a tag
      | <!--(?:-?>|.*?(?:--!?>|\Z))                                 # a comment
      | <[^>]*+>?                                                   # a declaration
      | \Z )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    rf"""([^{_HTML_WHITESPACE}/=]+)(?:[{_HTML_WHITESPACE}]*=[{_HTML_WHITESPACE}]*(?:"([^"]*)"|'([^']*)'|([^{_HTML_WHITESPACE}]*)))?"""
)
_ENTITY_RE = re.compile(r"&(#?[a-zA-Z0-9]+[;=]?)")
_WHITESPACE_RE = re.compile(f"[{WHITE_SPACE}]+")

# Elements that have no end tag.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
# Nesting depth of each table element. Opening one closes any open element at the same depth or deeper.
_TABLE_TAG_DEPTH = {
    "table": 0,
    "caption": 1,
    "colgroup": 1,
    "thead": 1,
    "tbody": 1,
    "tfoot": 1,
    "tr": 2,
    "td": 3,
    "th": 3,
}
_CELL_CONTENT_DEPTH = 4
# Parent element to insert for each tag when the parent's start tag is omitted.
_IMPLIED_PARENT = {"tr": "tbody", "td": "tr", "th": "tr"}
# Elements whose end tag also closes an unclosed link inside them.
_CONTAINER_TAGS = {
    "body",
    "div",
    "footer",
    "li",
    "nav",
    "ol",
    "p",
    "table",
    "td",
    "th",
    "tr",
    "ul",
}
# For each depth, the ancestor table elements that limit the scope of an unmatched end tag.
_ANCESTOR_TAGS_BY_DEPTH = [
    [tag for tag in _TABLE_TAG_DEPTH if _TABLE_TAG_DEPTH[tag] < depth]
    for depth in range(_CELL_CONTENT_DEPTH + 1)
]
# Elements implicitly closed by the next start tag of the same name, unless a listed tag was opened in between.
_IMPLICIT_CLOSE_SCOPES = {
    "li": ["ul", "ol", "menu"],
    "p": ["button"],
    "option": ["select"],
}
# Row and column spans are fully expanded. A table that would exceed this limit is reported as oversized.
_MAX_CELLS = 20_000_000


class _Element(NamedTuple):
    """An element inside a table. For a cell and its descendants, ``fragments`` collects the cell's text."""

    tag: str
    attributes: str = ""
    depth: int = 0
    hidden: bool = False
    fragments: list[str] | None = None


class _OpenElementStack(list):
    """Stack of open elements, indexed by tag so that lookup time is independent of nesting depth."""

    def __init__(self) -> None:
        super().__init__()
        self._places: dict[str, list[int]] = defaultdict(list)

    def push(self, element: _Element) -> None:
        self._places[element.tag].append(len(self))
        self.append(element)

    def close_last(self) -> None:
        self._places[self.pop().tag].pop()

    def close(self, tag: str, boundary_tags: Iterable[str]) -> None:
        """Close the innermost ``tag`` and its open descendants, unless one of them is in ``boundary_tags``."""
        positions = self._places
        if positions[tag] and all(
            positions[boundary][-1:] < positions[tag][-1:] for boundary in boundary_tags
        ):
            for _ in range(len(self) - positions[tag][-1]):
                self.close_last()


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield each text segment with the tag that follows it (e.g. ``td``, ``/td`` or empty) and its attributes."""
    for match in _TOKEN_RE.finditer(page):
        text, _, tag, attributes = match.groups("")
        yield _unescape(text) if "&" in text else text, tag.lower(), attributes


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except (
        ValueError
    ):  # Raised for a numeric character reference with thousands of digits.
        return text


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    for name, *values in _ATTRIBUTE_RE.findall(attributes):
        if name.lower() == attribute_name:
            return _ENTITY_RE.sub(_decode_attribute_entity, "".join(values))
    return None


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode only numeric references and exact entity names, so ``?a=1&region=2`` is left unchanged."""
    return (
        _unescape(entity[0])
        if entity[1].startswith("#") or entity[1] in html5
        else entity[0]
    )


def links(page: str) -> Iterator[tuple[str, str]]:
    """Yield ``(text, href)`` for each link in document order. Text fragments are stripped, then joined."""
    href, fragments, seen_tags = None, [], set()
    for text, tag, attributes in _tokens(page):
        if href is not None:
            fragments.append(text.strip(WHITE_SPACE))
            seen_tags.add(tag)
            if tag in ("a", "/a") or (
                tag.startswith("/") and tag[1:] in _CONTAINER_TAGS - seen_tags
            ):
                yield "".join(fragments), href
                href = None
        if tag == "a":
            href = _get_attribute(attributes, "href")
            fragments = []
            seen_tags = set()
    if href is not None:
        yield "".join(fragments), href


def table_rows(page: str) -> list[tuple[bool, list[str | None]]]:
    """Return the first table's rows as ``(is_header, values)``, with spans expanded and footer rows last.

    Header rows come from ``thead``, wherever it appears. If there are none, the leading all-``th`` rows are used.
    """
    sections = {"thead": [], "tbody": [], "tfoot": []}
    num_columns = 0
    num_rows = 0
    for (_, section), rows in groupby(_iter_source_rows(page), key=lambda row: row[0]):
        rowspans: dict[int, tuple[str | None, float]] = {}
        for _, cells in rows:
            values, rowspans = _expand_spans(cells, rowspans)
            num_columns = max(num_columns, len(values))
            num_rows = num_rows + 1
            _check_size(num_columns * num_rows)
            sections.get(section, sections["tbody"]).append(
                (all(cell.tag == "th" for cell in cells), values)
            )
    head, body, foot = sections.values()
    num_header_rows = len(head) or next(
        (index for index, (all_th, _) in enumerate(body) if not all_th), len(body)
    )
    return [
        (index < num_header_rows, values)
        for index, (_, values) in enumerate([*head, *body, *foot])
    ]


def _check_size(num_cells: float) -> None:
    if num_cells > _MAX_CELLS:
        raise OversizedTableError(f"table of more than {_MAX_CELLS} cells")


def _iter_source_rows(page: str) -> Iterator[tuple[tuple[int, str], list[_Element]]]:
    """Yield each completed row as ``((section_index, section_tag), cells)``."""
    section, cells = None, None
    for index, element in enumerate(_iter_table_elements(page)):
        if element.tag in ("td", "th"):
            cells.append(element)
            continue
        if cells is not None:
            yield section, cells
        section, cells = (
            (section, []) if element.tag == "tr" else ((index, element.tag), None)
        )
    if cells is not None:
        yield section, cells


def _iter_table_elements(page: str) -> Iterator[_Element]:
    """Yield the visible sections, rows and cells of the first table as they are opened."""
    tokens = _tokens(page)
    if not any(tag == "table" for _, tag, _ in tokens):
        return
    stack = _OpenElementStack()
    stack.push(_Element("table"))
    for text, tag, attributes in tokens:
        if text and stack[-1].fragments is not None and not stack[-1].hidden:
            stack[-1].fragments.append(text)
        if tag.startswith("/"):
            stack.close(
                tag[1:],
                _ANCESTOR_TAGS_BY_DEPTH[
                    _TABLE_TAG_DEPTH.get(tag[1:], _CELL_CONTENT_DEPTH)
                ],
            )
            if not stack:
                return
        elif tag:
            yield from _open_element(stack, tag, attributes)


def _open_element(
    stack: _OpenElementStack, tag: str, attributes: str = ""
) -> list[_Element]:
    """Open an element, inferring any omitted optional tags. Return the new structural table elements."""
    depth = _TABLE_TAG_DEPTH.get(tag, _CELL_CONTENT_DEPTH)
    while 0 < depth < _CELL_CONTENT_DEPTH and stack[-1].depth >= depth:
        stack.close_last()
    if tag in _IMPLICIT_CLOSE_SCOPES:
        stack.close(
            tag,
            [
                *_IMPLICIT_CLOSE_SCOPES[tag],
                *_ANCESTOR_TAGS_BY_DEPTH[_CELL_CONTENT_DEPTH],
            ],
        )
    implied_parents = (
        _open_element(stack, _IMPLIED_PARENT[tag])
        if tag in _IMPLIED_PARENT and stack[-1].depth < depth - 1
        else []
    )

    parent = stack[-1]
    is_misnested_table = tag == "table" and parent.fragments is None
    hidden = (
        parent.hidden
        or is_misnested_table
        or bool(attributes)
        and _is_hidden(attributes)
    )
    is_structural = (
        0 < depth < _CELL_CONTENT_DEPTH and parent.fragments is None and not hidden
    )
    element = _Element(
        tag,
        attributes,
        depth,
        hidden,
        [] if is_structural and tag in ("td", "th") else parent.fragments,
    )
    if tag not in _VOID_TAGS:
        stack.push(element)
    elif tag == "br" and element.fragments is not None and not hidden:
        element.fragments.append(" ")
    return [*implied_parents, element] if is_structural else implied_parents


def _is_hidden(attributes: str) -> bool:
    return (
        "display:none"
        in _WHITESPACE_RE.sub("", _get_attribute(attributes, "style") or "").lower()
    )


def _parse_span(attributes: str, name: str) -> float:
    """Parse a ``rowspan`` or ``colspan``, defaulting to 1. A float is used to accept any number of digits."""
    match = attributes and re.match(
        r"\s*([0-9]+)", _get_attribute(attributes, name) or ""
    )
    return max(float(match[1]), 1) if match else 1


def _expand_spans(
    cells: list[_Element], rowspans: dict
) -> tuple[list[str | None], dict]:
    """Expand a row's cells into column values and return them with the rowspans for the next row.

    ``rowspans`` holds the cells carried over from earlier rows, as ``{column: (text, remaining_rows)}``.
    """
    cells_by_column, column = dict(rowspans), 0
    for _, attributes, _, _, fragments in cells:
        cell = _WHITESPACE_RE.sub(" ", "".join(fragments)).strip(
            " "
        ) or None, _parse_span(attributes, "rowspan")
        colspan = _parse_span(attributes, "colspan")
        _check_size(len(cells_by_column) + colspan)
        for _ in range(int(colspan)):
            while column in cells_by_column:
                column += 1
            cells_by_column[column] = cell
    values = [
        cells_by_column[i][0] if i in cells_by_column else None
        for i in range(max(cells_by_column, default=-1) + 1)
    ]
    return values, {
        i: (text, remaining_rows - 1)
        for i, (text, remaining_rows) in cells_by_column.items()
        if remaining_rows > 1
    }
