"""Lenient HTML parser used by :mod:`formline.functions.html` to extract text and links.

Tolerates the malformed markup common on racing sites: unclosed cells, rows and list items, mixed
case, single or double quotes, and truncated pages. Depends only on the standard library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from decimal import Decimal
from html import unescape

# A cell in a grid row: (start position, exclusive end position, text).
Span = tuple[int, int, str | None]

# The rest of a tag after its name. Quoted values may contain '>', and the tag may be truncated.
_TAG_SUFFIX = r"""(?![^\s/>])((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
_BLOCK_TAGS = "p|div|table|t[rdh]|[uod]l|li|d[td]|h[1-6]|section|body"


def _compile_pattern(source: str) -> re.Pattern[str]:
    return re.compile(source, re.IGNORECASE | re.DOTALL | re.ASCII)


_COMMENT_OR_SCRIPT = _compile_pattern(
    r"<!--.*?(?:-->|\Z)|<script\b(?:[^<]++|<(?!/script))*+[^>]*+>?"
)
_TAG = _compile_pattern(rf"</?[a-z][^\s/>]*+{_TAG_SUFFIX}")
_TAG_COMMENT_OR_SCRIPT = _compile_pattern(
    rf"{_COMMENT_OR_SCRIPT.pattern}|({_TAG.pattern})"
)
_QUOTED_VALUE = _compile_pattern(r"""=\s*(?:"[^"]*"|'[^']*')""")
_QUOTED_BRACKET = _compile_pattern(
    rf"""{_COMMENT_OR_SCRIPT.pattern}|=\s*+(?:"[^"<]*+|'[^'<]*+)(<)"""
)
_BREAK = _compile_pattern(rf"<br{_TAG_SUFFIX}")
_LINK = _compile_pattern(rf"<a{_TAG_SUFFIX}")
_TABLE_TAG = _compile_pattern(rf"<(/?)table{_TAG_SUFFIX}")
_ROW = _compile_pattern(rf"<tr{_TAG_SUFFIX}([^<]*+(?:<(?!/?tr\b)[^<]*+)*+)")
_CELL = _compile_pattern(rf"<t([dh]){_TAG_SUFFIX}([^<]*+(?:<(?!/?t[dh]\b)[^<]*+)*+)")
_ATTRIBUTE = _compile_pattern(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Tags that implicitly close an element whose end tag is optional.
_IMPLIED_END = {
    "li": _compile_pattern(r"</?li\b|</[uo]l\b"),
    "td": _compile_pattern(r"</?t[rdh]\b|</table\b"),
    "th": _compile_pattern(r"</?t[rdh]\b|</table\b"),
    "tr": _compile_pattern(r"</?tr\b|</table\b"),
    "p": _compile_pattern(rf"</?(?:{_BLOCK_TAGS})\b"),
}


def decode(page: bytes | str, encoding: str) -> str:
    return page.decode(encoding, "replace") if isinstance(page, bytes) else page


def _sanitize_tag(found: re.Match[str]) -> str:
    return _QUOTED_VALUE.sub(
        lambda match: match[0].replace("<", "&lt;"), found[1] or ""
    )


def content(page: bytes | str, encoding: str) -> str:
    """Decode a page and strip its comments and scripts.

    Any ``<`` in a quoted attribute value is escaped so it is not later parsed as the start of a
    tag. The tag-by-tag scan runs only on pages whose content may contain such a value.
    """
    markup = decode(page, encoding)
    if any(_QUOTED_BRACKET.findall(markup)):
        return _TAG_COMMENT_OR_SCRIPT.sub(_sanitize_tag, markup)
    return _COMMENT_OR_SCRIPT.sub("", markup)


def get_attribute(attributes: str, name: str) -> str | None:
    for key, *values in _ATTRIBUTE.findall(attributes):
        if key.lower() == name:
            return unescape("".join(values))
    return None


def _has_class(attributes: str, css_class: str | None) -> bool:
    if not css_class:
        return True
    return (
        css_class in attributes
        and css_class in (get_attribute(attributes, "class") or "").split()
    )


def text(markup: str) -> str:
    """Extract text from markup, preserving whitespace and replacing each ``br`` with a space."""
    if "<" in markup:
        markup = _TAG.sub("", _BREAK.sub(" ", markup))
    return unescape(markup) if "&" in markup else markup


def cell_text(markup: str) -> str | None:
    """Return the text with whitespace collapsed and trimmed, or ``None`` if the result is empty."""
    return " ".join(text(markup).split()) or None


def hrefs(markup: str) -> list[str]:
    urls = (get_attribute(attributes, "href") for attributes in _LINK.findall(markup))
    return [url for url in urls if url is not None]


def _find_element_end(markup: str, tag: str, start: int) -> int:
    if tag in _IMPLIED_END:
        end_match = _IMPLIED_END[tag].search(markup, start)
        return end_match.start() if end_match else len(markup)
    depth = 1
    for match in _compile_pattern(rf"<(/?){re.escape(tag)}{_TAG_SUFFIX}").finditer(
        markup, start
    ):
        depth += -1 if match[1] else 1
        if depth == 0:
            return match.start()
    return len(markup)


def iter_elements(markup: str, selector: str) -> Iterator[tuple[str, str]]:
    """Yield (attributes, inner HTML) for each element matching ``tag``, ``tag.cls`` or ``.cls``."""
    tag, _, css_class = selector.partition(".")
    for match in _compile_pattern(
        rf"<({tag or '[a-z][a-z0-9]*'}){_TAG_SUFFIX}"
    ).finditer(markup):
        if _has_class(match[2], css_class):
            end = _find_element_end(markup, match[1].lower(), match.end())
            yield match[2], markup[match.end() : end]


def tables(markup: str, css_class: str | None = None) -> list[str]:
    """Return the inner HTML of each table. Nested tables are split out from their parent table."""
    all_tables: list[tuple[str, list[str]]] = []
    open_tables: list[list[str]] = []
    tokens = _TABLE_TAG.split(markup)
    for is_end_tag, attributes, fragment in zip(
        tokens[1::3], tokens[2::3], tokens[3::3]
    ):
        if is_end_tag:
            del open_tables[-1:]
        else:
            open_tables.append([])
            all_tables.append((attributes, open_tables[-1]))
        if open_tables:
            open_tables[-1].append(fragment)
    return [
        "".join(parts)
        for attributes, parts in all_tables
        if _has_class(attributes, css_class)
    ]


def _parse_span(attributes: str, name: str) -> int:
    match = re.match(r"\s*0*([1-9][0-9]*)", get_attribute(attributes, name) or "")
    # Convert via ``Decimal`` because ``int`` rejects very long digit strings.
    return int(Decimal(match[1])) if match else 1


def iter_grid_rows(
    table: str,
) -> Iterator[tuple[str, list[tuple[int, str, str]], list[Span]]]:
    """Resolve a table's cell positions row by row, at a cost independent of ``colspan`` values.

    Yields each row's HTML, its raw cells as (start column, ``d`` or ``h``, inner HTML), and its
    spans. Spans carried over from earlier rows by ``rowspan`` come first.
    """
    active_rowspans: list[tuple[int, Span]] = []
    for row_index, (_, row) in enumerate(_ROW.findall(table)):
        active_rowspans = [
            (end, span) for end, span in active_rowspans if end > row_index
        ]
        spans = [span for _, span in active_rowspans]
        occupied_ranges = sorted((span[:2] for span in spans), reverse=True)
        raw_cells, column = [], 0
        for kind, attributes, inner_html in _CELL.findall(row):
            while occupied_ranges and occupied_ranges[-1][0] <= column:
                column = max(column, occupied_ranges.pop()[1])
            colspan = rowspan = 1
            if "span" in attributes.lower():
                colspan = _parse_span(attributes, "colspan")
                rowspan = _parse_span(attributes, "rowspan")
            raw_cells.append((column, kind, inner_html))
            spans.append((column, column + colspan, cell_text(inner_html)))
            if rowspan > 1:
                active_rowspans.append((row_index + rowspan, spans[-1]))
            column += colspan
        yield row, raw_cells, spans


def expand_merged_cells(
    rows: list[list[Span]], positions: int | None
) -> list[list[str | None]]:
    """Return each row's cell text by column, repeating merged cells in every column they span.

    The first ``positions`` grid positions (all if ``None``) each get their own column. After that,
    adjacent positions with no cell boundary between them are collapsed into one column.
    """
    boundaries = {boundary for spans in rows for span in spans for boundary in span[:2]}
    width = max(boundaries, default=0)
    boundaries.update(
        range(1 + (width if positions is None else min(positions, width)))
    )
    column_index = {
        boundary: column for column, boundary in enumerate(sorted(boundaries))
    }
    expanded_rows = []
    for spans in rows:
        texts: list[str | None] = [None] * column_index[
            max((span[1] for span in spans), default=0)
        ]
        for start, stop, value in spans:
            for column in range(column_index[start], column_index[stop]):
                texts[column] = value
        expanded_rows.append(texts)
    return expanded_rows
