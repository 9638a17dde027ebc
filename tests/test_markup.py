"""Tests for lenient HTML parsing. The pages are synthetic and intentionally malformed."""

from __future__ import annotations

import time
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formline.functions import html, markup
from formline.session import ARROW_BATCH_BYTES_SETTING
from tests import helpers, page_reader
from tests.helpers import evaluate


def extract_tables(spark, page):
    (tables,) = evaluate(spark, html.page_tables("cell"), [page])
    return [
        (table["headers"], [row["cells"] for row in table["rows"]]) for table in tables
    ]


@pytest.mark.parametrize(
    ("inside", "headers", "rows"),
    [
        ("<TR><TH>着<BR/>順<TH>人 気<TR><TD>1<TD>2", ["着順", "人気"], [["1", "2"]]),
        (
            "<tr><td> a&nbsp;　<b>b</b><br>c&amp;lt; <td> </td>x",
            [],
            [["a b c&lt;", None]],
        ),
        ("<!-- <tr><td>1 --><tr><td>a<script>'<td>'</script>b", [], [["ab"]]),
        ("<tr><th>a<td>b<tr><th>c", [], [["a", "b"], ["c"]]),
        (
            "<tr><th rowspan=2>a<th colspan='2'>b<tr><th>c<th>d<tr><td>1",
            ["a", "c", "d"],
            [["1"]],
        ),
        (
            "<tr><td>a<td>b<td rowspan=9>c<tr><td>d",
            [],
            [["a", "b", "c"], ["d", None, "c"]],
        ),
        ("<tr><td colspan=0>a<td rowspan=x>b<tr></tr>", [], [["a", "b"], []]),
        ('<tr><td title="a>b" data-colspan="3">1 < 2', [], [["1 < 2"]]),
        ('<tr><td>a<td><a href="/cut', [], [["a", None]]),
        ("<tr><td>a<!-- never closed <td>b", [], [["a"]]),
        ("<tr><td colspan=1500>a<td>b", [], [["a"] * 1500 + ["b"]]),
        ('<tr><td><a title="<td>" href="/horse/1">x</a><td>y', [], [["x", "y"]]),
        (
            "<tr title='<table><!--'><td>a<style>b</style><!-- <i x='<' -->c",
            [],
            [["abc"]],
        ),
    ],
)
def test_table_layout(spark, inside, headers, rows):
    assert extract_tables(spark, "<table>" + inside) == [(headers, rows)]


def test_aligns_cells_with_headers_without_expanding_huge_colspan(spark):
    colspan = "9" * 5000
    page = f"<table><tr><th colspan={colspan}>a<th>b<tr><td>1<td colspan={colspan[:-1]}8>2<td>3"
    ([table],) = evaluate(spark, html.page_tables("cell", positions=3), [page])
    assert (table["headers"], table["rows"][0]["cells"]) == (
        list("aaaab"),
        list("12223"),
    )


def test_nested_table_is_parsed_separately(spark):
    page = "<table><tr><td>a<table><tr><td>x</table><td>b<tr><td>c</table>"
    assert extract_tables(spark, page) == [([], [["a", "b"], ["c"]]), ([], [["x"]])]


def test_css_class_matching_is_exact_and_case_sensitive(spark):
    css_classes = ["Horse_Info_Dam", "x Horse_Info y", "horse_info"]
    page = "".join(
        f"<TD CLASS='{name}'><A name=n><A HREF='{i}?a&amp;b'>"
        for i, name in enumerate(css_classes)
    )
    assert evaluate(spark, html.element_links("cell", "td.Horse_Info"), [page]) == [
        [["1?a&b"]]
    ]


def test_unclosed_list_item_ends_at_next_item_or_list_end(spark):
    page = "<ul><li class=i>none<li class=i><a href=1></ul><a href=2>"
    assert evaluate(spark, html.element_links("cell", ".i"), [page, None]) == [
        [[], ["1"]],
        None,
    ]


def test_text_extraction_preserves_whitespace_and_is_scoped_to_element(spark):
    page = "<div class=box><h1> a\n</h1><div><p>b<p></div><p>c</div><p>outside"
    texts = evaluate(
        spark, html.texts_within("cell", "div.box", "h1", "p"), [page, "<p>"]
    )
    assert texts == [{"h1": [" a\n"], "p": ["b", "", "c"]}, None]


def test_decoding_invalid_bytes_preserves_markup(spark):
    page = "<b>馬".encode("euc_jp") + b"\xb0</b>"
    assert evaluate(spark, html.page_text("cell"), [page], "binary") == ["<b>馬�</b>"]


@pytest.mark.parametrize(
    "junk", ["<a ", "<td x='", "<table>", "<!--", "<tr><td>", "<td ==", "&#"]
)
def test_parses_pathological_input_in_linear_time(junk):
    start_time = time.perf_counter()
    for table in markup.tables(
        markup.content("<table><tr><td>" + junk * 50_000, "euc_jp")
    ):
        list(markup.iter_grid_rows(table))
    assert time.perf_counter() - start_time < 10


_CELL = st.builds(
    "<{}{}>{}".format,
    st.sampled_from(["td", "TD", "th"]),
    st.sampled_from(
        ["", " nowrap", " rowspan=2", " ROWSPAN='3' class=\"a b\"", ' colspan="2"']
    ),
    st.lists(
        st.sampled_from(
            ["馬", " ", "\n", "&nbsp;", "<br>", "<a href='/h'>x</a>", "<!-- <td> -->"]
        )
        | st.sampled_from(
            ['<a title="<td><br>" href="/<tr>">y</a>', "<b title='</table><!--'>"]
        ),
        max_size=4,
    ).map("".join),
)
_ROW = st.builds(
    "<tr>{}{}".format,
    st.lists(_CELL, max_size=4).map("".join),
    st.sampled_from(["", "</tr>"]),
)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(_ROW, max_size=5).map("".join))
def test_table_grids_match_reference_parser(rows):
    page = f"<table><tr><td>first</tr>{rows}</table>"
    (table,) = markup.tables(markup.content(page, "euc_jp"))
    rows, _, spans = zip(*markup.iter_grid_rows(table))
    actual = list(zip(markup.expand_merged_cells(spans, None), map(markup.hrefs, rows)))
    assert actual == page_reader.lay_out(page_reader.parse(page).first("table")).rows


def test_batch_is_not_fully_materialized_as_python_objects():
    parse_batch = html._make_batch_parser(str.split, pa.list_(pa.string()))
    pages = pa.array(["cell " * 100, None] * 2_000)
    assert parse_batch(pages[:0]).to_pylist() == []
    tracemalloc.start()
    parsed = parse_batch(pages)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert parsed.to_pylist() == [["cell"] * 100, None] * 2_000
    assert peak_bytes < 1_000_000


def test_uses_small_arrow_batches_unless_configured_in_session(spark):
    with helpers.settings(spark, {ARROW_BATCH_BYTES_SETTING: 12345}):
        html.page_text("cell")
        assert spark.conf.get(ARROW_BATCH_BYTES_SETTING) == "12345"
        spark.conf.unset(ARROW_BATCH_BYTES_SETTING)
        html.page_text("cell")
        assert spark.conf.get(ARROW_BATCH_BYTES_SETTING) == str(4 * 1024 * 1024)
