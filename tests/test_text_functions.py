from __future__ import annotations

import itertools
import re
from datetime import date

import pytest
from pyspark.sql.functions import format_string, lit

from formline.functions import text
from formline.functions.codes import Codebook
from formline.racing import fields
from tests.helpers import evaluate


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def test_numeric_parsers_match_reference_on_short_strings(spark):
    cells = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("07,.- +e", repeat=n)
    ]

    def reference_parse(cell, numeric_type):
        cleaned = cell.replace(",", "").strip(" ")
        return (
            numeric_type(float(cleaned))
            if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", cleaned)
            else None
        )

    parenthesized_expr = text.parse_parenthesized_double(
        format_string("480(%s)", "cell")
    )
    assert evaluate(spark, text.to_int("cell"), cells) == [
        reference_parse(cell, int) for cell in cells
    ]
    assert evaluate(spark, text.to_double("cell"), cells) == [
        reference_parse(cell, float) for cell in cells
    ]
    assert evaluate(spark, parenthesized_expr, cells) == [
        reference_parse(cell, float) for cell in cells
    ]


@pytest.mark.parametrize("reader", [text.to_int, text.to_long, text.to_double])
def test_numeric_parsers_are_stricter_than_cast(spark, reader):
    cells = [
        None,
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "７",
        "7\n",
        "\t7",
        "7　",
        "9" * 400,
    ]
    assert_expression_results(spark, reader("cell"), dict.fromkeys(cells))


def test_overflow_returns_null(spark):
    assert_expression_results(
        spark, text.to_int("cell"), {"2147483647.9": 2**31 - 1, "2147483648": None}
    )
    assert_expression_results(
        spark, text.to_long("cell"), {str(2**63 - 1): 2**63 - 1, str(2**63): None}
    )
    assert_expression_results(spark, text.to_long("cell"), {"0" * 400 + "12": 12})
    assert_expression_results(
        spark, text.to_double("cell"), {"0" * 400 + "1.5": 1.5, "1" + "0" * 300: 1e300}
    )


def test_parses_numeric_dates(spark):
    day = date(2022, 1, 4)
    valid_cases = {"2022/01/04": day, "2022/1/4": day, "2022-1/04": day}
    invalid_inputs = [
        "2022/02/30",
        "0000/01/01",
        "22/1/4",
        "2022/1",
        " 2022/1/4",
        "2022-01-04T1",
        "不明",
        "",
    ]
    assert_expression_results(
        spark,
        text.parse_numeric_date("cell"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parses_japanese_and_compact_dates(spark):
    day = date(2023, 1, 5)
    invalid_cases = dict.fromkeys(
        ["2023年2月29日", "2023年1月5日目", "2023年1月", "20230230", "2023015"]
    )
    assert_expression_results(
        spark,
        text.parse_japanese_date("cell"),
        {"2023年1月5日": day, "2023年01月05日": day} | invalid_cases,
    )
    assert_expression_results(
        spark, text.parse_compact_date("cell"), {"20230105": day} | invalid_cases
    )


def test_extract_words_supports_unicode(spark):
    line = "芝右1600m / 天候:晴_1"
    assert_expression_results(
        spark,
        text.extract_words("cell"),
        {line: ["芝右1600m", "天候", "晴_1"], "/": [], None: None},
    )
    assert_expression_results(
        spark,
        text.extract_words("cell", keep_colons=True),
        {line: ["芝右1600m", "天候:晴_1"]},
    )


def test_extract_word_after_label_uses_first_label_with_value(spark):
    cases = {
        "'芝:稍重', 'ダート:重'": "稍重",
        "'芝:', 'ダート:重'": "重",
        "芝 :良": None,
    }
    assert_expression_results(
        spark, text.extract_word_after_label("cell", "芝", "ダート"), cases
    )


def test_lists_are_serialized_and_parsed_without_eval(spark):
    assert_expression_results(
        spark,
        text.serialize_list(text.extract_words("cell")),
        {"a b": "['a', 'b']", "": "[]"},
    )
    cases = {
        "['a', 'b']": "a",
        "['a', 'cut": "a",
        "['cut": None,
        "[]": None,
        "exit('x')": "x",
    }
    assert_expression_results(spark, text.first_list_item("cell"), cases)


def test_parses_racing_fields(spark):
    assert_expression_results(
        spark, fields.age("cell"), {"セ10": 10, "牝": None, "😀3": 3}
    )
    assert_expression_results(
        spark, fields.parse_sex_label("cell"), {"牡3": "牡", "": None}
    )
    weight_cases = {
        "480(+4)": 4.0,
        "472(前計不)": None,
        "計不": None,
        "1(2)(3)": None,
        "1(2": None,
    }
    assert_expression_results(spark, fields.weight_change("cell"), weight_cases)
    assert_expression_results(
        spark,
        fields.parse_margin("cell"),
        {"-0.2": 0.0, "1.5": 1.5, "": None, None: None},
    )
    assert_expression_results(spark, fields.parse_venue("cell"), {"202306010101": 6})


def test_encode_requires_exact_label_match(spark):
    encode = Codebook.default().encode
    assert_expression_results(
        spark,
        encode("ground_state", "cell"),
        {"稍重": 1, "良 ": None, "稍": None, None: None},
    )
    assert_expression_results(spark, encode("no_such_dictionary", "cell"), {"良": None})


def test_strict_encoding_error_reports_unknown_label(spark):
    strict_expr = Codebook.default().encode("weather", "cell", strict=True)
    assert_expression_results(spark, strict_expr, {"曇": 1, None: None})
    with pytest.raises(Exception, match="Dictionary weather has no label '霧'"):
        evaluate(spark, strict_expr, ["霧"])


def test_search_prefers_leftmost_match_then_codebook_order(spark):
    cases = {"賞(GIII)": 6, "GI 新馬": 8, "新馬 GI": 0, "ｇｉ": None, None: None}
    assert_expression_results(
        spark, Codebook.default().search("race_class", "cell"), cases
    )
    prefix_first_codebook = Codebook(
        {"class": {"GI": 0, "GIII": 1, "(L)": 2, "a.c": 3}}
    )
    cases = {"GIII": 0, "x(L)": 2, "L": None, "abc": None}
    assert_expression_results(
        spark, prefix_first_codebook.search("class", "cell"), cases
    )


def test_search_falls_back_to_next_column(spark):
    search_expr = Codebook.default().search("race_class", "cell", lit("オープン"))
    assert_expression_results(spark, search_expr, {"未勝利": 1, "特別": 5, None: 5})
