"""Parse numbers, dates and words from raw text. Invalid input returns null and never raises."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

ColumnOrName = Column | str

# Java's \w is ASCII-only and would silently fail to match Japanese text.
WORD_CHAR = r"[\p{L}\p{N}_]"
WORD = f"{WORD_CHAR}+"
_WORD_WITH_COLONS = r"[\p{L}\p{N}_:]+"

# Digits with an optional sign and fraction. Allows surrounding spaces, and commas anywhere.
_NUMBER = r"[ ,]*+[+-]?,*+[0-9][0-9,]*+(?:\.,*+[0-9][0-9,]*+)?[ ,]*+"
# Reject 309 or more integer digits, which can overflow a double to infinity.
_DOUBLE = rf"(?![ ,+0-]*+(?:[0-9],*+){{309}}){_NUMBER}"
_YEAR = "(?!0000)[0-9]{4}"


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def first_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null if it is empty or nothing matches."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def literal_pattern(text: str) -> str:
    """Escape ``text`` for use as a literal in a Java regular expression."""
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", text)


def is_digits(
    text: ColumnOrName, min_length: int, max_length: int | None = None
) -> Column:
    """Check that the text is ``min_length`` to ``max_length`` ASCII digits and nothing else.

    ``max_length`` defaults to ``min_length``.
    """
    return as_column(text).rlike(
        rf"\A[0-9]{{{min_length},{max_length or min_length}}}\z"
    )


def is_blank(value: ColumnOrName) -> Column:
    """Check whether a string or binary value is null or empty. Whitespace is not blank."""
    return coalesce(octet_length(value), lit(0)) == 0


def _remove_commas(text: ColumnOrName) -> Column:
    return replace(text, lit(","))


def is_number(text: ColumnOrName) -> Column:
    """Check for a plain decimal of any size, ignoring commas and surrounding spaces."""
    return as_column(text).rlike(rf"\A{_NUMBER}\z")


def _to_integral(text: ColumnOrName, data_type: str) -> Column:
    # Fast path: nearly all cells contain only digits and need no cleanup.
    digits = when(as_column(text).rlike(r"\A[0-9]+\z"), as_column(text)).when(
        is_number(text), substring_index(_remove_commas(text), ".", 1)
    )
    return digits.try_cast(data_type)


def to_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, truncating any fraction (``1.0`` is 1). Returns null on overflow."""
    return _to_integral(text, "int")


def to_long(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer using the same rules as :func:`to_int`."""
    return _to_integral(text, "long")


def to_double(text: ColumnOrName) -> Column:
    """Parse a finite double. Unlike a cast, this rejects ``NaN``, ``1e3`` and ``1d``."""
    text = as_column(text)
    is_clean = text.rlike(r"\A-?[0-9]{1,18}(?:\.[0-9]+)?\z")
    digits = when(is_clean, text).when(
        text.rlike(rf"\A{_DOUBLE}\z"), _remove_commas(text)
    )
    return digits.try_cast("double")


def parse_parenthesized_double(text: ColumnOrName) -> Column:
    """Parse the number between the first ``(`` and the last ``)``, as in :func:`to_double`."""
    number_text = first_match(text, rf"\A[^(]*+\(({_DOUBLE})\)[^)]*+\z")
    return _remove_commas(number_text).try_cast("double")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def first_digits(text: ColumnOrName, length: int | None = None) -> Column:
    """Extract the first ASCII digit sequence, or first ``length`` consecutive digits, as text."""
    return first_match(text, f"[0-9]{{{length}}}" if length else "[0-9]+", 0)


def first_int(text: ColumnOrName) -> Column:
    """Extract the first ASCII digit sequence as an integer."""
    return first_digits(text).try_cast("int")


def char_at(text: ColumnOrName, position: int = 1) -> Column:
    """Return the character at a one-based position, or an empty string if it is past the end."""
    return substring(text, position, 1)


def parse_numeric_date(text: ColumnOrName) -> Column:
    """Parse a date such as ``2022/12/04``, ``2022/1/4`` or ``2022-12-04``."""
    matches_format = as_column(text).rlike(
        rf"\A{_YEAR}[/-][0-9]{{1,2}}[/-][0-9]{{1,2}}\z"
    )
    return when(matches_format, replace(text, lit("/"), lit("-")).try_cast("date"))


def parse_japanese_date(text: ColumnOrName) -> Column:
    """Parse a date such as ``2023年1月5日``."""
    date_text = regexp_extract(
        text, rf"\A{_YEAR}年[0-9]{{1,2}}月[0-9]{{1,2}}(?=日\z)", 0
    )
    return translate(date_text, "年月", "--").try_cast("date")


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse a date such as ``20230105``."""
    iso_date = regexp_replace(text, "(....)(..)(..)", "$1-$2-$3")
    return when(is_digits(text, 8), parse_numeric_date(iso_date))


def extract_words(text: ColumnOrName, *, keep_colons: bool = False) -> Column:
    """Extract all sequences of Unicode letters, digits and underscores, in order."""
    return regexp_extract_all(text, lit(_WORD_WITH_COLONS if keep_colons else WORD), 0)


def extract_word_after_label(text: ColumnOrName, *labels: str) -> Column:
    """Extract the first word that directly follows one of the labels and a colon."""
    return first_match(text, f"(?:{'|'.join(map(literal_pattern, labels))}):({WORD})")


def remove_spaces(text: ColumnOrName) -> Column:
    return replace(text, lit(" "))


def serialize_list(tokens: ColumnOrName) -> Column:
    """Serialize an array of words to its storage format, ``['a', 'b']``."""
    quoted = transform(tokens, lambda token: concat(lit("'"), token, lit("'")))
    return concat(lit("["), array_join(quoted, ", "), lit("]"))


def first_list_item(text: ColumnOrName) -> Column:
    """Extract the first item of a possibly truncated serialized list, without evaluating it."""
    return first_match(text, "'([^']*)'")
