"""Human-readable versions of the cleaned tables, with names and labels in place of codes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    forall,
    lit,
    regexp_extract,
    substring,
    try_element_at,
    when,
)

from formline.functions.text import (
    WORD,
    WORD_CHAR,
    first_digits,
    is_digits,
    parse_japanese_date,
    extract_words,
)
from formline.racing import fields
from formline.racing.cleaning import WEATHER_LABEL

# Vocabularies used to classify race heading tokens.
SURFACES = ("芝", "ダート")
JUMPS_MARK, JUMPS = "障", "障害"
GOINGS = ("良", "稍重", "重", "不良")
WEATHERS = ("曇", "晴", "雨", "小雨", "小雪", "雪")


def is_plain_finish() -> Column:
    """Check that ``finish`` contains only digits. Stricter than a numeric check: ``1.0`` fails."""
    return is_digits("finish", 1, 9)


def labelled_results(raw: DataFrame) -> DataFrame:
    """Parse results with a digits-only finish, keeping ``line_id``, names and the sex label."""
    parsed_columns = {
        "rank": col("finish").try_cast("int"),
        "sex": fields.parse_sex_label(),
    }
    return (
        raw.filter(is_plain_finish())
        .withColumns(parsed_columns | fields.parse_runner_numerics())
        .select(
            "line_id",
            "race_id",
            "rank",
            "wakuban",
            "umaban",
            "horse_name",
            "impost",
            "jockey_name",
            "tansho_odds",
            "popularity",
            "sex",
            "age",
            "weight",
            "weight_diff",
        )
    )


def labelled_race_info(raw: DataFrame) -> DataFrame:
    """Extract each race's conditions verbatim. Missing values become empty strings."""

    def extract_or_empty(text: Column | str, pattern: str, group: int = 0) -> Column:
        return regexp_extract(coalesce(text, lit("")), pattern, group)

    # Anchoring at the start of a digit sequence gives the same match in linear time.
    digits = "(?<![0-9])[0-9]++"
    going_pattern = f"({'|'.join(SURFACES)}):({WORD})"
    course = extract_or_empty("info1", f"{WORD_CHAR}[0-9]++m")
    after_age_limit = extract_or_empty("info2", rf"(?U){digits}歳(?:以上)?\s*(\S+)", 1)
    meeting = extract_or_empty("info2", f"{digits}回{WORD}")
    return raw.select(
        "race_id",
        extract_or_empty("info2", f"{digits}年[0-9]+月[0-9]+日").alias("date"),
        extract_or_empty("info1", going_pattern, 1).alias("race_type"),
        substring(course, 1, 1).alias("around"),
        extract_or_empty(course, "[0-9]+").alias("course_len"),
        extract_or_empty("info1", f"{WEATHER_LABEL}:({WORD})", 1).alias("weather"),
        extract_or_empty("info1", going_pattern, 2).alias("ground_state"),
        extract_or_empty(after_age_limit, WORD).alias("race_class"),
        extract_or_empty(meeting, r"\A..(..)", 1).alias("place"),
    )


def classify_tokens(raw: DataFrame) -> DataFrame:
    """Extract surface, length, going, weather and date by vocabulary rather than token position.

    Each field uses the last matching token. A race is dropped if any token contains ``m`` but no
    digit, since its length can't be parsed.
    """

    def find_last_token(predicate: Callable[[Column], Column]) -> Column:
        return try_element_at(F.filter("tokens", predicate), lit(-1))

    surface = find_last_token(
        lambda token: token.isin(*SURFACES) | token.contains(JUMPS_MARK)
    )
    return (
        raw.select(
            "race_id", extract_words(concat_ws(" ", "info1", "info2")).alias("tokens")
        )
        .filter(
            forall("tokens", lambda token: ~token.contains("m") | token.rlike("[0-9]"))
        )
        .select(
            "race_id",
            when(surface.contains(JUMPS_MARK), JUMPS)
            .otherwise(surface)
            .alias("race_type"),
            first_digits(find_last_token(lambda token: token.contains("m"))).alias(
                "course_len"
            ),
            find_last_token(lambda token: token.isin(*GOINGS)).alias("ground_state"),
            find_last_token(lambda token: token.isin(*WEATHERS)).alias("weather"),
            find_last_token(lambda token: token.contains("年")).alias("date"),
        )
    )


def with_conditions(results: DataFrame, conditions: DataFrame) -> DataFrame:
    """Join labelled results to their classified race conditions, parsing ``date`` as a date."""
    parsed = conditions.withColumn("date", parse_japanese_date("date"))
    return results.join(parsed, "race_id").select(
        *results.columns, *parsed.drop("race_id").columns
    )
