"""Clean raw text tables into typed tables. Only payouts require a shuffle.

Encoded columns require a codebook and are omitted without one, so jobs that don't use them can
skip loading the dictionaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    assert_true,
    bitwise_not,
    coalesce,
    col,
    format_string,
    inline_outer,
    isnull,
    lit,
    max_by,
    regexp_extract_all,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from formline.functions.codes import Codebook
from formline.functions.text import (
    char_at,
    first_int,
    first_list_item,
    parse_japanese_date,
    parse_numeric_date,
    to_double,
    to_int,
    to_long,
    extract_word_after_label,
)
from formline.operators.relational import first_matching_label
from formline.racing import fields
from formline.schemas import HISTORY, RACE_INFO, RESULT_IDS, RESULTS

# Labels in a race heading that precede the weather and the going (turf, dirt or jumps).
WEATHER_LABEL = "天候"
GOING_LABELS = ("芝", "ダート", "障害")


def is_finish() -> Column:
    """Check whether ``finish`` is numeric. False for scratched, pulled-up and demoted horses."""
    return to_int("finish").isNotNull()


def _align_to_schema(
    columns: Mapping[str, Column], target_schema: StructType
) -> list[Column]:
    return [
        columns[name].alias(name) for name in target_schema.names if name in columns
    ]


def _assert_numeric_cells_valid(numeric_cols: Mapping[str, Column]) -> Column:
    """Build a filter that fails the job on an unparseable cell, even if its column is pruned."""
    error_message = coalesce(
        *(
            when(
                numeric_cols[name].isNull(),
                format_string(
                    f"Race %s has no readable {name} in '%s'", "race_id", raw_col
                ),
            )
            for name, raw_col in fields.RUNNER_CELLS.items()
        )
    )
    return assert_true(error_message.isNull(), error_message).isNull()


def clean_raw_results(
    raw: DataFrame,
    codebook: Codebook | None = None,
    *,
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse raw results for finishers only, prepending the raw columns listed in ``keep``.

    Duplicates are preserved. Unparseable cells become null, or fail the job if ``strict`` is set.
    """
    numeric_cols = fields.parse_runner_numerics()
    columns = {name: to_long(name) for name in RESULT_IDS} | {
        "rank": to_int("finish"),
        **numeric_cols,
    }
    if codebook:
        columns["sex"] = codebook.encode("sex", char_at("sex_age"))
    row_filter = (
        when(is_finish(), _assert_numeric_cells_valid(numeric_cols))
        if strict
        else is_finish()
    )
    return raw.filter(row_filter).select(*keep, *_align_to_schema(columns, RESULTS))


def clean_raw_race_info(raw: DataFrame, codebook: Codebook | None = None) -> DataFrame:
    """Parse date, course, weather, going, class and venue from headings with a valid race id."""
    course = first_list_item("info1")
    columns = {
        "race_id": col("race_id").try_cast("long"),
        "date": parse_japanese_date(first_list_item("info2")),
        "course_len": first_int(course),
        "place": fields.parse_venue(),
    }
    if codebook:
        columns |= {
            "race_type": codebook.encode("race_type", char_at(course, 1)),
            "around": codebook.encode("around", char_at(course, 2)),
            "weather": codebook.encode(
                "weather", extract_word_after_label("info1", WEATHER_LABEL)
            ),
            "ground_state": codebook.encode(
                "ground_state", extract_word_after_label("info1", *GOING_LABELS)
            ),
            "race_class": codebook.search("race_class", "title", "info2"),
        }
    return raw.filter(fields.is_race_id()).select(_align_to_schema(columns, RACE_INFO))


def find_malformed_headings(raw: DataFrame) -> DataFrame:
    """Return the raw headings that :func:`clean_raw_race_info` drops for a malformed race id."""
    return raw.filter(~fields.is_race_id()).withColumn(
        "problem", lit("malformed_race_id")
    )


def clean_raw_history(
    raw: DataFrame, codebook: Codebook | None = None, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse past runs with a numeric finish, prepending the raw columns listed in ``keep``.

    Duplicates are preserved. Unplaced horses have no prize on the source page, so it defaults to 0.
    """
    columns = {
        "horse_id": to_long("horse_id"),
        "date": parse_numeric_date("run_date"),
        "rank": to_int("finish"),
        "prize": coalesce(to_double("prize"), lit(0.0)),
        "rank_diff": fields.parse_margin("margin"),
        "course_len": first_int("distance"),
        "n_horses": to_int("field_size"),
    }
    if codebook:
        columns |= {
            "weather": codebook.encode("weather", "weather"),
            "race_type": codebook.encode("race_type", char_at("distance")),
            "ground_state": codebook.encode("ground_state", "going"),
            "race_class": codebook.search("race_class", "race_name"),
        }
    return raw.filter(is_finish()).select(*keep, *_align_to_schema(columns, HISTORY))


def clean_raw_entries(raw: DataFrame) -> DataFrame:
    """Return distinct ``date``, ``race_id`` and ``horse_id`` rows for entries with parseable ids."""
    id_cols = [to_long(name).alias(name) for name in ("race_id", "horse_id")]
    return raw.select(col("race_date").alias("date"), *id_cols).dropna().distinct()


def _explode_payouts(raw: DataFrame) -> DataFrame:
    """Explode to one row per ticket, keeping invalid rows whole and flagging errors in ``problem``."""

    def split_on_spaces(name: str) -> Column:
        return regexp_extract_all(coalesce(name, lit("")), lit("[^ ]+"), 0)

    tokenized = raw.withColumns(
        {
            "ticket": split_on_spaces("tickets"),
            "payout": split_on_spaces("payouts"),
            "place": split_on_spaces("popularities"),
        }
    )
    row_error = first_matching_label(
        {
            "unreadable_race_id": to_long("race_id").isNull(),
            "no_bet_type": isnull("bet_type"),
            "unequal_lists": size("ticket") != size("payout"),
            "no_tickets": size("ticket") == 0,
        }
    )
    zipped_tickets = when(isnull("problem"), arrays_zip("ticket", "payout", "place"))
    ticket_error = when(to_long("payout").isNull(), "unreadable_payout")
    return (
        tokenized.withColumn("problem", row_error)
        .select(*raw.columns, inline_outer(zipped_tickets), "problem")
        .withColumn("problem", coalesce("problem", ticket_error))
    )


def clean_raw_payouts(raw: DataFrame) -> DataFrame:
    """Return one row per race, bet type and winning ticket, with its payout per 100 yen.

    Deduplicates by keeping the largest payout, breaking ties by the smallest non-null popularity.
    """
    tickets = (
        _explode_payouts(raw)
        .filter(isnull("problem"))
        .select(
            to_long("race_id").alias("race_id"),
            "bet_type",
            "ticket",
            to_long("payout").alias("payout"),
            to_int("place").alias("popularity"),
        )
    )
    sort_key = struct("payout", bitwise_not("popularity"))
    return tickets.groupBy("race_id", "bet_type", "ticket").agg(
        F.max("payout").alias("payout"),
        max_by("popularity", sort_key).alias("popularity"),
    )


def find_invalid_payouts(raw: DataFrame) -> DataFrame:
    """Return the raw rows and tickets rejected by :func:`clean_raw_payouts`, with the reason."""
    return _explode_payouts(raw).filter(col("problem").isNotNull()).drop("place")
