"""Field parsers for racing tables, shared by the training and race-day pipelines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, substr, substring

from formline.functions.text import (
    ColumnOrName,
    parse_parenthesized_double,
    char_at,
    first_int,
    is_digits,
    to_double,
    to_int,
)

# Maps each numeric runner column to its raw source column.
RUNNER_CELLS = {
    "umaban": "horse_no",
    "wakuban": "bracket",
    "tansho_odds": "win_odds",
    "popularity": "popularity",
    "impost": "impost",
    "age": "sex_age",
    "weight": "body_weight",
    "weight_diff": "body_weight",
}


def parse_sex_label(sex_age: ColumnOrName = "sex_age") -> Column:
    """Extract the sex label, e.g. ``牡`` from ``牡3``."""
    return nullif(char_at(sex_age), lit(""))


def age(sex_age: ColumnOrName) -> Column:
    """Parse the age, e.g. 10 from ``セ10``."""
    return to_int(substr(sex_age, lit(2)))


def weight_change(body_weight: ColumnOrName) -> Column:
    """Parse the weight change, e.g. -8 from ``470(-8)``.

    Returns null for ``472(前計不)``, a horse not weighed at its previous race.
    """
    return parse_parenthesized_double(body_weight)


def parse_runner_numerics() -> dict[str, Column]:
    """Return expressions that parse each :data:`RUNNER_CELLS` column from its raw source."""
    parsers = {
        "umaban": to_int,
        "wakuban": to_int,
        "tansho_odds": to_double,
        "popularity": to_int,
        "impost": to_double,
        "age": age,
        "weight": first_int,
        "weight_diff": weight_change,
    }
    return {
        name: parsers[name](source_col) for name, source_col in RUNNER_CELLS.items()
    }


def parse_margin(margin: ColumnOrName) -> Column:
    """Parse seconds behind the winner, clamping a winner's negative margin to 0. Preserves nulls."""
    seconds = to_double(margin)
    # Use arithmetic instead of a conditional so that Spark parses the value only once.
    return (seconds + F.abs(seconds)) / 2


def is_race_id(race_id: ColumnOrName = "race_id") -> Column:
    return coalesce(is_digits(race_id, 12), lit(False))


def parse_venue(race_id: ColumnOrName = "race_id") -> Column:
    """Extract the racecourse code from digits 5 and 6 of a race ID."""
    return substring(race_id, 5, 2).try_cast("int")
