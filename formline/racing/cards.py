"""Parse and validate race cards: pages listing an upcoming race's runners, odds and conditions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    get,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from formline.functions import html
from formline.functions.codes import Codebook
from formline.functions.text import (
    char_at,
    first_int,
    remove_spaces,
    extract_word_after_label,
    extract_words,
)
from formline.operators.relational import (
    first_per_key,
    first_matching_label,
    last_per_key,
)
from formline.operators.skew import adaptive_skew_join
from formline.operators.temporal import LastN, add_lookback_aggregates
from formline.racing import fields
from formline.racing.cleaning import WEATHER_LABEL
from formline.racing.extraction import ID_LINKS
from formline.racing.form import FORM_COLUMNS
from formline.schemas import (
    ENTRY_KEY,
    FETCH_ORDER,
    RACE_INFO,
    RESULTS,
    RUNNER_KEY,
    schema,
    get_column_types,
)

# Zero-based cell index of each field in a runner's row of the card.
CARD_CELLS = {
    "bracket": 0,
    "horse_no": 1,
    "sex_age": 4,
    "impost": 5,
    "body_weight": 8,
    "win_odds": 9,
    "popularity": 10,
}
GOING_LABEL = "馬場"
# Surface code for jump races, whose cards have no course direction.
JUMPS_CODE = 2

RUNNER_COLUMNS = [name for name in RESULTS.names if name not in ("owner_id", "rank")]
CONDITION_COLUMNS = [
    name for name in RACE_INFO.names if name not in ("race_id", "date")
]
FEATURES = schema(
    **get_column_types(*ENTRY_KEY, *RUNNER_COLUMNS, *CONDITION_COLUMNS), **FORM_COLUMNS
)


def filter_cards_by_race(cards: DataFrame, races: DataFrame) -> DataFrame:
    """Keep the card downloads whose race id appears in the cleaned ``races`` table."""
    keyed_cards = cards.withColumn("race_no", col("race_id").try_cast("long"))
    race_keys = races.select(col("race_id").alias("race_no")).distinct()
    return adaptive_skew_join(keyed_cards, race_keys, ["race_no"], "left_semi").select(
        cards.columns
    )


def parse_card_runners(
    cards: DataFrame, codebook: Codebook | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse card rows into the cleaned results columns, dropping rows without a horse number."""
    passthrough_cols = ["fetch_id", *keep]
    n_cells = max(CARD_CELLS.values()) + 1
    table = get(html.page_tables("html", "Shutuba_Table", positions=n_cells), 0)
    card_rows = (
        cards.filter(fields.is_race_id())
        .select(*passthrough_cols, "race_id", table["rows"].alias("rows"))
        .select(
            *passthrough_cols, "race_id", posexplode("rows").alias("row_idx", "row")
        )
        .withColumns(
            {name: get("row.cells", index) for name, index in CARD_CELLS.items()}
        )
    )
    columns = {
        name: html.extract_link_id("row.hrefs", *link, anywhere=True).cast("long")
        for name, link in ID_LINKS.items()
    }
    columns |= {
        "race_id": col("race_id").try_cast("long"),
        **fields.parse_runner_numerics(),
    }
    if codebook:
        columns["sex"] = codebook.encode("sex", char_at("sex_age"))
    typed_cols = [
        columns[name].alias(name) for name in RUNNER_COLUMNS if name in columns
    ]
    return card_rows.select(*passthrough_cols, "row_idx", *typed_cols).dropna(
        subset="umaban"
    )


def card_headings(
    cards: DataFrame, codebook: Codebook, jumps_code: int = JUMPS_CODE
) -> DataFrame:
    """Parse each card's race conditions, recording any rejection reason in ``problem``.

    Early cards lack the weather and the going. The model was trained on those features, so such
    cards are rejected rather than scored.
    """
    title = get("heading.h1", 0)
    course_line = remove_spaces(get("heading.div", 0))
    class_line = get("heading.div", 1)
    # Token order: start time, surface and length, direction, weather, going.
    course = get("tokens", 1)
    direction = get("tokens", 2)
    needs_direction = col("race_type") != jumps_code
    conditions = {
        "around": when(needs_direction, codebook.encode("around", char_at(direction))),
        "course_len": first_int(course),
        "weather": codebook.encode(
            "weather", extract_word_after_label(course_line, WEATHER_LABEL)
        ),
        "ground_state": codebook.encode(
            "ground_state", extract_word_after_label(course_line, GOING_LABEL)
        ),
        "race_class": codebook.search("race_class", title, class_line),
        "place": fields.parse_venue(),
    }
    rejection_reason = first_matching_label(
        {
            "malformed_race_id": ~fields.is_race_id(),
            "no_heading": title.isNull() | class_line.isNull(),
            "no_surface": isnull("race_type"),
            "no_length": isnull("course_len"),
            "no_direction": needs_direction & isnull("around"),
            "no_weather": isnull("weather"),
            "no_going": isnull("ground_state"),
        }
    )
    return (
        cards.withColumn(
            "heading", html.texts_within("html", "div.RaceList_Item02", "h1", "div")
        )
        .withColumn("tokens", extract_words(course_line, keep_colons=True))
        .withColumn("race_type", codebook.encode("race_type", char_at(course)))
        .withColumns(conditions)
        .select(
            "fetch_id",
            "fetched_at",
            "race_id",
            *CONDITION_COLUMNS,
            rejection_reason.alias("problem"),
        )
    )


def get_accepted_conditions(headings: DataFrame) -> DataFrame:
    """Return the race conditions of cards that passed validation."""
    valid_headings = headings.filter(isnull("problem")).drop("problem")
    return valid_headings.withColumn("race_id", col("race_id").try_cast("long"))


def get_rejected_cards(headings: DataFrame) -> DataFrame:
    """Return the cards that failed validation, with the rejection reason."""
    return headings.filter(col("problem").isNotNull()).drop(*CONDITION_COLUMNS)


def live(headings: DataFrame) -> DataFrame:
    """Return the conditions from each race's live card (its latest accepted download)."""
    return last_per_key(get_accepted_conditions(headings), ["race_id"], FETCH_ORDER)


def get_listed_horses(
    cards: DataFrame, conditions: DataFrame, codebook: Codebook
) -> DataFrame:
    """Return one row per card and horse with race conditions, parsing only cards in ``conditions``."""
    selected_cards = cards.join(
        conditions.select("fetch_id", *CONDITION_COLUMNS), "fetch_id"
    )
    runners = parse_card_runners(
        selected_cards, codebook, keep=["fetched_at", *CONDITION_COLUMNS]
    )
    return first_per_key(
        runners.dropna(subset="horse_id"), ["fetch_id", "horse_id"], ["row_idx"]
    )


def entries_with_form(entries: DataFrame, form: DataFrame) -> DataFrame:
    """Left-join entries to their precomputed form features, which are null for first-time runners."""
    return entries.join(form, ENTRY_KEY, "left")


def build_card_features(
    horses: DataFrame, entries: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build model features by inner-joining listed horses to :func:`entries_with_form` output."""
    return adaptive_skew_join(horses, entries, RUNNER_KEY).select(
        *keep, *FEATURES.names
    )


def find_entry_mismatches(
    entries: DataFrame, conditions: DataFrame, horses: DataFrame
) -> DataFrame:
    """For races with entries, find horses that appear only in the entries or only on the live card."""
    source_flags = (
        entries.select(*RUNNER_KEY, lit(True).alias("is_entry"))
        .unionByName(horses.select(*RUNNER_KEY, lit(False).alias("is_entry")))
        .groupBy(RUNNER_KEY)
        .agg(
            bool_and("is_entry").alias("only_entered"),
            bool_or("is_entry").alias("entered"),
        )
    )
    races = (
        entries.select("race_id")
        .distinct()
        .join(conditions.select("race_id", "fetch_id"), "race_id", "left")
    )
    reason = first_matching_label(
        {
            "not_entered": ~col("entered"),
            "no_live_card": isnull("fetch_id"),
            "not_on_card": col("only_entered"),
        }
    )
    unmatched = source_flags.filter(col("only_entered") | ~col("entered"))
    return adaptive_skew_join(unmatched, races, ["race_id"]).select(
        *RUNNER_KEY, reason.alias("problem")
    )


def unranked_races(
    entries: DataFrame, headings: DataFrame, features: DataFrame
) -> DataFrame:
    """Return races that have entries but no rows in ``features``, with the reason."""
    card_status = headings.groupBy(
        col("race_id").try_cast("long").alias("race_id")
    ).agg(bool_or(isnull("problem")).alias("is_live"))
    reason = first_matching_label(
        {
            "no_card": isnull("is_live"),
            "no_complete_card": ~col("is_live"),
            "no_entered_horse_on_card": lit(True),
        }
    )
    races = entries.select("race_id").subtract(features.select("race_id").distinct())
    return races.join(card_status, "race_id", "left").select(
        "race_id", reason.alias("problem")
    )


def extract_odds_quotes(cards: DataFrame) -> DataFrame:
    """Extract each horse's first positive win odds per download, including rejected cards."""
    runners = parse_card_runners(cards, keep=["fetched_at"])
    with_odds = runners.filter(col("horse_id").isNotNull() & (col("tansho_odds") > 0))
    quotes = first_per_key(with_odds, ["fetch_id", "horse_id"], ["row_idx"])
    return quotes.select(
        *RUNNER_KEY, struct(*FETCH_ORDER).alias("quoted"), "tansho_odds"
    )


def summarize_odds_movement(quotes: DataFrame) -> DataFrame:
    """Compute quote and change counts and the first, last, min and max odds per race and horse."""
    odds = col("tansho_odds")
    with_prev_odds = add_lookback_aggregates(
        quotes, quotes, RUNNER_KEY, "quoted", {"before": LastN(1, last(odds))}
    )
    return with_prev_odds.groupBy(RUNNER_KEY).agg(
        count("*").alias("n_quotes"),
        count_if(odds != col("before")).alias("n_changes"),
        min_by(odds, "quoted").alias("first_odds"),
        max_by(odds, "quoted").alias("last_odds"),
        F.min(odds).alias("min_odds"),
        F.max(odds).alias("max_odds"),
    )
