from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime
from itertools import pairwise
from types import SimpleNamespace

import pytest

from formline.functions.codes import Codebook
from formline.plans import race_day, sql
from tests import page_reader
from tests.builders import RACE_ID, write_tables
from tests.helpers import assert_same_rows, connect_duckdb, read_rows, collect_rows
from tests.page_builders import FULL_CONDITIONS_LINE, build_card_record, build_card_page

CODES = Codebook.default().dictionaries
MEETING_DAY = date(2024, 6, 23)


@pytest.fixture(scope="module")
def known(sample_dir):
    """Compute the expected cards and entries for the sample data without Spark."""
    cards = read_rows(f"{sample_dir}/race_cards.parquet")
    cards.sort(key=lambda card: (card["fetched_at"], card["fetch_id"]))
    rows = list(page_reader.extract_card_rows(cards, CODES))
    conditions = list(page_reader.extract_card_conditions(cards, CODES))
    live_cards = {row[1]: row for row in conditions}
    live_entries = {
        row[2:4]: row
        for row in reversed(rows)
        if row[3] is not None
        and row[2] in live_cards
        and live_cards[row[2]][0] == row[0]
    }
    entries = connect_duckdb(sample_dir).sql(sql.build_query("entries")).fetchall()
    return SimpleNamespace(
        rows=rows,
        conditions=conditions,
        live=live_cards,
        listed=live_entries,
        entries=entries,
    )


def test_parsed_cards_match_reference_parser(spark, sample_dir, known):
    assert_same_rows(race_day.race_card_entries(spark, sample_dir), known.rows)
    assert_same_rows(race_day.race_card_conditions(spark, sample_dir), known.conditions)


def test_mismatches_include_horses_missing_from_card_or_entries(
    spark, sample_dir, known
):
    entry_keys = {entry[1:] for entry in known.entries}
    race_ids = {race_id for race_id, _ in entry_keys}
    expected = [
        (*key, "not_on_card" if key[0] in known.live else "no_live_card")
        for key in entry_keys - set(known.listed)
    ] + [
        (*key, "not_entered")
        for key in set(known.listed) - entry_keys
        if key[0] in race_ids
    ]
    assert_same_rows(race_day.entry_card_mismatches(spark, sample_dir), expected)


def test_odds_movement(spark, sample_dir, known):
    quotes = defaultdict(dict)
    for fetch_id, _, race_id, horse_id, *_, odds in (row[:9] for row in known.rows):
        if horse_id is not None and odds is not None and odds > 0:
            quotes[race_id, horse_id].setdefault(fetch_id, odds)
    odds_series = {key: list(by_fetch.values()) for key, by_fetch in quotes.items()}
    expected = [
        (*key, len(odds), sum(a != b for a, b in pairwise(odds)), odds[0], odds[-1])
        + (min(odds), max(odds))
        for key, odds in odds_series.items()
    ]
    assert_same_rows(race_day.card_odds_movement(spark, sample_dir), expected)


@pytest.mark.usefixtures("either_plan")
def test_odds_movement_for_frequently_fetched_card(spark, tmp_path):
    cards = [
        build_card_record(-i, -(i // 2), build_card_page((1, 2 + i // 3), (1, 99)))
        for i in range(60)
    ]
    movement_df = race_day.card_odds_movement(
        spark, write_tables(tmp_path, race_cards=cards)
    )
    assert collect_rows(movement_df) == [
        (int(RACE_ID), 1, 60, 19, 21.0, 2.0, 2.0, 21.0)
    ]


def test_incomplete_cards_are_rejected_with_a_reason(spark, tmp_path):
    def build_page_without(fragment, replacement=""):
        return build_card_page(line=FULL_CONDITIONS_LINE.replace(fragment, replacement))

    pages = {
        "no_heading": None,
        "no_surface": build_page_without("芝", "砂"),
        "no_length": build_page_without("2200"),
        "no_direction": build_page_without("(右)"),
        "no_weather": build_page_without("曇", "霧"),
        "no_going": build_page_without("馬場:重"),
    }
    cards = [build_card_record(i, 0, page) for i, page in enumerate(pages.values())]
    cards.append(build_card_record(6, 0, build_card_page(), race_id="2023"))
    cards.append(
        build_card_record(
            7,
            0,
            build_card_page(
                line=FULL_CONDITIONS_LINE.replace("芝", "障"), title="(GII)"
            ),
        )
    )
    data_dir = write_tables(tmp_path, race_cards=cards)

    accepted_df = race_day.race_card_conditions(spark, data_dir, tmp_path)
    assert collect_rows(accepted_df) == [(7, int(RACE_ID), 2, None, 2200, 1, 2, 7, 6)]
    rejected_rows = read_rows(tmp_path / "rejected_cards.parquet")
    reasons = {row["fetch_id"]: row["problem"] for row in rejected_rows}
    assert reasons == dict(enumerate([*pages, "malformed_race_id"]))


def test_single_race_features_use_live_card_and_saved_form(spark, tmp_path):
    other_race_id = "202306010102"
    data_dir = write_tables(
        tmp_path / "data",
        race_entries=[{"horse_id": horse_id} for horse_id in "1123"]
        + [{"race_id": other_race_id, "horse_id": "1"}],
        horse_runs_refresh=[{"horse_id": "1", "finish": "4"}],
        race_cards=[
            build_card_record(5, 0, build_card_page((1, 9.9), (2, 9.9), (3, 9.9))),
            build_card_record(
                4, 1, build_card_page((1, 1.5), (2, "---.-"), (1, 7.0), (4, 3.0))
            ),
            build_card_record(
                3, 2, build_card_page((1, 5.5), line="15:40発走 / 芝2200m (右)")
            ),
            build_card_record(2, 0, build_card_page((1, 2.0)), other_race_id),
        ],
    )
    race_day.upcoming_form(spark, data_dir, tmp_path / "out")
    write_tables(tmp_path / "data", horse_runs_refresh=[])

    features_df = race_day.prediction_features(
        spark, data_dir, tmp_path / "out", race_id=RACE_ID
    )
    assert_same_rows(
        features_df.select("horse_id", "tansho_odds", "rank_3races"),
        [(1, 1.5, 4.0), (2, None, None)],
    )


def test_saved_form_is_reused_only_for_covered_entries(spark, tmp_path):
    def compute_form_by_day(days, finish, **options):
        data_dir = write_tables(
            tmp_path,
            race_entries=[
                {"race_date": date(2024, 6, day), "horse_id": "1"} for day in days
            ],
            horse_runs_refresh=[{"horse_id": "1", "finish": finish}],
            race_cards=[build_card_record(1, 0, build_card_page((1, 2.0)))],
        )
        features_df = race_day.prediction_features(
            spark, data_dir, tmp_path / "out", **options
        )
        return {row.date.day: row.rank_3races for row in features_df.collect()}

    assert compute_form_by_day([15], "4") == {15: 4.0}
    assert compute_form_by_day([15, 22], "6") == {15: 4.0, 22: 6.0}
    assert compute_form_by_day([15], "8", recompute_form=True) == {15: 8.0}


def test_each_race_day_uses_point_in_time_history(spark, tmp_path):
    first_day = date(2024, 6, 15)
    second_day = date(2024, 6, 16)
    midnight = datetime(2024, 6, 15)
    before_midnight = datetime(2024, 6, 14, 23, 59)
    data_dir = write_tables(
        tmp_path,
        race_entries=[
            {"race_date": day, "horse_id": horse_id}
            for day in (first_day, second_day)
            for horse_id in "123"
        ],
        race_cards=[
            build_card_record(1, 0, build_card_page((1, 2.0), (2, 3.0), (3, 4.0)))
        ],
        horse_runs=[
            {"horse_id": horse_id, "scraped_at": datetime(2030, 1, 1)}
            for horse_id in "123"
        ],
        horse_runs_refresh=[
            {"horse_id": "01", "finish": "7", "scraped_at": midnight},
            {"horse_id": "2", "finish": "中", "scraped_at": before_midnight},
        ],
    )
    columns = ["date", "horse_id", "rank_3races", "refreshed"]
    expected = [(first_day, 1, 2.0, False), (second_day, 1, 7.0, True)]
    expected += [
        (day, *values)
        for day in (first_day, second_day)
        for values in ((2, None, True), (3, 2.0, False))
    ]
    assert_same_rows(
        race_day.successive_race_days(spark, data_dir, tmp_path / "out").select(
            columns
        ),
        expected,
    )

    second_day_files = set(tmp_path.glob(f"out/*{second_day}.tsv/*"))
    write_tables(tmp_path, horse_runs=[])
    for reuse_form, rank in ((True, 2.0), (False, None)):
        rerun_df = race_day.race_day_features(
            spark, data_dir, str(first_day), tmp_path / "out", None, reuse_form
        )
        assert_same_rows(
            rerun_df.select("horse_id", "rank_3races"),
            [(1, rank), (2, None), (3, rank)],
        )
    assert (
        second_day_files
        and set(tmp_path.glob(f"out/*{second_day}.tsv/*")) == second_day_files
    )
