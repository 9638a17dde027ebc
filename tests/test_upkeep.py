from __future__ import annotations

from datetime import date

import pytest

from formline.plans import sql, upkeep
from formline.racing.stores import FormStore
from formline.schemas import RESULT_HEADERS, RESULT_IDS
from tests import page_reader
from tests.builders import RACE_ID, build_label_rows, build_raw_table, write_tables
from tests.helpers import assert_same_rows, connect_duckdb, read_rows, collect_rows
from tests.page_builders import build_fetch_record, build_result_page


def test_refresh_without_valid_finishes_deletes_horse_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        horse_runs=[{"horse_id": horse_id} for horse_id in ["1", "1", "2", "3", "?"]],
        horse_runs_refresh=[{"horse_id": "002", "finish": "中"}]
        + [{"horse_id": horse_id} for horse_id in ["3", "4"]],
    )
    for _ in range(2):
        merged_df = upkeep.history_refresh_merge(spark, data_dir, tmp_path / "out")
        assert_same_rows(
            merged_df.select("horse_id", "origin"),
            [(1, "base"), (1, "base"), (3, "refresh"), (4, "refresh")],
        )


def test_results_upsert_matches_reference_and_is_idempotent(
    spark, sample_dir, tmp_path
):
    def load_runners_by_key(data_dir):
        rows = connect_duckdb(data_dir).sql(sql.build_query("runners")).fetchall()
        return {row[1:3]: row[1:] for row in rows}

    columns = ["race_id", "line_id", *RESULT_IDS[1:], *RESULT_HEADERS]
    parsed_rows = page_reader.results(read_rows(f"{sample_dir}/page_fetches.parquet"))
    crawled_results = [dict(zip(columns, row)) for row in parsed_rows]
    existing = load_runners_by_key(sample_dir)
    incoming = load_runners_by_key(
        write_tables(
            tmp_path, race_results=crawled_results, code_labels=build_label_rows()
        )
    )

    def get_expected_action(key, row):
        if key not in existing:
            return "inserted"
        return "unchanged" if row == existing[key] else "updated"

    expected = [
        (*row, get_expected_action(key, row))
        for key, row in (existing | incoming).items()
    ]
    assert {row[-1] for row in expected} == {"inserted", "updated", "unchanged"}
    assert_same_rows(
        upkeep.results_upsert(spark, sample_dir, tmp_path / "out"), expected
    )

    assert_same_rows(
        upkeep.results_upsert(spark, sample_dir, tmp_path / "out"), expected
    )


def test_refresh_is_merged_unless_identical_to_previous_batch(spark, tmp_path):
    def merge_and_get_ranks(*runs):
        refresh_rows = [
            {"horse_id": horse_id, "finish": finish} for horse_id, finish in runs
        ]
        data_dir = write_tables(
            tmp_path, horse_runs=[{"horse_id": "1"}], horse_runs_refresh=refresh_rows
        )
        merged_df = upkeep.history_refresh_merge(spark, data_dir, tmp_path / "out")
        return sorted(collect_rows(merged_df.select("horse_id", "rank")))

    assert merge_and_get_ranks(("1", "3")) == [(1, 3)]
    assert merge_and_get_ranks(("1", "4"), ("2", "5")) == [(1, 4), (2, 5)]
    assert (
        merge_and_get_ranks(("1", "3"))
        == merge_and_get_ranks(("1", "3"))
        == [(1, 3), (2, 5)]
    )
    assert len(list(tmp_path.glob("out/history_store/*"))) == 4


def test_second_crawl_is_upserted(spark, tmp_path):
    for page in (build_result_page((1, 1)), build_result_page((1, 2), (2, 1))):
        data_dir = write_tables(
            tmp_path,
            race_results=[],
            page_fetches=[build_fetch_record(1, "result", RACE_ID, 0, page)],
        )
        upserted_df = upkeep.results_upsert(spark, data_dir, tmp_path / "out")
    assert_same_rows(
        upserted_df.select("horse_id", "rank", "action"),
        [(1, 2, "updated"), (2, 1, "inserted")],
    )


def test_incremental_form_update_handles_overlapping_batches(
    spark, tmp_path, monkeypatch
):
    def update_and_get_form(*finishes):
        runs = [{"finish": finish} for finish in finishes]
        data_dir = write_tables(
            tmp_path, race_results=[{}], race_headers=[{}], horse_runs=runs
        )
        form_df = upkeep.incremental_form_update(
            spark, data_dir, tmp_path / "out", cut_offs=[]
        )
        return collect_rows(form_df.select("rank_10races", "change"))

    assert update_and_get_form("2") == [(2.0, "added")]
    assert (
        update_and_get_form("2", "5", "5")
        == update_and_get_form("2", "5", "5")
        == [(4.0, "revised")]
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(FormStore, "_update_form")
        update_and_get_form("8")
    assert update_and_get_form("5", "8") == [(5.0, "revised")]


def test_form_is_recomputed_only_for_affected_horses(spark, tmp_path):
    store = FormStore(spark, str(tmp_path))
    early_race = "202306010101"
    late_race = "202306010102"

    def apply_batch(starts=(), headers=(), runs=()):
        store.apply(
            build_raw_table(
                spark,
                "race_results",
                [{"race_id": r, "horse_id": h} for r, h in starts],
            ),
            build_raw_table(spark, "race_headers", headers),
            build_raw_table(spark, "horse_runs", runs),
        )
        return store.read().select("horse_id", "rank_3races", "change")

    apply_batch(
        starts=[
            (early_race, "1"),
            (early_race, "2"),
            (early_race, "3"),
            (late_race, "4"),
        ],
        headers=[{"race_id": early_race}],
        runs=[{"horse_id": horse_id, "finish": "2"} for horse_id in "1234"],
    )
    late_runs = [
        {"horse_id": "1", "finish": "6"},
        {"horse_id": "2", "run_date": "2023/01/05"},
    ]
    for _ in range(2):
        assert_same_rows(
            apply_batch(headers=[{"race_id": late_race}], runs=late_runs),
            [
                (1, 4.0, "revised"),
                (2, 2.0, "kept"),
                (3, 2.0, "kept"),
                (4, 2.0, "added"),
            ],
        )
    commit_dir = tmp_path / "form" / "commit=1"
    assert {row["horse_id"] for row in read_rows(commit_dir)} == {1, 2, 4}

    backdated_headers = [{"race_id": late_race, "info2": "['2022年1月1日']"}]
    assert_same_rows(
        apply_batch(headers=backdated_headers),
        [(1, 4.0, "kept"), (2, 2.0, "kept"), (3, 2.0, "kept")],
    )
    assert store.read().select("date").distinct().collect() == [(date(2023, 1, 5),)]
