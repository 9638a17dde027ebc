from __future__ import annotations

from functools import partial

import pytest

from formline import cli
from formline.plans import race_day, sql, win_model
from formline.plans.crawl_run import crawl_to_ranking_run
from formline.plans.end_to_end import raw_to_ranking_run
from formline.racing import cards
from formline.sources.tsv import read_tsv
from tests.builders import write_tables
from tests.helpers import assert_same_rows, read_rows, collect_rows

RAW_INPUTS = (
    "race_results",
    "race_headers",
    "horse_runs",
    "race_entries",
    "race_cards",
    "horse_runs_refresh",
)


def compute_quality_metrics(rows, key):
    n_duplicates = len(rows) - len({row[key] for row in rows})
    return len(rows), n_duplicates, sum(value is None for row in rows for value in row)


def list_part_files(folder):
    return {
        table_dir.stem: set(table_dir.glob("part-*"))
        for table_dir in folder.glob("*.parquet")
    }


def find_rewritten_tables(snapshot, folder):
    return {
        name
        for name, files in list_part_files(folder).items()
        if files != snapshot.get(name)
    }


def test_validates_inputs_before_running_any_stage(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **dict.fromkeys(RAW_INPUTS[:-1], []))
    with pytest.raises(FileNotFoundError, match="horse_runs_refresh"):
        raw_to_ranking_run(spark, data_dir, tmp_path / "out")

    write_tables(tmp_path / "data", horse_runs_refresh=[])
    (tmp_path / "leaky.yaml").write_text("features: [age, rank]")
    with pytest.raises(ValueError, match="race day: rank"):
        raw_to_ranking_run(spark, data_dir, tmp_path / "out", tmp_path / "leaky.yaml")
    assert not (tmp_path / "out").exists()


def test_empty_inputs_report_zeros_and_new_rows_rerun_affected_stages(
    spark, few_trees, tmp_path
):
    data_dir = write_tables(tmp_path, **dict.fromkeys(RAW_INPUTS, []))
    out_dir = tmp_path / "out"
    report_df = raw_to_ranking_run(spark, data_dir, out_dir, few_trees)
    assert [row[1:] for row in collect_rows(report_df)] == [(0, 0, 0)] * 9

    snapshot = list_part_files(out_dir)
    write_tables(tmp_path, race_entries=[{}], horse_runs_refresh=[{}])
    report_df = raw_to_ranking_run(spark, data_dir, out_dir, few_trees)
    assert {row[0] for row in collect_rows(report_df) if row[1]} == {
        "clean_refresh",
        "upcoming_form",
    }
    assert find_rewritten_tables(snapshot, out_dir) == {
        "clean_refresh",
        "upcoming_form",
        "rejected_cards",
        "prediction_features",
        "ranked_prediction",
    }


def test_ranks_race_day_from_crawled_pages(spark, sample_dir, few_trees, tmp_path):
    tables = {
        name: read_rows(f"{sample_dir}/{name}.parquet")
        for name in ("calendar_pages", "page_fetches", "meeting_cards", "code_labels")
    }
    data_dir = write_tables(tmp_path, **tables)
    out_dir = tmp_path / "out"
    eve_dir = tmp_path / "eve"
    run = partial(
        crawl_to_ranking_run,
        spark,
        data_dir,
        out_dir,
        config_path=few_trees,
        model_name="mine",
    )
    ranked_df = run()

    race_day.race_eve_preparation(spark, data_dir, eve_dir)
    write_tables(eve_dir, race_cards=tables["meeting_cards"])
    expected_df = win_model.ranked_prediction(
        spark, eve_dir, eve_dir, f"{out_dir}/mine"
    )
    assert_same_rows(ranked_df.select(expected_df.columns), expected_df)
    features_df = read_tsv(spark, f"{eve_dir}/prediction_features.tsv", cards.FEATURES)
    common_cols = [name for name in ranked_df.columns if name in features_df.columns]
    assert len(common_cols) == 14 and ranked_df.count() > 0
    assert_same_rows(ranked_df.select(common_cols), features_df.select(common_cols))

    snapshot = list_part_files(out_dir)
    race_id = ranked_df.first().race_id
    write_tables(
        tmp_path,
        meeting_cards=[
            c for c in tables["meeting_cards"] if c["race_id"] != str(race_id)
        ],
    )
    assert run().where(f"race_id = {race_id}").isEmpty()
    assert find_rewritten_tables(snapshot, out_dir) == {
        "card_headings",
        "prediction_features",
        "unranked_races",
        "ranking",
    }
    assert {"race_id": race_id, "problem": "no_card"} in read_rows(
        out_dir / "unranked_races.parquet"
    )

    untrained_pdf = run(test_start="2000-01-01").toPandas().sort_values("horse_id")
    assert untrained_pdf.pred.isna().all()
    assert (
        untrained_pdf.position == untrained_pdf.groupby("race_id").cumcount() + 1
    ).all()


def test_cli_forwards_job_parameters(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, race_results=[{}], race_headers=[{}], horse_runs=[{}]
    )
    cli.main(
        [
            "last_n_form",
            data_dir,
            "--horizons",
            "2",
            "4",
            "--save-as",
            f"{tmp_path}/form.tsv",
        ]
    )
    assert "prize_4races" in capsys.readouterr().out
    assert read_tsv(spark, f"{tmp_path}/form.tsv").first().rank_2races == "2.0"
