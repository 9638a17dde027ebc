"""Tests that streaming output matches batch output regardless of arrival order or restarts."""

from __future__ import annotations

import os
import random
import time
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from formline.functions.codes import Codebook
from formline.plans import collection, race_day, sql, streams, win_model
from formline.racing.cleaning import clean_raw_history
from formline.sources.loads import AppendTable, KeyedTable
from tests.builders import RACE_ID, build_arrow_table, write_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    collect_rows,
    settings,
)
from tests.page_builders import (
    build_card_record,
    build_card_page,
    build_fetch_record,
    build_horse_page,
    build_result_page,
)


def write_input_batch(data_dir, table_name, rows):
    path = data_dir / "inbox" / table_name / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(table_name, rows), path)
    return path


def split_shuffled_rows(sample_dir, table_name):
    rows = read_rows(f"{sample_dir}/{table_name}.parquet")
    random.Random(0).shuffle(rows)
    return rows[::2], rows[1::2]


@pytest.fixture
def data_dir(sample_dir, tmp_path):
    """Symlink the sample tables into a temporary directory where tests can add an inbox."""
    directory = tmp_path / "data"
    directory.mkdir()
    for name in os.listdir(sample_dir):
        (directory / name).symlink_to(f"{sample_dir}/{name}")
    return directory


@pytest.fixture
def run_with_a_stop(spark, sample_dir, data_dir, tmp_path, monkeypatch):
    """Stream tables in two halves, failing the second run right after a write and retrying it."""

    def run(job, table_names, fail_after=(KeyedTable, "replace"), **options):
        original_write = getattr(*fail_after)

        def write_and_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise RuntimeError("stopped on purpose")

        batches = {
            table_name: split_shuffled_rows(sample_dir, table_name)
            for table_name in table_names
        }
        for table_name, (first_batch, _) in batches.items():
            write_input_batch(data_dir, table_name, first_batch)
        job(spark, data_dir, tmp_path / "out", **options)
        for table_name, (_, second_batch) in batches.items():
            write_input_batch(data_dir, table_name, second_batch)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(*fail_after, write_and_fail)
            job(spark, data_dir, tmp_path / "out", **options)
        return job(spark, data_dir, tmp_path / "out", **options)

    return run


@pytest.fixture(scope="module")
def model_dir(spark, sample_dir, few_trees, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("model")
    win_model.train_win_model(spark, sample_dir, output_dir, config_path=few_trees)
    return f"{output_dir}/win_model"


def test_result_ingest(spark, sample_dir, run_with_a_stop):
    streamed_df = run_with_a_stop(streams.watch_result_pages, ["page_fetches"])
    assert_same_rows(
        streamed_df.drop("fetch_id"), collection.extract_raw_results(spark, sample_dir)
    )


def test_history_upsert(spark, sample_dir, run_with_a_stop):
    streamed_df = run_with_a_stop(
        streams.watch_horse_pages, ["page_fetches"], (AppendTable, "append")
    )
    raw_df = collection.extract_raw_history(spark, sample_dir)
    assert_same_rows(
        streamed_df.drop("fetch_id"),
        clean_raw_history(raw_df, Codebook.default(), keep=["row_idx"]),
    )


def test_fetch_monitor(spark, sample_dir, run_with_a_stop):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        streamed_df = run_with_a_stop(streams.watch_crawl, ["page_fetches"])
    assert_matches_sql(streamed_df, sample_dir, sql.build_query("hourly_fetches"))


def test_running_stream_processes_new_files(spark, tmp_path):
    def wait_for_batches(n):
        deadline = time.monotonic() + 120
        while (
            len(list(tmp_path.glob("out/fetch_monitor/checkpoint/commits/[0-9]*"))) < n
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    for fetch_id in (1, 2):
        write_input_batch(
            tmp_path,
            "page_fetches",
            [build_fetch_record(fetch_id, "horse", "k", 0, "abc")],
        )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.watch_crawl, spark, tmp_path, tmp_path / "out", "1 second", 1
        )
        try:
            wait_for_batches(2)
            late_file = write_input_batch(
                tmp_path / "elsewhere",
                "page_fetches",
                [build_fetch_record(3, "horse", "k", 59, "")],
            )
            late_file.rename(tmp_path / "inbox" / "page_fetches" / late_file.name)
            wait_for_batches(3)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(future.result().drop("hour_start")) == [("horse", 3, 1, 6)]


def test_running_form(sample_dir, run_with_a_stop):
    streamed_df = run_with_a_stop(streams.watch_runs, ["horse_runs"])
    assert not streamed_df.filter("n_runs > 2000").isEmpty()
    assert_matches_sql(streamed_df, sample_dir, sql.build_query("current_form"))


def test_training_population(sample_dir, run_with_a_stop):
    streamed_df = run_with_a_stop(
        streams.watch_results, ["race_results", "race_headers"]
    )
    assert_matches_sql(streamed_df, sample_dir, sql.build_query("labelled_population"))


def test_card_features(spark, sample_dir, run_with_a_stop):
    log_rows = collect_rows(
        run_with_a_stop(streams.watch_cards, ["race_cards"], (AppendTable, "append"))
    )
    assert max(Counter((row[0], row[2], row[4]) for row in log_rows).values()) == 1
    latest_fetch_ids = {
        row[3]: row[0] for row in sorted(log_rows, key=lambda row: (row[1], row[0]))
    }
    live_card_rows = [row[2:] for row in log_rows if latest_fetch_ids[row[3]] == row[0]]
    assert len(log_rows) > len(live_card_rows)
    assert_same_rows(race_day.prediction_features(spark, sample_dir), live_card_rows)


def test_race_day_board(spark, sample_dir, run_with_a_stop, model_dir):
    board_df = run_with_a_stop(
        streams.watch_race_day, ["race_cards"], model_dir=model_dir
    )
    ranked_df = win_model.ranked_prediction(spark, sample_dir, model_dir=model_dir)
    assert_same_rows(board_df.drop("fetch_id"), ranked_df)


def test_only_newer_complete_cards_update_board(spark, tmp_path, model_dir):
    entries = [{"horse_id": "1"}, {"horse_id": "2"}]
    write_tables(tmp_path, race_entries=entries, horse_runs_refresh=[])

    def ingest_and_get_board(*cards):
        write_input_batch(tmp_path, "race_cards", cards)
        board_df = streams.watch_race_day(spark, tmp_path, tmp_path / "out", model_dir)
        return sorted(collect_rows(board_df.select("fetch_id", "horse_id")))

    two_horse_page = build_card_page((1, 2.0), (2, 9.0))
    assert ingest_and_get_board(
        build_card_record(1, 10, two_horse_page),
        build_card_record(2, 20, build_card_page(line="")),
    ) == [(1, 1), (1, 2)]
    assert (
        ingest_and_get_board(build_card_record(3, 15, build_card_page((7, 1.1)))) == []
    )
    assert ingest_and_get_board(build_card_record(4, 12, two_horse_page)) == []
    rejected_df = spark.read.parquet(f"{tmp_path}/out/race_board/rejected")
    assert collect_rows(rejected_df.select("fetch_id", "problem")) == [
        (2, "no_surface")
    ]


@pytest.mark.parametrize(
    ("job", "kind", "page", "towards_precedence"),
    [
        (streams.watch_result_pages, "result", build_result_page((1, 1)), -1),
        (streams.watch_horse_pages, "horse", build_horse_page(("2023/01/05", 1)), 1),
    ],
    ids=["results", "histories"],
)
def test_page_without_rows_can_take_precedence(
    spark, tmp_path, job, kind, page, towards_precedence
):
    def ingest_and_get_fetch_ids(fetch_id, priority, content):
        record = build_fetch_record(
            fetch_id, kind, RACE_ID, priority * towards_precedence, content
        )
        path = write_input_batch(tmp_path, "page_fetches", [record])
        if fetch_id > 1:
            os.utime(path, (1e9, 1e9))
        return collect_rows(job(spark, tmp_path, tmp_path / "out").select("fetch_id"))

    assert ingest_and_get_fetch_ids(1, 0, page) == [(1,)]
    assert ingest_and_get_fetch_ids(2, 9, "") == [(1,)]
    assert ingest_and_get_fetch_ids(3, 5, "<h1>Error</h1>") == []
    assert ingest_and_get_fetch_ids(4, 3, page) == []
    assert job(spark, tmp_path, tmp_path / "out").isEmpty()
