from __future__ import annotations

import re
import threading
from collections import defaultdict
from dataclasses import replace
from datetime import date
from itertools import permutations, product
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, nullif, xxhash64

from formline.functions.codes import Codebook
from formline.models import win
from formline.models.config import BoostingConfig, ModelConfig, read_model_config
from formline.models.win import WinModel, loss_report, filter_split, with_time_split
from formline.plans import race_day, sql, streams, win_model
from tests.builders import write_tables
from tests.helpers import (
    area_under_roc,
    assert_same_rows,
    connect_duckdb,
    executed_plan,
    read_rows,
    collect_rows,
    settings,
)

TEST_START = date(2023, 10, 1)


def log_loss(scored_pdf):
    return -np.log(
        np.where(scored_pdf.target == 1, scored_pdf.pred, 1 - scored_pdf.pred)
    ).mean()


@pytest.fixture(scope="module")
def trained(spark, large_sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    held_out_pdf = win_model.train_win_model(
        spark, large_sample_dir, output_dir
    ).toPandas()
    return SimpleNamespace(
        folder=output_dir, model_dir=f"{output_dir}/win_model", held_out=held_out_pdf
    )


class TestTrainedModel:
    def test_held_out_auc_meets_threshold(self, trained):
        assert trained.held_out.pred.between(0, 1).all()
        assert (trained.held_out.target == (trained.held_out["rank"] == 1)).all()
        assert area_under_roc(trained.held_out.target, trained.held_out.pred) >= 0.72

    def test_log_loss_beats_baseline_and_is_unchanged_after_reload(
        self, spark, large_sample_dir, trained
    ):
        report_df = win_model.win_model_log_loss(
            spark, large_sample_dir, model_dir=trained.model_dir
        )
        assert_same_rows(
            report_df, spark.read.parquet(f"{trained.folder}/win_log_loss.parquet")
        )
        train, test = report_df.collect()
        assert (
            train.log_loss < train.base_log_loss and test.log_loss < test.base_log_loss
        )
        assert test.log_loss == pytest.approx(log_loss(trained.held_out))
        baseline_pdf = trained.held_out.assign(pred=train.n_winners / train.n_rows)
        assert test.base_log_loss == pytest.approx(log_loss(baseline_pdf))

    def test_top_feature_is_odds_or_popularity(self, spark, large_sample_dir, trained):
        importances_df = win_model.win_feature_importance(
            spark, large_sample_dir, trained.folder
        )
        assert_same_rows(
            importances_df,
            spark.read.parquet(f"{trained.folder}/win_importances.parquet"),
        )
        features, importances, positions = zip(*collect_rows(importances_df))
        assert features[0] in ("tansho_odds", "popularity")
        assert sum(importances) == pytest.approx(1) and positions == tuple(range(1, 28))

    def test_learning_curve_ends_at_held_out_log_loss(
        self, spark, large_sample_dir, trained
    ):
        job = win_model.win_model_learning_curve
        curve_pdf = job(spark, large_sample_dir, model_dir=trained.model_dir).toPandas()
        assert curve_pdf.train_log_loss.is_monotonic_decreasing
        assert curve_pdf.test_log_loss.iloc[-1] == pytest.approx(
            log_loss(trained.held_out)
        )

    def test_predictions_are_calibrated(self, spark, large_sample_dir, trained):
        sorted_pdf = trained.held_out.sort_values(["pred", "race_id", "horse_id"])
        deciles = sorted_pdf.groupby(
            10 * np.arange(len(sorted_pdf)) // len(sorted_pdf) + 1
        )
        expected = [
            (
                int(decile),
                len(rows),
                rows.pred.mean(),
                int(rows.target.sum()),
                rows.target.mean(),
            )
            for decile, rows in deciles
        ]
        job = win_model.win_model_calibration
        assert_same_rows(
            job(spark, large_sample_dir, model_dir=trained.model_dir), expected
        )
        assert all(
            abs(mean_pred - win_rate) <= 0.1
            for _, _, mean_pred, _, win_rate in expected
        )
        assert expected[-1][-1] >= 5 * expected[0][-1]

    def test_top_picks_have_expected_returns_and_hit_rate(
        self, spark, large_sample_dir, trained
    ):
        job = win_model.model_pick_returns
        picks_pdf = job(spark, large_sample_dir, model_dir=trained.model_dir).toPandas()
        sorted_pdf = trained.held_out.sort_values(
            ["pred", "horse_id"], ascending=[False, True]
        )
        expected_pdf = (
            sorted_pdf.groupby("race_id")
            .head(1)
            .set_index("race_id")
            .loc[picks_pdf.race_id]
        )
        assert list(picks_pdf.horse_id) == list(expected_pdf.horse_id)
        assert picks_pdf.n_runners.sum() == len(sorted_pdf)
        np.testing.assert_allclose(
            picks_pdf.returned,
            np.where(expected_pdf.target, 100 * expected_pdf.tansho_odds, 0),
        )
        assert picks_pdf.hit.mean() >= 0.22

    def test_box_bet_backtest_matches_brute_force(
        self, spark, large_sample_dir, trained
    ):
        payout_lookup = defaultdict(dict)
        payouts = (
            connect_duckdb(large_sample_dir)
            .sql(sql.build_query("clean_payouts"))
            .fetchall()
        )
        for race_id, bet_type, ticket, payout, _ in payouts:
            payout_lookup[race_id, bet_type][ticket] = payout
        horses_per_ticket = {
            "単勝": 1,
            "複勝": 1,
            "馬連": 2,
            "ワイド": 2,
            "馬単": 2,
            "三連複": 3,
            "三連単": 3,
        }
        runners_pdf = trained.held_out.dropna(subset="umaban")
        totals = defaultdict(int)
        for strategy, sort_column in (("model", "pred"), ("market", "popularity")):
            sorted_pdf = runners_pdf.sort_values(
                [sort_column, "umaban"], ascending=[strategy == "market", True]
            )
            for race_id, horse_numbers in sorted_pdf.groupby("race_id").umaban:
                for (bet_type, n), box_size in product(
                    horses_per_ticket.items(), (1, 2, 4)
                ):
                    tickets = {
                        (
                            "→".join(map(str, ticket))
                            if bet_type[-1] == "単"
                            else "-".join(map(str, sorted(ticket)))
                        )
                        for ticket in permutations(
                            list(dict.fromkeys(map(int, horse_numbers)))[:box_size], n
                        )
                    }
                    winnings = [
                        payout
                        for ticket, payout in payout_lookup[race_id, bet_type].items()
                        if ticket in tickets
                    ]
                    if tickets and payout_lookup[race_id, bet_type]:
                        totals[strategy, bet_type, box_size] += np.array(
                            [1, len(tickets), len(winnings), sum(winnings)]
                        )
        expected = [
            (*key, *sums.tolist(), sums[3] / sums[1] / 100)
            for key, sums in totals.items()
        ]
        scores_path = trained.folder / "win_scores.parquet"
        assert_same_rows(
            win_model.box_bet_backtest(spark, large_sample_dir, (1, 2, 4), scores_path),
            expected,
        )
        assert totals["model", "単勝", 1][2] >= 0.2 * totals["model", "単勝", 1][1]

    def test_ranks_favourites_above_outsiders(
        self, spark, large_sample_dir, trained, monkeypatch
    ):
        monkeypatch.delattr(WinModel, "fit")
        job = win_model.ranked_prediction
        ranked_pdf = job(
            spark, large_sample_dir, model_dir=trained.model_dir
        ).toPandas()
        sorted_pdf = ranked_pdf.sort_values(
            ["pred", "horse_id"], ascending=[False, True]
        )
        assert (
            sorted_pdf.position
            == sorted_pdf.groupby(["date", "race_id"]).cumcount() + 1
        ).all()
        assert (
            ranked_pdf.tansho_odds.isna().any() and ranked_pdf.pred.between(0, 1).all()
        )
        favourites = ranked_pdf[ranked_pdf.popularity == 1]
        outsiders = ranked_pdf[ranked_pdf.popularity >= 6]
        assert favourites.pred.mean() >= 2 * outsiders.pred.mean()


def test_held_out_labels_do_not_leak_into_training(
    spark, sample_dir, few_trees, tmp_path
):
    split_rows = (
        connect_duckdb(sample_dir).sql(sql.build_query("time_split")).fetchall()
    )
    test_race_ids = {
        str(race_id) for race_id, _, day, *_ in split_rows if day >= TEST_START
    }
    modified_results = [
        row | {"finish": "1"} if row["race_id"] in test_race_ids else row
        for row in reversed(read_rows(f"{sample_dir}/race_results.parquet"))
    ]
    other_table_names = ("race_headers", "horse_runs", "code_labels")
    unchanged_tables = {
        name: read_rows(f"{sample_dir}/{name}.parquet") for name in other_table_names
    }
    modified_dir = write_tables(
        tmp_path, race_results=modified_results, **unchanged_tables
    )

    def train_and_score(data_dir):
        held_out_df = win_model.train_win_model(spark, data_dir, config_path=few_trees)
        return set(collect_rows(held_out_df.select("race_id", "horse_id", "pred")))

    assert train_and_score(sample_dir) <= train_and_score(modified_dir)


def test_predictions_are_independent_of_parallelism(spark, monkeypatch):
    signal = xxhash64("id")
    random_draw = xxhash64("id", lit(1))
    train_df = spark.range(25_000).select(
        col("id").alias("race_id"),
        lit(1).alias("horse_id"),
        signal.alias("chance"),
        F.hash("id").alias("noise"),
        (random_draw < signal).cast("int").alias("target"),
    )

    def train_and_score(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        monkeypatch.setattr(win, "_SMALL_TASKS", parallelism)
        with settings(spark, {"spark.sql.shuffle.partitions": parallelism}):
            config = ModelConfig(("chance", "noise"), BoostingConfig(trees=3))
            model = WinModel.fit(train_df.repartition(parallelism), config)
        return model.score(train_df).select("race_id", "pred")

    assert_same_rows(train_and_score(2), train_and_score(4))


def test_training_task_count_scales_with_row_count():
    row_counts = (1, 45_000, 500_000, 5_000_000, 25_000_000)
    assert [win._choose_training_task_count(n) for n in row_counts] == [
        1,
        5,
        12,
        12,
        36,
    ]


def test_scoring_does_not_train_implicitly(spark, sample_dir, few_trees, tmp_path):
    for job in (win_model.ranked_prediction, streams.watch_race_day):
        with pytest.raises(FileNotFoundError, match="no completely saved win model"):
            job(spark, sample_dir, tmp_path)
    ranked_df = win_model.train_and_rank(
        spark, sample_dir, tmp_path, config_path=few_trees
    )
    assert not ranked_df.isEmpty()
    assert WinModel.is_saved(spark, f"{tmp_path}/win_model")


def test_walk_forward_trains_only_on_earlier_races(
    spark, sample_dir, few_trees, tmp_path
):
    job = win_model.win_model_walk_forward
    scored_pdf = job(spark, sample_dir, tmp_path, config_path=few_trees).toPandas()
    days = [
        row[2]
        for row in connect_duckdb(sample_dir)
        .sql(sql.build_query("time_split"))
        .fetchall()
    ]
    fold_starts = [TEST_START, date(2024, 1, 1), date(2024, 4, 1)]
    assert sorted(scored_pdf.date) == sorted(day for day in days if day >= TEST_START)
    assert list(scored_pdf.fold_start) == [
        max(s for s in fold_starts if s <= day) for day in scored_pdf.date
    ]
    assert area_under_roc(scored_pdf.target, scored_pdf.pred) >= 0.62

    losses_by_fold = {
        row["fold_start"]: row for row in read_rows(tmp_path / "fold_log_loss.parquet")
    }
    for start, fold_pdf in scored_pdf.groupby("fold_start"):
        assert set(fold_pdf.n_train) == {sum(day < start for day in days)}
        assert losses_by_fold[start]["log_loss"] == pytest.approx(log_loss(fold_pdf))
        assert WinModel.is_saved(spark, f"{tmp_path}/win_model_{start}")


def test_tuning_saves_best_hyperparameters(spark, sample_dir, tmp_path):
    trials = win_model.win_model_tuning(
        spark, sample_dir, tmp_path, depths=[1], step_sizes=[0.001, 0.3]
    ).collect()
    (best_trial,) = [trial for trial in trials if trial.is_best]
    assert best_trial == min(trials, key=lambda trial: trial.validation_log_loss)
    saved_config = WinModel.load(spark, f"{tmp_path}/win_model").config.boosting
    assert (saved_config.depth, saved_config.step_size, saved_config.trees) == (
        1,
        0.3,
        best_trial.trees,
    )
    assert best_trial.trees > 10


def test_feature_drift_reports_training_and_serving_statistics(spark, sample_dir):
    features = connect_duckdb(sample_dir).sql(sql.build_query("training_features"))
    feature_rows = [dict(zip(features.columns, row)) for row in features.fetchall()]
    datasets = {
        "train": [row for row in feature_rows if row["date"] < TEST_START],
        "serve": race_day.prediction_features(spark, sample_dir).collect(),
    }
    expected = []
    for name in read_model_config(spark).features:
        train_values = [
            round(row[name], 6) for row in datasets["train"] if row[name] is not None
        ]
        train_min, train_max = min(train_values), max(train_values)
        for dataset, rows in datasets.items():
            values = [float(row[name]) for row in rows if row[name] is not None]
            n_out_of_range = sum(
                not train_min <= round(value, 6) <= train_max for value in values
            )
            expected.append(
                (dataset, name, len(rows), len(rows) - len(values))
                + (np.mean(values), min(values), max(values), n_out_of_range)
            )
    assert_same_rows(win_model.train_serve_feature_drift(spark, sample_dir), expected)


class TestSmallModels:
    CONFIG = ModelConfig(
        ("noise", "signal"),
        BoostingConfig(trees=2, depth=2, min_leaf_rows=1),
        Codebook.default(),
    )

    @pytest.fixture
    def rows(self, spark):
        """Build training data in which a runner wins if and only if its signal is null."""
        df = spark.range(0, 200, 1, 1).select(
            col("id").alias("race_id"),
            lit(1).alias("horse_id"),
            lit(date(2023, 1, 1)).alias("date"),
            (col("id") % 4 + 1).alias("rank"),
            F.hash("id").alias("noise"),
            nullif(col("id") % 4, lit(0)).alias("signal"),
        )
        return with_time_split(df, "2023-10-01")

    def test_learns_from_missing_values(self, spark, rows, tmp_path):
        model = WinModel.fit(rows, self.CONFIG)
        assert model.score(rows).where("(pred > 0.5) != (target = 1)").isEmpty()
        assert model.importances(spark).first().feature == "signal"

        model.save(spark, str(tmp_path))
        assert_same_rows(
            WinModel.load(spark, str(tmp_path)).score(rows), model.score(rows)
        )
        assert WinModel.load(spark, str(tmp_path), self.CONFIG).config == self.CONFIG
        with pytest.raises(ValueError, match="was fitted on"):
            WinModel.load(spark, str(tmp_path), ModelConfig(("signal", "noise")))
        with pytest.raises(ValueError, match="other label dictionaries"):
            WinModel.load(
                spark, str(tmp_path), replace(self.CONFIG, codebook=Codebook({}))
            )
        with pytest.raises(ValueError, match="lacks the columns: signal"):
            model.score(rows.drop("signal"))

    def test_each_fold_is_scored_once(self, spark, rows, tmp_path, monkeypatch):
        features_df = rows.withColumn(
            "date", date_add("date", (2 * col("race_id")).cast("int"))
        )
        monkeypatch.setattr(win_model.Inputs, "features", lambda _: features_df)
        monkeypatch.setattr(win_model.Inputs, "model_config", lambda *_: self.CONFIG)
        scored_df = win_model.win_model_walk_forward(spark, tmp_path)
        assert scored_df.count() == features_df.where(col("date") >= TEST_START).count()
        assert "UDF" not in executed_plan(scored_df)

    def test_empty_training_set_predicts_probability_one_half(self, spark, rows):
        test_only_df = with_time_split(rows, "2023-01-01")
        model = WinModel.fit(filter_split(test_only_df, "train"), self.CONFIG)
        scored_df = model.score(test_only_df)
        assert collect_rows(scored_df.select("pred").distinct()) == [(0.5,)]
        assert collect_rows(loss_report(scored_df)) == [
            ("train", 0, 0, None, None),
            ("test", 200, 50, None, None),
        ]
        assert collect_rows(model.importances(spark)) == [
            ("noise", 0.0, 1),
            ("signal", 0.0, 2),
        ]

    def test_tuning_trials_reuse_bin_edges(self, spark, rows, tmp_path, monkeypatch):
        calls = []
        original_quantile_edges = win.quantile_edges

        def spy_quantile_edges(*args):
            calls.append(args)
            return original_quantile_edges(*args)

        monkeypatch.setattr(win, "quantile_edges", spy_quantile_edges)
        features_df = rows.withColumns(
            dict.fromkeys(("tansho_odds", "popularity", "umaban"), lit(1))
        )
        monkeypatch.setattr(win_model.Inputs, "features", lambda _: features_df)
        monkeypatch.setattr(win_model.Inputs, "model_config", lambda *_: self.CONFIG)
        assert win_model.win_model_tuning(spark, tmp_path).count() == 4
        assert len(calls) == 2
        with pytest.raises(ValueError, match="other features or bins"):
            WinModel.fit(
                win.TrainingSet.of(rows, self.CONFIG), ModelConfig(("signal",))
            )


def test_model_config_requires_only_features(spark, tmp_path):
    path = tmp_path / "config.yaml"
    path.write_text("features:\n  - age\n  - sex\n")
    assert read_model_config(spark, path) == ModelConfig(("age", "sex"))
    assert read_model_config(spark).boosting == BoostingConfig()
    path.write_text("features: [age, age]")
    with pytest.raises(ValueError, match="different column names"):
        read_model_config(spark, path)


def test_binning_many_features_stays_within_jit_method_size_limit(spark, capsys):
    edges = {f"input_{n}": [0.0, 1.0, 5.0] for n in range(40)}
    values = [None, float("nan"), float("inf"), -3.0, 0.5, 1.0, 9.0]
    df = spark.createDataFrame([(value,) * len(edges) for value in values], list(edges))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        binned_df = win._with_bin_vector(df, edges).select("features")
        binned_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert all(int(size) <= 8_000 for size in method_sizes)
    assert [set(row.features) for row in binned_df.collect()] == [
        {n} for n in (0, 0, 0, 1, 1, 2, 3)
    ]


def test_prediction_features_are_built_concurrently_with_training(
    spark, tmp_path, monkeypatch
):
    barrier = threading.Barrier(2, timeout=10)
    saved_models = []

    def fake_train_win_model(*_):
        barrier.wait()
        saved_models.append("model")

    def fake_prediction_features(*_):
        barrier.wait()
        return "rows"

    monkeypatch.setattr(win_model, "train_win_model", fake_train_win_model)
    monkeypatch.setattr(win_model, "prediction_features", fake_prediction_features)
    monkeypatch.setattr(win_model, "saved_model", lambda *_: saved_models.pop())
    monkeypatch.setattr(win_model, "ranking", lambda *args: args)
    assert win_model.train_and_rank(spark, tmp_path, tmp_path) == ("model", "rows")
