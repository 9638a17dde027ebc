from __future__ import annotations

import math

import pytest

from formline.models.rank_class import NUMERIC_FEATURES, RankDataset, is_training
from formline.plans import rank_study, sql
from formline.plans.cleaning import clean_results_labelled
from tests.builders import write_tables
from tests.helpers import area_under_roc, assert_same_rows, connect_duckdb, read_rows


def test_stratified_split_and_undersampling_match_target_sizes(spark, large_sample_dir):
    dataset_pdf = rank_study.undersample_also_rans(spark, large_sample_dir).toPandas()
    finishers = (
        connect_duckdb(large_sample_dir)
        .sql(sql.build_query("clean_results_labelled"))
        .fetchall()
    )
    expected_classes = {
        row[0]: row[2] if row[2] in (1, 2, 3) else 4 for row in finishers
    }
    assert dict(zip(dataset_pdf.line_id, dataset_pdf.rank_class)) == expected_classes

    for _, class_pdf in dataset_pdf.sort_values("line_id").groupby("rank_class"):
        is_test = class_pdf.split == "test"
        assert is_test.sum() == (3 * len(class_pdf) + 5) // 10
        assert 0.25 < is_test.iloc[: len(class_pdf) // 2].mean() < 0.35

    train_pdf = dataset_pdf[dataset_pdf.split == "train"].sort_values("line_id")
    also_ran_sampled = train_pdf[train_pdf.rank_class == 4].kept
    assert not dataset_pdf[dataset_pdf.split == "test"].kept.any()
    assert train_pdf[train_pdf.rank_class < 4].kept.all()
    assert also_ran_sampled.sum() == (train_pdf.rank_class == 1).sum()
    assert (
        0.4
        < also_ran_sampled.iloc[: len(also_ran_sampled) // 2].sum()
        / also_ran_sampled.sum()
        < 0.6
    )


def test_plain_model_meets_accuracy_and_auc_thresholds(
    spark, large_sample_dir, tmp_path
):
    scored_pdf = rank_study.rank_class_model(
        spark, large_sample_dir, tmp_path
    ).toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    accuracy = (test_pdf.pred == test_pdf.rank_class).mean()
    assert accuracy >= (test_pdf.rank_class == 4).mean() - 0.02
    assert area_under_roc(test_pdf.rank_class == 1, test_pdf.p_win) >= 0.70
    report = read_rows(tmp_path / "rank_class_accuracy.parquet")
    assert {row["split"]: row["accuracy"] for row in report}["test"] == pytest.approx(
        accuracy
    )
    assert read_rows(tmp_path / "rank_class_fit.parquet")[0]["converged"]


def test_non_convergence_is_reported(spark, sample_dir, tmp_path, caplog):
    rank_study.rank_class_model(spark, sample_dir, tmp_path, max_iterations=2)
    report = read_rows(tmp_path / "rank_class_fit.parquet")
    assert report == [{"penalty": 0.01, "iterations": 2, "converged": False}]
    assert "did not converge" in caplog.text


def test_penalty_tuning_excludes_test_rows(spark, sample_dir, monkeypatch):
    dataset = RankDataset.prepare(clean_results_labelled(spark, sample_dir))
    tuning_df = dataset.for_validation().rows
    assert_same_rows(
        tuning_df.select("line_id"), dataset.rows.where(is_training()).select("line_id")
    )
    monkeypatch.setattr(RankDataset, "prepare", lambda _: dataset)
    low_penalty, high_penalty = rank_study.rank_class_penalties(
        spark, sample_dir, [0.01, 100.0]
    ).collect()
    assert (
        low_penalty.converged
        and low_penalty.validation_log_loss < high_penalty.validation_log_loss
    )


def test_balanced_model_predicts_every_class(spark, large_sample_dir, tmp_path):
    scored_pdf = rank_study.rank_class_model_balanced(
        spark, large_sample_dir, tmp_path
    ).toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert set(test_pdf.pred) == {1, 2, 3, 4}
    assert (test_pdf.pred == test_pdf.rank_class).groupby(
        test_pdf.rank_class
    ).mean().mean() >= 0.30
    count_rows = read_rows(tmp_path / "balanced_class_counts.parquet")
    class_counts = {row["rank_class"]: row["count"] for row in count_rows}
    assert class_counts[4] == class_counts[1]


def test_class_balancing_improves_winner_recall(spark, sample_dir):
    confusion_pdf = rank_study.rank_class_evaluation(spark, sample_dir).toPandas()
    assert len(confusion_pdf) == 64
    class_totals = confusion_pdf.groupby(["model", "split", "actual"]).n_rows.transform(
        "sum"
    )
    assert (class_totals == confusion_pdf.n_actual).all()
    for _, matrix_pdf in confusion_pdf.groupby(["model", "split"]):
        n_correct = matrix_pdf[matrix_pdf.pred == matrix_pdf.actual].n_rows.sum()
        assert set(matrix_pdf.accuracy) == {n_correct / matrix_pdf.n_rows.sum()}
    true_positives = (
        confusion_pdf.query("split == 'test' and pred == 1 and actual == 1")
        .set_index("model")
        .n_rows
    )
    assert true_positives["balanced"] > true_positives["plain"]


def test_coefficients_are_named_and_ordered(spark, tmp_path):
    """One jockey always wins. Also-rans have unique jockeys, most of them unseen in training."""
    rows = [
        {
            "finish": str(i % 10 + 1),
            "popularity": str(i % 10 + i % 3),
            "jockey_name": (
                ["ace", "second", None][i % 10] if i % 10 < 3 else f"other{i}"
            ),
        }
        for i in range(300)
    ]
    data_dir = write_tables(
        tmp_path, race_results=[*rows, {"jockey_name": "unweighed", "impost": ""}]
    )
    ranked_rows = (
        rank_study.rank_class_coefficients(spark, data_dir)
        .orderBy("position")
        .collect()
    )
    coefficients = {row.feature: row.coefficient for row in ranked_rows}

    jockey_features = {
        f"jockey_name_{row['jockey_name']}" for row in rows if row["jockey_name"]
    }
    assert set(coefficients) == {*NUMERIC_FEATURES, *jockey_features, "sex_牡"}
    assert ranked_rows == sorted(
        ranked_rows, key=lambda row: (row.coefficient, row.feature)
    )
    assert [row.position for row in ranked_rows] == list(range(1, len(ranked_rows) + 1))
    assert (
        ranked_rows[-1].feature == "jockey_name_ace" and coefficients["popularity"] < 0
    )
    assert all(map(math.isfinite, coefficients.values()))
    assert sum(coefficients[name] == 0 for name in jockey_features) == 210 - 21


@pytest.mark.parametrize("finishes", [[], ["1"], ["2", "2"], ["7", "8", "9"]])
def test_evaluation_handles_insufficient_training_data(spark, tmp_path, finishes):
    data_dir = write_tables(
        tmp_path, race_results=[{"finish": finish} for finish in finishes]
    )
    confusion_pdf = rank_study.rank_class_evaluation(spark, data_dir).toPandas()
    assert len(confusion_pdf) == 64 and confusion_pdf.n_rows.sum() == 2 * len(finishes)
