from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import generate_text

# The corpus is synthetic and includes documents designed to exercise each pipeline stage.
QUESTION = generate_text("question", 14)
FOOTER = generate_text("footer", 60)
PLANTED_TEXTS = {
    100: "too short",
    101: None,
    102: f"{generate_text(102, 70)}\n{FOOTER}",
    103: f"{generate_text(103, 70)}\n{FOOTER}",
    104: generate_text(0, 200) + " indeed",
    105: f"{generate_text(105, 70)} {QUESTION}",
}
INTERNAL_COLUMNS = ["n_lines", "kept", "class_id", "contaminated", "copies"]
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(INTERNAL_COLUMNS, pa.string())
)


def write_corpus(folder, texts):
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": ["a", "b", None][doc_id % 3],
            "n_chars": len(text or ""),
        }
        | dict.fromkeys(INTERNAL_COLUMNS, "own")
        for doc_id, text in texts
    ]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), folder / "benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        *((n, generate_text(n, 200)) for n in range(60)),
        *PLANTED_TEXTS.items(),
        (105, PLANTED_TEXTS[105]),
    ]
    return folder, corpus_pipeline.run(
        spark, write_corpus(folder, texts), folder / "out"
    )


def test_each_stage_processes_previous_stage_output(finished):
    folder, _ = finished
    *filter_outputs, mixed_rows = (
        read_rows(folder / "out" / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    )
    ids_by_stage = [
        {*range(60), *PLANTED_TEXTS},
        *({row["doc_id"] for row in rows} for rows in filter_outputs),
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [
        {100, 101},
        set(),
        {104},
        {105},
    ]
    for row in (row for rows in filter_outputs for row in rows):
        assert list(row) == SCHEMA.names and row["n_chars"] == len(row["text"])
        assert {row[name] for name in INTERNAL_COLUMNS} == {"own"}
    texts = {row["doc_id"]: row["text"] for row in filter_outputs[-1]}
    assert (texts[102], texts[103]) == (PLANTED_TEXTS[102], generate_text(103, 70))

    n_words = sum(len(text.split()) for text in texts.values())
    assert all(row["text"] == texts[row["doc_id"]] for row in mixed_rows)
    for source, weight in {"a": 5, "b": 2, None: 1}.items():
        n_sampled_words = sum(
            len(row["text"].split()) for row in mixed_rows if row["source"] == source
        )
        assert n_sampled_words == pytest.approx(n_words * weight / 8, abs=100)


@pytest.mark.usefixtures("as_if_large", "vanishing_shuffles")
def test_output_is_deterministic_under_shuffle_loss_and_plan_changes(spark, finished):
    folder, expected_df = finished
    assert_same_rows(corpus_pipeline.run(spark, str(folder)), expected_df)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
