from __future__ import annotations

from formline import cli
from formline.llm import queries
from tests.helpers import read_rows


def test_cli_saves_report(spark, sample_dir, tmp_path):
    arguments = [
        "quality_verdicts",
        sample_dir,
        "--save-as",
        f"{tmp_path}/out",
        "--show",
        "0",
    ]
    cli.main(arguments, [queries])
    assert len(read_rows(tmp_path / "out")) == len(
        read_rows(f"{sample_dir}/documents.parquet")
    )
