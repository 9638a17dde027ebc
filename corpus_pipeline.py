"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
preserve their input columns regardless of name, and handle null text, duplicate rows and empty
tables as documented by their operators. Rows with the same ``doc_id`` are kept or dropped together.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from formline.llm import decontamination, jaccard, line_dedup, mixing, quality
from formline.llm.frames import read_table, unused_name
from formline.llm.queries import plan_standard_mix
from formline.session import build_session
from formline.sources.outputs import Outputs


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail.

    Null and empty documents always fail.
    """
    return quality.drop_low_quality_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line only in the first document that contains it, and recompute ``n_chars``.

    No documents are dropped, even if all of their lines are removed.
    """
    temp_names = {
        name: unused_name(docs, f"own_{name}") for name in ("n_lines", "n_dropped")
    }
    deduped_df = line_dedup.deduplicate_lines(docs.withColumnsRenamed(temp_names)).drop(
        *temp_names
    )
    return deduped_df.toDF(*docs.columns).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words form one cluster."""
    return jaccard.drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy, numbered by ``copy_no``. Texts with no words are dropped."""
    return mixing.apply_mix(docs, plan_standard_mix(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage's output is written to ``STAGE.parquet`` in ``out_dir`` (a new shared directory by
    default) and read back as the input to the next stage.
    """
    outputs = Outputs(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        [docs] = outputs.save(**{name: stage(spark, docs, sf_dir)})
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="the folder for the stages' tables")
    parser.add_argument(
        "--master", help="such as local[8]; leave out under spark-submit"
    )
    args = parser.parse_args()
    run(build_session(args.master), args.data_dir, args.out_dir)


if __name__ == "__main__":
    main()
