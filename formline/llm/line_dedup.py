"""Incremental line-level deduplication across documents.

A line's key is the line with surrounding whitespace trimmed and ASCII letters lowercased. The first
document containing a key owns it and keeps all its lines with that key; those lines are removed
from every other document. Within a batch, the first document is the one with the smallest id.

Seen keys are stored as in a log-structured merge (LSM) tree: immutable runs of 128-bit key hashes,
identically bucketed and sorted. A batch's keys are shuffled once into those buckets and then
merge-joined against each run, so lookups never shuffle the runs. The remaining keys are written as
a new level 0 run, and a full level is compacted into a single run on the next level.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    left,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from formline.llm.frames import (
    WHITE_SPACE,
    ascii_lower,
    prepare_text_join,
    let,
    text_or_empty,
    unused_name,
)
from formline.operators.relational import split_at_cutoffs, union_all
from formline.sources import storage

MIN_KEY_LENGTH = 10

_HASH_COLUMNS = ["high", "low"]
_INDEX_SCHEMA = "high long, low long, doc_id long"


class LineIndex:
    """Persistent index of seen line keys, stored in ``folder``. Supports one writer at a time.

    ``buckets`` and ``min_key_length`` are fixed when the index is created. ``buckets`` limits
    lookup parallelism and defaults to the session's shuffle partitions. A level is compacted when
    it reaches ``fan_in`` runs, so write amplification is logarithmic.

    Each change is committed by renaming a versioned manifest into place, so an interrupted batch
    leaves the index unchanged. Compacted runs are deleted only by the instance that wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        min_key_length: int = MIN_KEY_LENGTH,
        buckets: int | None = None,
        fan_in: int = 3,
    ) -> None:
        if fan_in < 2:
            raise ValueError("A merge needs at least two runs")
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        self.fan_in = fan_in
        self._own_runs: set[str] = set()
        manifests = storage.glob(spark, f"{self.folder}/manifest-*.json")
        if manifests:
            self._state = json.loads(storage.read_text(spark, max(manifests)))
        else:
            self._state = {
                "version": 0,
                "min_key_length": min_key_length,
                "buckets": buckets
                or int(spark.conf.get("spark.sql.shuffle.partitions")),
                "levels": [[]],
            }

    @property
    def levels(self) -> list[list[str]]:
        """The names of the active runs, grouped by level."""
        return [list(runs) for runs in self._state["levels"]]

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return it deduplicated as described in :func:`deduplicate_lines`.

        Reprocessing a batch gives the same result, so an interrupted job is safe to retry.
        """
        lines = storage.materialize(line_hashes(docs, self._state["min_key_length"]))
        return remove_lines(docs, self.add(lines))

    def add(self, lines: DataFrame) -> DataFrame:
        """Index a batch of :func:`line_hashes` and return the line numbers to drop per text."""
        self.compact()
        batch_keys = self._bucketed(
            lines.groupBy(_HASH_COLUMNS).agg(F.min("doc_id").alias("doc_id"))
        )
        runs = [self._read(run) for level in reversed(self.levels) for run in level]
        new_run = self._write(reduce(_drop_keys_owned_by_other_docs, runs, batch_keys))
        duplicates = lines.join(
            self._read(new_run), [*_HASH_COLUMNS, "doc_id"], "left_anti"
        )
        removals = storage.materialize(
            duplicates.groupBy("doc_id", "text_hash").agg(
                collect_set("line_no").alias("line_nos")
            )
        )
        levels = self.levels
        levels[0].append(new_run)
        self._commit(levels)
        return removals

    def compact(self) -> None:
        """Merge each full level into a single run on the next level."""
        depth = 0
        while depth < len(levels := self.levels):
            if len(input_runs := levels[depth]) >= self.fan_in:
                paths = (f"{self.folder}/{name}" for name in input_runs)
                entries = self.spark.read.schema(_INDEX_SCHEMA).parquet(*paths)
                run = self._write(self._bucketed(entries).distinct())
                next_level = levels[depth + 1] if depth + 1 < len(levels) else []
                self._commit(
                    [*levels[:depth], [], [*next_level, run], *levels[depth + 2 :]]
                )
                for name in self._own_runs.intersection(input_runs):
                    storage.delete_folder(self.spark, f"{self.folder}/{name}")
            depth += 1

    def _bucketed(self, entries: DataFrame) -> DataFrame:
        return entries.repartition(self._state["buckets"], *_HASH_COLUMNS)

    # Spark reads bucketing metadata only from the catalog, so a run is registered as an external
    # table just while it is written or opened. Dropping the table leaves its files in place.
    def _write(self, entries: DataFrame) -> str:
        run = f"run_{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(self._state["buckets"], *_HASH_COLUMNS).sortBy(
            *_HASH_COLUMNS
        )
        writer.saveAsTable(run, "parquet", path=f"{self.folder}/{run}")
        self.spark.sql(f"DROP TABLE {run}")
        self._own_runs.add(run)
        return run

    def _read(self, run: str) -> DataFrame:
        table = f"run_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table} ({_INDEX_SCHEMA}) USING parquet "
            f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self._state['buckets']} BUCKETS "
            "LOCATION {location}",
            location=f"{self.folder}/{run}",
        )
        try:
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def _commit(self, levels: list[list[str]]) -> None:
        state = {**self._state, "version": self._state["version"] + 1, "levels": levels}
        tmp_path = f"{self.folder}/draft-{uuid.uuid4().hex}"
        storage.write_text(self.spark, tmp_path, json.dumps(state))
        storage.rename(
            self.spark, tmp_path, f"{self.folder}/manifest-{state['version']:010d}.json"
        )
        self._state = state


def _drop_keys_owned_by_other_docs(claims: DataFrame, run: DataFrame) -> DataFrame:
    seen = run.toDF("seen_high", "seen_low", "owner").hint("merge")
    same_key = (col("high") == col("seen_high")) & (col("low") == col("seen_low"))
    return claims.join(seen, same_key & (col("doc_id") != col("owner")), "left_anti")


def line_hashes(docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return one row of hashes per line whose key has at least ``min_key_length`` code points."""
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    numbered_lines = posexplode(split(ascii_lower(col("text")), "\n")).alias(
        "line_no", "line"
    )
    key = btrim("line", lit(WHITE_SPACE))
    return (
        texts.select("doc_id", "text_hash", numbered_lines)
        .filter(length(left(key, lit(min_key_length))) == min_key_length)
        .withColumns({"high": xxhash64(key), "low": xxhash64(lit("low"), key)})
        .drop("line")
    )


def remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the lines in ``removals`` from ``text`` and set ``n_lines`` and ``n_dropped``."""
    col_name = unused_name(docs, "loss")
    removal = col(col_name)
    removals = prepare_text_join(removals, 4 * size("line_nos")).select(
        struct("*").alias(col_name)
    )
    same_text = (col("doc_id") == removal.doc_id) & (
        xxhash64("text") == removal.text_hash
    )

    def rebuild_text(lines):
        kept_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), removal.line_nos
        )
        return array_join(
            transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    lines = split(text_or_empty(), "\n")
    updated_columns = {
        "text": when(removal.isNull(), col("text")).otherwise(let(lines, rebuild_text)),
        "n_lines": size(lines).cast("long"),
        "n_dropped": zeroifnull(array_size(removal.line_nos)).cast("long"),
    }
    return (
        docs.join(removals, same_text, "left")
        .withColumns(updated_columns)
        .drop(col_name)
    )


def deduplicate_lines(
    docs: DataFrame, *, n_batches: int = 4, min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Deduplicate lines using a new index, keeping each key only in its lowest-id document.

    Documents are processed in ``n_batches`` ascending id ranges, which bounds the shuffle size and
    does not affect the result. Every row is returned with its rewritten ``text``, ``n_lines`` (the
    original line count) and ``n_dropped``. Existing columns with those two names are overwritten.

    A null or empty text counts as one empty line and is unchanged. A text whose lines are all
    removed becomes empty. Rows with the same id count as one owner. Rows with a null id are
    neither indexed nor deduplicated.
    """
    spark = docs.sparkSession
    index = LineIndex(
        spark, storage.create_scratch_folder(spark), min_key_length=min_key_length
    )
    lines = storage.materialize(line_hashes(docs, min_key_length))
    percentiles = lit([(batch + 1) / n_batches for batch in range(n_batches)])
    cutoffs = docs.agg(percentile_approx("doc_id", percentiles, 100)).first()[0] or []
    batches = split_at_cutoffs(lines, "doc_id", sorted(set(cutoffs[:-1])))
    return remove_lines(docs, union_all([index.add(batch) for batch in batches]))
