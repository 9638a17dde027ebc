"""Racing tables that are updated incrementally instead of being rebuilt.

A batch is identified by a digest of its rows, not by name. Loads are idempotent: an interrupted
batch can be retried, replaying a completed batch is a no-op, and new rows are always applied.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from formline.functions.codes import Codebook
from formline.functions.text import to_long
from formline.operators.relational import (
    create_empty_df,
    first_matching_label,
    union_all,
)
from formline.operators.skew import adaptive_skew_join
from formline.racing import form
from formline.racing.cleaning import (
    clean_raw_history,
    clean_raw_race_info,
    clean_raw_results,
)
from formline.schemas import (
    DATE,
    DOUBLE,
    HISTORY,
    INT,
    LONG,
    RESULTS,
    RUN_KEY,
    RUNNER_KEY,
    TEXT,
    TIMESTAMP,
    extend_schema,
    schema,
)
from formline.session import run_concurrently
from formline.sources.loads import AppendTable, KeyedTable
from formline.sources.storage import content_digest, materialize


def _with_last_load_status(
    table: KeyedTable, status_col: str, default_status: str
) -> DataFrame:
    """Read the table, using ``default_status`` for rows that the last load did not write."""
    from_last_load = col("load").isin(table.loads()[-1:])
    status = when(from_last_load, col(status_col)).otherwise(default_status)
    return table.read(with_load=True).withColumn(status_col, status).drop("load")


def _exclude_stored_rows(table: AppendTable | KeyedTable, df: DataFrame) -> DataFrame:
    """Subtract the table's rows from ``df``, respecting duplicate counts (``EXCEPT ALL``)."""
    df = df.select(table.schema.names)
    return df.exceptAll(table.read(only=df)) if table.loads() else df


class HistoryStore:
    """Cleaned run history in which a re-scraped page replaces all of that horse's runs."""

    def __init__(self, spark: SparkSession, path: str, codebook: Codebook) -> None:
        self._table = KeyedTable(
            spark, path, extend_schema(HISTORY, origin=TEXT), ["horse_id"]
        )
        self._codebook = codebook

    def is_new(self) -> bool:
        return not self._table.loads()

    def merge(self, origin: str, raw_runs: DataFrame) -> None:
        """Replace the runs of every horse in ``raw_runs``, even one with no finished runs."""
        runs = clean_raw_history(raw_runs, self._codebook).dropna(subset="horse_id")
        horse_ids = (
            raw_runs.select(to_long("horse_id").alias("horse_id")).dropna().distinct()
        )
        self._table.replace(
            self._table.name_for(origin, content_digest(raw_runs)),
            runs.withColumn("origin", lit(origin)),
            receipts=None if self.is_new() else horse_ids,
        )

    def read(self) -> DataFrame:
        """Return all runs, each with the ``origin`` it was merged under."""
        return self._table.read()


class RunnerStore:
    """One cleaned result per race and horse.

    Rows are never deleted, so a truncated page cannot remove runners.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, extend_schema(RESULTS, action=TEXT), RUNNER_KEY
        )

    def is_new(self) -> bool:
        return not self._table.loads()

    def upsert(self, runners: DataFrame) -> None:
        """Insert new runners and update changed ones, using a null-safe comparison."""
        row_struct = struct(*RESULTS.names)
        action = first_matching_label(
            {"inserted": isnull("stored"), "updated": row_struct != col("stored")}
        )
        incoming = materialize(runners.select(RESULTS.names))
        stored = self._table.read(only=incoming).select(
            *RUNNER_KEY, row_struct.alias("stored")
        )
        joined = incoming.join(stored, RUNNER_KEY, "left").withColumn("action", action)
        load_id = self._table.name_for("results", content_digest(incoming))
        self._table.replace(load_id, joined.dropna(subset="action"))

    def read(self) -> DataFrame:
        """Return all runners with the last load's ``action``: inserted, updated or unchanged."""
        return _with_last_load_status(self._table, "action", "unchanged")


class FormStore:
    """Form features for every runner, recomputed only for the horses affected by a batch.

    A horse is affected by a new run, a new result, or a late-arriving header for one of its races.
    Rows that are already stored are skipped, so batches may overlap. A run counts as a duplicate
    only if its ``scraped_at`` also matches.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        start_schema = schema(race_id=LONG, horse_id=LONG)
        run_schema = schema(
            horse_id=LONG, date=DATE, rank=INT, prize=DOUBLE, scraped_at=TIMESTAMP
        )
        form_schema = extend_schema(
            start_schema, date=DATE, **form.FORM_COLUMNS, change=TEXT
        )
        self._starts = AppendTable(spark, f"{path}/starts", start_schema, ["horse_id"])
        self._fields = AppendTable(spark, f"{path}/fields", start_schema, ["race_id"])
        self._races = KeyedTable(
            spark, f"{path}/races", schema(race_id=LONG, date=DATE), ["race_id"]
        )
        self._runs = AppendTable(spark, f"{path}/runs", run_schema, ["horse_id"])
        self._form = KeyedTable(spark, f"{path}/form", form_schema, ["horse_id"])

    def apply(
        self, raw_results: DataFrame, raw_headers: DataFrame, raw_runs: DataFrame
    ) -> None:
        """Clean and store the batch's new rows, then recompute form for the affected horses."""
        load_id = content_digest(raw_results, raw_headers, raw_runs)
        if load_id in self._form.loads():
            return
        starts = clean_raw_results(raw_results).select(RUNNER_KEY).dropna().distinct()
        runs = clean_raw_history(raw_runs, keep=["scraped_at"]).dropna(subset=RUN_KEY)

        def append_starts() -> None:
            self._fields.append(load_id, _exclude_stored_rows(self._fields, starts))
            self._starts.append(load_id, self._unsettled(self._fields, self._starts))

        run_concurrently(
            self._spark,
            append_starts,
            lambda: self._races.replace(
                load_id,
                _exclude_stored_rows(self._races, clean_raw_race_info(raw_headers)),
            ),
            lambda: self._runs.append(load_id, _exclude_stored_rows(self._runs, runs)),
        )
        if self._form.loads():
            self._update_form(load_id)
        else:
            initial_form = self._form_of(
                self._starts.read(), self._races.read(), self._runs.read()
            )
            self._form.replace(load_id, initial_form.withColumn("change", lit("added")))

    def read(self) -> DataFrame:
        """Return all form rows with the last load's ``change``: added, revised or kept."""
        return _with_last_load_status(self._form, "change", "kept")

    @staticmethod
    def _form_of(starts: DataFrame, races: DataFrame, runs: DataFrame) -> DataFrame:
        return form.horse_form(form.with_race_info(starts.distinct(), races), runs)

    @staticmethod
    def _unsettled(
        source: AppendTable | KeyedTable, target: AppendTable | KeyedTable
    ) -> DataFrame:
        """Return rows loaded since ``target`` last caught up, including interrupted batches."""
        applied = set(target.loads())
        pending = takewhile(
            lambda load_id: load_id not in applied, reversed(source.loads())
        )
        return union_all(
            [
                create_empty_df(source.spark, source.schema),
                *map(source.read_load, pending),
            ]
        )

    def _affected_horses(self) -> DataFrame:
        """Return the horses to recompute, each with the date of its earliest new run."""
        changes = [
            self._unsettled(self._runs, self._form),
            self._unsettled(self._starts, self._form),
            self._fields.read(only=self._unsettled(self._races, self._form)),
        ]
        return (
            union_all(changes)
            .groupBy("horse_id")
            .agg(F.min("date").alias("first_new_run"))
        )

    def _update_form(self, load_id: str) -> None:
        horses = materialize(self._affected_horses())
        starts = self._starts.read(only=horses)
        new_form = self._form_of(
            starts, self._races.read(only=starts), self._runs.read(only=horses)
        )
        stored = self._form.read(only=horses).select(
            *RUNNER_KEY, col("date").alias("old_date")
        )
        date_changed = col("old_date") != col("date")
        change = first_matching_label(
            {
                "added": isnull("old_date"),
                "revised": (col("first_new_run") < col("date")) | date_changed,
                "kept": lit(True),
            }
        )
        joined = adaptive_skew_join(
            new_form.join(stored, RUNNER_KEY, "left"), horses, ["horse_id"]
        )
        self._form.replace(
            load_id, joined.withColumn("change", change), receipts=horses
        )
