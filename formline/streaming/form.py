"""Streaming jobs that build per-horse running form and labelled training rows from raw data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    lit,
    reverse,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from formline.operators.ranking import top_n_per_group
from formline.operators.relational import union_all, union_labelled
from formline.racing import form
from formline.racing.cleaning import (
    clean_raw_history,
    clean_raw_race_info,
    clean_raw_results,
)
from formline.racing.form import FORM_HORIZONS, FORM_NAME, FORM_VALUES, RUN_ORDER
from formline.schemas import DATE, DOUBLE, INT, LONG, RUN_KEY, RUNNER_KEY, schema
from formline.session import run_concurrently
from formline.sources.loads import KeyedTable
from formline.sources.storage import materialize
from formline.streaming.inbox import Inbox, run_batches


def _mean_of_latest(field: str, n: int) -> Column:
    # Sum from oldest to newest so the floating-point result exactly matches the batch job.
    values = reverse(F.slice(f"recent.{field}", 1, n))
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / size(values)


def maintain_running_form(
    spark: SparkSession,
    inbox: Inbox,
    out_dir: str,
    horizons: Sequence[int] = FORM_HORIZONS,
    every: str | None = None,
) -> DataFrame:
    """Maintain each horse's current form from history rows that may arrive out of order.

    Each horse's row stores its run count and only the latest ``max(horizons)`` runs, since an
    older run can never re-enter that window. Writes to ``out_dir/running_form``.
    """
    folder = f"{out_dir}/running_form"
    max_horizon = max(horizons)
    means = {
        FORM_NAME.format(value=field, n=n): _mean_of_latest(field, n)
        for n in horizons
        for field in FORM_VALUES
    }
    table_schema = schema(
        horse_id=LONG,
        n_runs=LONG,
        last_date=DATE,
        **dict.fromkeys(means, DOUBLE),
        recent=ArrayType(schema(date=DATE, rank=INT, prize=DOUBLE)),
    )
    table = KeyedTable(spark, f"{folder}/table", table_schema, ["horse_id"])

    def process_batch(load_name: str, batch_df: DataFrame) -> None:
        runs = materialize(batch_df)
        counts = runs.groupBy("horse_id").agg(count("*").alias("n_runs"))
        latest_runs = top_n_per_group(
            runs, ["horse_id"], [*map(desc, RUN_ORDER)], max_horizon
        )
        partial_aggregates = [
            counts,
            latest_runs.select("horse_id", array(struct(*RUN_ORDER)).alias("recent")),
            table.read(only=counts).select("horse_id", "n_runs", "recent"),
        ]
        # Bounded even for hot keys: at most ``max_horizon`` stored and ``max_horizon`` new runs.
        candidates = sort_array(flatten(collect_list("recent")), asc=False)
        merged = (
            union_all(partial_aggregates)
            .groupBy("horse_id")
            .agg(
                F.sum("n_runs").alias("n_runs"),
                F.slice(candidates, 1, max_horizon).alias("recent"),
            )
        )
        table.replace(
            load_name, merged.withColumns({"last_date": get("recent.date", 0), **means})
        )

    runs = clean_raw_history(inbox.stream(spark, "horse_runs")).dropna(subset=RUN_KEY)
    run_batches(
        runs.select("horse_id", *RUN_ORDER),
        process_batch,
        f"{folder}/checkpoint",
        every,
    )
    return table.read().drop("recent")


def join_training_population(
    spark: SparkSession,
    results: Inbox,
    headers: Inbox,
    out_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Join the result and race header streams to produce labelled training rows.

    Either side may arrive months late, so both are buffered in persisted tables rather than in
    executor state. Each batch recomputes the join only for the affected races. Writes to
    ``out_dir/training_population``.
    """
    folder = f"{out_dir}/training_population"
    key_fields = {"race_id": LONG, "horse_id": LONG}
    result_fields = {"line_id": LONG, "rank": INT}
    runners_table = KeyedTable(
        spark, f"{folder}/runners", schema(**key_fields, **result_fields), RUNNER_KEY
    )
    races_table = KeyedTable(
        spark, f"{folder}/races", schema(race_id=LONG, date=DATE), ["race_id"]
    )
    labelled_table = KeyedTable(
        spark,
        f"{folder}/table",
        schema(**key_fields, date=DATE, **result_fields, target=INT),
        RUNNER_KEY,
    )

    def process_batch(load_name: str, batch_df: DataFrame) -> None:
        rows = materialize(batch_df)
        result_rows = rows.filter(col("side") == "result").select(
            runners_table.schema.names
        )
        run_concurrently(
            spark,
            lambda: runners_table.replace(
                load_name,
                form.runners(result_rows.union(runners_table.read(only=result_rows))),
            ),
            lambda: races_table.replace(
                load_name, rows.filter(col("side") == "header")
            ),
        )
        affected_races = rows.select("race_id").distinct()
        joined = form.with_race_info(
            runners_table.read(only=affected_races),
            races_table.read(only=affected_races),
        )
        labelled_table.replace(load_name, joined.withColumn("target", form.is_win()))

    finishers = clean_raw_results(
        results.stream(spark, "race_results"), keep=["line_id"]
    )
    join_sides = {
        "result": finishers.select(runners_table.schema.names).dropna(),
        "header": clean_raw_race_info(headers.stream(spark, "race_headers"))
        .select(races_table.schema.names)
        .dropna(),
    }
    run_batches(
        union_labelled(join_sides, "side"), process_batch, f"{folder}/checkpoint", every
    )
    return labelled_table.read()
