"""Point-in-time form features for horses, jockeys, trainers and owners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    last,
    lit,
    struct,
    try_divide,
    when,
)

from formline.operators.quality import find_duplicate_keys
from formline.operators.ranking import with_group_rank
from formline.operators.relational import all_not_null, last_per_key, union_labelled
from formline.operators.skew import (
    broadcast_if_small,
    aggregate_in_bounded_partitions,
    adaptive_skew_join,
)
from formline.operators.temporal import (
    N_EARLIER,
    LastN,
    join_prior_events,
    last_n_means,
    add_lookback_aggregates,
    add_trailing_sums,
)
from formline.schemas import (
    DOUBLE,
    ENTRY_KEY,
    RACE_INFO,
    RESULTS,
    RUNNER_KEY,
    schema,
    get_column_types,
)
from formline.sources.storage import materialize

# Form features are rolling means of these columns over the last N runs, for each horizon N.
FORM_VALUES = ("rank", "prize")
FORM_HORIZONS = (3, 5, 10, 1000)
FORM_NAME = "{value}_{n}races"
FORM_COLUMNS = {
    FORM_NAME.format(value=value, n=n): DOUBLE
    for n in FORM_HORIZONS
    for value in FORM_VALUES
}
# The value columns break ties between same-day runs so that the means are deterministic.
RUN_ORDER = ["date", *FORM_VALUES]

POPULATION = [*RUNNER_KEY, "date"]
FEATURES = schema(
    **get_column_types(*POPULATION, *RESULTS.names, *RACE_INFO.names), **FORM_COLUMNS
)
UPCOMING_FORM = schema(**get_column_types(*ENTRY_KEY), **FORM_COLUMNS)


def is_win() -> Column:
    """Return 1 for a winner, including both horses in a dead heat, and 0 otherwise."""
    return when(col("rank") == 1, 1).otherwise(0)


def runners(results: DataFrame, line: str = "line_id") -> DataFrame:
    """Deduplicate cleaned results by race and horse, keeping the row with the last ``line``.

    Amendments come after the rows they correct. If the ``line`` column is absent, exact duplicates
    are dropped and conflicting rows raise ``ValueError``, since values alone can't distinguish an
    amendment from the original.
    """
    valid_results = results.filter(all_not_null(RUNNER_KEY))
    if line in results.columns:
        return last_per_key(valid_results, RUNNER_KEY, [line])
    distinct_results = valid_results.distinct()
    conflict = find_duplicate_keys(distinct_results, RUNNER_KEY).first()
    if conflict is not None:
        raise ValueError(
            f"Horse {conflict.horse_id} has conflicting results in race {conflict.race_id}, "
            f"and there is no {line} to tell which came last"
        )
    return distinct_results


def with_race_info(runners: DataFrame, race_info: DataFrame) -> DataFrame:
    """Join runners to their race info, dropping races without a date."""
    joined = adaptive_skew_join(
        runners, race_info.filter(all_not_null(["date"])), ["race_id"]
    )
    return joined.select(*POPULATION, *joined.drop(*POPULATION).columns)


def form_measures(horizons: Sequence[int] = FORM_HORIZONS) -> dict[str, LastN]:
    """Return the form aggregates keyed by column name, e.g. ``rank_3races``, ``prize_3races``."""
    return last_n_means(FORM_VALUES, horizons, FORM_NAME)


def _add_form_aggregates(
    df: DataFrame, history: DataFrame, horizons: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    runs = history.select(*keys, *RUN_ORDER)
    return add_lookback_aggregates(
        df, runs, keys, "date", form_measures(horizons), FORM_VALUES
    )


def with_form(
    df: DataFrame, history: DataFrame, horizons: Sequence[int] = FORM_HORIZONS
) -> DataFrame:
    """Add form features from the horse's runs before each row's ``date``; null if it has none."""
    return _add_form_aggregates(df, history, horizons, ["horse_id"]).drop(N_EARLIER)


def horse_form(
    df: DataFrame, history: DataFrame, horizons: Sequence[int] = FORM_HORIZONS
) -> DataFrame:
    """Like :func:`with_form`, but drop rows whose horse has no prior runs."""
    features = _add_form_aggregates(df, history, horizons, ["horse_id"])
    return features.filter(col(N_EARLIER) > 0).drop(N_EARLIER)


def has_form() -> Column:
    """Return whether the horse in a :func:`with_form` output row has prior runs."""
    return col(next(iter(FORM_COLUMNS))).isNotNull()


def with_refreshed_form(
    df: DataFrame,
    history: DataFrame,
    refreshed_history: DataFrame,
    refreshed_horses: DataFrame,
) -> DataFrame:
    """Like :func:`with_form`, but use only ``refreshed_history`` for ``refreshed_horses``.

    Also adds a ``refreshed`` flag. Runs of horses not in ``df`` are filtered out before sorting.
    """
    flags = refreshed_horses.select("horse_id", lit(True).alias("refreshed")).distinct()
    flagged = materialize(
        adaptive_skew_join(df, flags, ["horse_id"], "left").fillna(False, "refreshed")
    )
    sources = {
        False: history.select("horse_id", *RUN_ORDER),
        True: refreshed_history.select("horse_id", *RUN_ORDER),
    }
    join_keys = ["horse_id", "refreshed"]
    runs = adaptive_skew_join(
        union_labelled(sources, "refreshed"),
        flagged.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    return with_form(flagged, runs)


def build_feature_table(
    results: DataFrame, race_info: DataFrame, history: DataFrame
) -> DataFrame:
    """Build the training table: one row per runner, with race conditions and pre-race form."""
    deduplicated = aggregate_in_bounded_partitions(results, RUNNER_KEY, runners)
    # Use races as the hash join's build side so the much larger runner side streams unsorted.
    races = broadcast_if_small(race_info, otherwise="shuffle_hash")
    return with_form(with_race_info(deduplicated.drop("line_id"), races), history)


def surface_form(population: DataFrame, history: DataFrame, n: int) -> DataFrame:
    """Add the horse's prior run count on the same ``race_type`` and its form over the last ``n``."""
    features = _add_form_aggregates(population, history, [n], ["horse_id", "race_type"])
    return features.withColumnRenamed(N_EARLIER, "n_runs")


def with_previous_run(population: DataFrame, history: DataFrame) -> DataFrame:
    """Look up each row's latest prior run. All values, including nulls, come from that run."""
    tiebreakers = [*FORM_VALUES, "rank_diff", "course_len"]
    runs = history.select("horse_id", "date", *tiebreakers)
    aggregates = {
        "run": LastN(1, last(struct("date", "rank", "rank_diff", "course_len")))
    }
    base = population.select(*POPULATION, "course_len")
    return add_lookback_aggregates(
        base, runs, ["horse_id"], "date", aggregates, tiebreakers
    ).select(
        *POPULATION,
        col("run.date").alias("prev_date"),
        datediff("date", "run.date").alias("rest_days"),
        col("run.rank").alias("prev_rank"),
        col("run.rank_diff").alias("prev_rank_diff"),
        (col("course_len") - col("run.course_len")).alias("course_len_change"),
    )


def join_prior_runs(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Join each entry to all of its horse's prior runs. The latest has ``recency`` 1."""
    runs = history.select("horse_id", *RUN_ORDER)
    return join_prior_events(
        entries, runs, ["horse_id"], "date", "_horse", FORM_VALUES
    ).select(
        *entries.columns,
        col("recency").cast("int"),
        "date_horse",
        datediff("date", "date_horse").alias("days_before"),
        *FORM_VALUES,
    )


def form_by_role(
    population: DataFrame, roles: Sequence[str], horizons: Sequence[int]
) -> DataFrame:
    """Compute the rolling mean rank of each row's jockey, trainer or owner over prior starts."""
    starts = population.unpivot(
        [*POPULATION, "rank"], [f"{r}_id" for r in roles], "role", "person"
    )
    means = last_n_means(["rank"], horizons, FORM_NAME)
    by_role = add_lookback_aggregates(
        starts.drop("rank"), starts, ["role", "person"], "date", means, RUNNER_KEY
    )
    return by_role.groupBy(POPULATION).agg(
        *(
            F.max(when(col("role") == f"{role}_id", col(mean_col))).alias(
                f"{role}_{mean_col}"
            )
            for role in roles
            for mean_col in means
        )
    )


def owner_form(population: DataFrame, days: int) -> DataFrame:
    """Compute the owner's starts, wins and win rate over the ``days`` days before each row."""
    sum_exprs = {"n_starts": lit(1), "n_wins": is_win()}
    base = population.select(*POPULATION, "owner_id")
    totals = add_trailing_sums(base, population, ["owner_id"], "date", sum_exprs, days)
    return totals.withColumn("win_rate", try_divide("n_wins", "n_starts"))


def relative_to_field(form: DataFrame, rank_col: str, prize_col: str) -> DataFrame:
    """Rank each race's runners by ``rank_col`` and divide ``prize_col`` by its race average."""
    base = form.select(*RUNNER_KEY, rank_col, prize_col)
    # Round so that means differing only by floating-point error tie.
    rounded = base.withColumn("rounded_rank", F.round(rank_col, 6))
    ranked = with_group_rank(rounded, ["race_id"], "rounded_rank")
    race_stats = base.groupBy("race_id").agg(
        count(rank_col).alias("n_with_form"), avg(prize_col).alias("field_prize")
    )
    return adaptive_skew_join(ranked, race_stats, ["race_id"]).select(
        *base.columns,
        "n_with_form",
        col("position").cast("int").alias("form_position"),
        try_divide(prize_col, "field_prize").alias("prize_ratio"),
    )
