"""Career summaries computed from each horse's cleaned race history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc

from formline.operators.ranking import top_n_per_group, top_n_rows
from formline.racing.form import RUN_ORDER, is_win


def get_latest_runs(history: DataFrame, n: int) -> DataFrame:
    """Return each horse's ``n`` most recent dated runs, where ``recency`` 1 is the latest."""
    runs = history.select("horse_id", *RUN_ORDER).dropna(subset=["horse_id", "date"])
    newest_first = [desc(name) for name in RUN_ORDER]
    latest_runs = top_n_per_group(runs, ["horse_id"], newest_first, n, "recency")
    return latest_runs.select("horse_id", "recency", *RUN_ORDER)


def summarize_careers(history: DataFrame) -> DataFrame:
    """Compute run and win counts, mean rank, prize and margin, and the date range per horse."""
    return (
        history.dropna(subset="horse_id")
        .groupBy("horse_id")
        .agg(
            count("*").alias("n_runs"),
            F.sum(is_win()).alias("n_wins"),
            *(
                avg(name).alias(f"mean_{name}")
                for name in ("rank", "prize", "rank_diff")
            ),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def get_top_earners(history: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` horses by total prize money, rounded so summation order has no effect."""
    earnings = (
        history.dropna(subset="horse_id")
        .groupBy("horse_id")
        .agg(
            F.round(F.sum("prize"), 4).alias("total_prize"), count("*").alias("n_runs")
        )
    )
    return top_n_rows(earnings, [desc("total_prize"), "horse_id"], n)
