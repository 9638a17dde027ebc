"""Parquet file streaming sources and a micro-batch runner for writing them to tables.

Every stream in this package commits each micro-batch as one named load of its table. Spark replays
an unfinished batch with the same batch ID, so a restart neither loses nor duplicates rows. No
watermarks are used, because racing data can arrive months late and must still be processed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from formline.schemas import RAW_TABLES
from formline.sources.storage import scratch_scope


@dataclass(frozen=True)
class Inbox:
    """A landing directory, read in micro-batches of at most ``files_per_batch`` files.

    Files must appear atomically: write them elsewhere and then move them in.
    """

    path: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the directory as a stream, using the declared schema of the given raw table."""
        reader = spark.readStream.schema(RAW_TABLES[table_name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Moved files keep their modification time, so the default maxFileAge would skip old ones.
        return reader.option("maxFileAge", "36500d").parquet(str(self.path))


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[str, DataFrame], None],
    checkpoint_dir: str,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch(load_name, batch_df)`` per micro-batch, then drop its scratch tables.

    By default, this processes all available data and returns. If ``every`` is set to a trigger
    interval such as ``"30 seconds"``, it runs until stopped.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(f"batch-{batch_id}", batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
