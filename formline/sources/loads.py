"""Incremental Parquet tables with atomic, idempotent loads.

Each load is a regular Spark write to its own ``commit=N`` folder and is committed once its marker
file exists. An interrupted load is therefore invisible to readers, and a repeated load ID is
skipped. A table supports only one writer at a time.

The cost of a load scales with its own size, not the table's. Rows are bucketed by key hash, and a
lookup reads only the buckets containing its keys. Recent commits are compacted periodically; an
older commit is included only once the combined size of the later commits reaches its own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from formline.operators.relational import create_empty_df
from formline.operators.skew import adaptive_skew_join
from formline.schemas import BOOLEAN, INT, LONG, TEXT, extend_schema
from formline.sources import storage

# Bucket count for new tables. Existing tables keep the count they were created with.
BUCKETS_SETTING = "spark.formline.storeBuckets"
DEFAULT_BUCKETS = 4
# Rows in a bucket's files are sorted by a finer-grained hash to enable Parquet page skipping.
_HASH_SLOTS = 1 << 16
_COMMIT_MARKER = "_commit.json"


class _Commit(NamedTuple):
    """Metadata for a folder that covers commits ``first`` through ``number``."""

    number: int
    first: int
    loads: list[str]
    n_bytes: int
    n_buckets: int


class _IncrementalTable:
    """Base class for tables stored as commit folders, with lookups by the first key column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        merge_after: int = 8,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self._folders = ["is_receipt", *partition_by, "bucket"]
        self._merge_after = merge_after
        self._live: list[_Commit] = []
        self._own: set[int] = set()
        self._retired: set[int] = set()

    def loads(self) -> list[str]:
        """Return the IDs of the applied loads, oldest first."""
        return [load_id for commit in self._commits() for load_id in commit.loads]

    def name_for(self, label: str, digest: str) -> str:
        """Return the last load's ID if its label and digest match, otherwise a new load ID."""
        loads, suffix = self.loads(), f"-{label}-{digest}"
        return (
            loads[-1]
            if loads and loads[-1].endswith(suffix)
            else f"{len(loads)}{suffix}"
        )

    def read(
        self, only: DataFrame | None = None, *, with_load: bool = False
    ) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``.

        ``with_load`` adds a ``load`` column with the ID of the load that wrote each row.
        """
        columns = [*self.schema.names, "load"] if with_load else self.schema.names
        return (
            self._current(self._commits(), only)
            .filter(~col("is_receipt"))
            .select(columns)
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Return the rows written by one load. Compaction may have removed superseded rows."""
        commit_rows = self._scan(
            [commit for commit in self._commits() if load_id in commit.loads]
        )
        load_rows = commit_rows.filter((col("load") == load_id) & ~col("is_receipt"))
        return load_rows.select(self.schema.names)

    def _folder(self, version: int | str) -> str:
        return f"{self.path}/commit={version}"

    def _commits(self) -> list[_Commit]:
        def is_committed(version: int) -> bool:
            return storage.exists(
                self.spark, f"{self._folder(version)}/{_COMMIT_MARKER}"
            )

        cached_version = self._live[-1].number if self._live else -1
        if is_committed(cached_version + 1) or not is_committed(cached_version):
            markers = storage.glob(self.spark, f"{self._folder('*')}/{_COMMIT_MARKER}")
            versions = (
                int(re.search(r"(\d+)/[^/]+$", marker)[1]) for marker in markers
            )
            active, version = [], max(versions, default=-1)
            while version >= 0:
                marker = storage.read_text(
                    self.spark, f"{self._folder(version)}/{_COMMIT_MARKER}"
                )
                active.insert(0, _Commit(**json.loads(marker)))
                version = active[0].first - 1
            self._live = active
        return self._live

    def _slot(self) -> Column:
        key_hash = xxhash64(self.keys[0]) if self.keys else lit(0)
        return pmod(key_hash, lit(_HASH_SLOTS)).cast("int")

    def _write(
        self, rows: DataFrame, load_ids: list[str], first_version: int | None = None
    ) -> None:
        active = self._commits()
        version = active[-1].number + 1 if active else 0
        conf_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        n_buckets = active[0].n_buckets if active else conf_buckets
        folder = self._folder(version)
        bucketed = rows.withColumns(
            {"slot": self._slot(), "bucket": self._slot() % n_buckets}
        )
        ordered = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
            *self._folders, "slot"
        )
        storage.write_snapshot(ordered, folder, self._folders)
        first_version = version if first_version is None else first_version
        commit = _Commit(
            version,
            first_version,
            load_ids,
            storage.get_size_bytes(self.spark, folder),
            n_buckets,
        )
        storage.write_text(self.spark, f"{folder}/_draft", json.dumps(commit._asdict()))
        storage.rename(self.spark, f"{folder}/_draft", f"{folder}/{_COMMIT_MARKER}")
        self._live = [
            *(older for older in active if older.number < first_version),
            commit,
        ]
        self._own.add(version)

    def _apply(self, load_id: str, rows: DataFrame) -> None:
        if load_id in self.loads():
            return
        self._write(rows.withColumn("load", lit(load_id)), [load_id])
        for start in range(len(self._live) - self._merge_after):
            oldest, *newer = self._live[start:]
            if oldest.n_bytes <= sum(commit.n_bytes for commit in newer):
                return self._merge([oldest, *newer])

    def _merge(self, commits: list[_Commit]) -> None:
        # Compacted folders are retained until the next compaction so in-flight reads can finish.
        # Folders written by earlier runs are never deleted.
        for version in self._retired:
            storage.delete_folder(self.spark, self._folder(version))
        load_ids = [load_id for commit in commits for load_id in commit.loads]
        self._write(self._current(commits).drop("commit"), load_ids, commits[0].first)
        self._retired = self._own & {commit.number for commit in commits}
        self._own -= self._retired

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = extend_schema(
            self.schema,
            load=TEXT,
            slot=INT,
            commit=LONG,
            is_receipt=BOOLEAN,
            bucket=INT,
        )
        if not commits:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(self._folder(c.number) for c in commits)).select(
            schema.names
        )

    def _current(
        self, commits: Sequence[_Commit], only: DataFrame | None = None
    ) -> DataFrame:
        rows = self._scan(commits)
        if only is None or not commits:
            return rows
        lookup_keys = only.select([key for key in self.keys if key in only.columns])
        slots = (
            lookup_keys.select(self._slot()).distinct().toArrow().column(0).to_pylist()
        )
        if not slots:
            return self._scan([])
        filters = {
            "slot": slots,
            "bucket": {slot % commits[0].n_buckets for slot in slots},
        }
        for column, values in filters.items():
            rows = rows.filter(f"{column} IN ({', '.join(map(str, values))})")
        return adaptive_skew_join(
            rows, lookup_keys.distinct(), lookup_keys.columns, "left_semi"
        )


class AppendTable(_IncrementalTable):
    """An append-only incremental table."""

    def append(self, load_id: str, rows: DataFrame) -> None:
        """Append rows, unless ``load_id`` has already been applied."""
        self._apply(
            load_id, rows.select(*self.schema.names, lit(False).alias("is_receipt"))
        )


class KeyedTable(_IncrementalTable):
    """A table in which each load replaces all rows for the keys it contains. Keys must be non-null.

    A load can also write a *receipt* for a key. A receipt acts as a tombstone, clearing the key's
    earlier rows even when the load has no new ones. It can also record provenance, such as the
    source fetch, in the table's other columns. Receipts are stored in a separate partition.
    """

    def replace(
        self, load_id: str, rows: DataFrame, receipts: DataFrame | None = None
    ) -> None:
        """Overwrite the keys in ``rows`` and ``receipts``, unless the load was already applied."""
        output = rows.select(*self.schema.names, lit(False).alias("is_receipt"))
        if receipts is not None:
            columns = [name for name in self.schema.names if name in receipts.columns]
            output = output.unionByName(
                receipts.select(*columns, lit(True).alias("is_receipt")),
                allowMissingColumns=True,
            )
        self._apply(load_id, output)

    def receipts(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest receipt per key, optionally filtered to the keys in ``only``."""
        commits = self._commits()
        receipts = super()._current(commits, only).filter("is_receipt")
        return self._latest(receipts, commits).select(self.schema.names)

    def _current(
        self, commits: Sequence[_Commit], only: DataFrame | None = None
    ) -> DataFrame:
        return self._latest(super()._current(commits, only), commits)

    def _latest(self, rows: DataFrame, commits: Sequence[_Commit]) -> DataFrame:
        if len(commits) <= 1:
            return rows
        # The first commit holds most of the rows and replaces none, so skip it when aggregating.
        updates = rows.filter(col("commit") > commits[0].number)
        latest = updates.groupBy(self.keys).agg(F.max("commit").alias("latest"))
        is_current = col("latest").isNull() | (col("commit") == col("latest"))
        return (
            adaptive_skew_join(rows, latest, self.keys, "left")
            .filter(is_current)
            .drop("latest")
        )
