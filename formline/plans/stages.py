"""Stage caching for long-running jobs, so reruns rebuild only incomplete or stale stages."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from formline.sources import storage
from formline.sources.outputs import Outputs

logger = logging.getLogger(__name__)


class StageCache(Outputs):
    """An output directory that caches completed tables until their inputs change."""

    digest = ""

    def depending_on(self, *dependencies: object) -> StageCache:
        """Return a copy whose digest also covers the given table versions and parameters."""
        derived_cache = copy(self)
        derived_cache.digest = hashlib.sha256(
            repr([self.digest, *dependencies]).encode()
        ).hexdigest()
        return derived_cache

    def table(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        schema: StructType | None = None,
    ) -> DataFrame:
        """Return the stage's snapshot, building it first if it is missing, incomplete or stale."""
        path = self.path(f"{name}.parquet")
        digest_path = f"{path}/_inputs"
        if storage.is_complete(self.spark, path) and storage.exists(
            self.spark, digest_path
        ):
            if storage.read_text(self.spark, digest_path) == self.digest:
                logger.info("Stage %s is finished already", name)
                return storage.read_snapshot(self.spark, path, schema)
            # Invalidate first: an interrupted build may have replaced artifacts such as a model.
            storage.write_text(self.spark, digest_path, "out of date")
        stage_df = build_fn()
        storage.write_snapshot(
            stage_df.select(schema.names) if schema else stage_df, path
        )
        storage.write_text(self.spark, digest_path, self.digest)
        return storage.read_snapshot(self.spark, path, schema or stage_df.schema)
