from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.helpers import settings
from tests.llm.corpora import LARGE_TABLE_SETTINGS


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Run a test with broadcast joins disabled and multiple partitions in every shuffle."""
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield
