from __future__ import annotations

import os
import threading
from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from formline.models.config import BoostingConfig, read_model_config, write_model_config
from formline.session import build_session
from tests.helpers import as_if_large, settings

MAX_LOSSES = 15


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset for end-to-end job tests."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a sample dataset with enough winners to test model accuracy."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def few_trees(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a lightweight win model config for tests that don't depend on accuracy."""
    path = str(tmp_path_factory.mktemp("config") / "few_trees.yaml")
    boosting = BoostingConfig(trees=10, depth=3, step_size=0.5, min_leaf_rows=100)
    write_model_config(
        spark, replace(read_model_config(spark), boosting=boosting), path
    )
    return path


@pytest.fixture(params=["no hot keys", "hot keys"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with default settings, then treating keys with over 20 rows as hot."""
    with settings(spark, as_if_large(20) if request.param == "hot keys" else {}):
        yield


@pytest.fixture
def vanishing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly dropping completed shuffle outputs during a test."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(MAX_LOSSES):
            if stop_event.wait(0.3):
                return
            tracker.removeOutputsOnExecutor(executor_id)

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
