"""Read and write the win model's configuration file."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from importlib import resources

import yaml
from pyspark.sql import SparkSession

from formline.functions.codes import Codebook
from formline.sources import storage


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for the gradient-boosted trees."""

    trees: int = 100
    depth: int = 5
    step_size: float = 0.1
    min_leaf_rows: int = 20
    bins: int = 255
    seed: int = 100


@dataclass(frozen=True)
class ModelConfig:
    """Training configuration, including the ``codebook`` used to encode the features."""

    features: tuple[str, ...]
    boosting: BoostingConfig = BoostingConfig()
    codebook: Codebook | None = None

    def require_same_inputs(self, other: ModelConfig) -> None:
        """Raise ``ValueError`` if the features differ, or if both codebooks are set and differ."""
        if other.features != self.features:
            raise ValueError(
                f"The model was fitted on {self.features}, not on {other.features}"
            )
        if self.codebook and other.codebook and other.codebook != self.codebook:
            raise ValueError(
                "The model was fitted with other label dictionaries than these"
            )


def read_model_config(spark: SparkSession, path: str | None = None) -> ModelConfig:
    """Read a YAML file with a ``features`` list and optional ``boosting`` settings.

    Defaults to the packaged ``win_model.yaml`` if no path is given.
    """
    if path is None:
        text = (
            resources.files(__package__).joinpath("win_model.yaml").read_text("utf-8")
        )
    else:
        text = storage.read_text(spark, str(path))
    settings = yaml.safe_load(text) or {}
    features = settings.get("features")
    if (
        not isinstance(features, list)
        or not features
        or len(set(features)) < len(features)
    ):
        raise ValueError(f"{path} must list different column names under 'features'")
    codebook = (
        Codebook(settings["dictionaries"]) if "dictionaries" in settings else None
    )
    return ModelConfig(
        tuple(features), BoostingConfig(**settings.get("boosting") or {}), codebook
    )


def write_model_config(spark: SparkSession, config: ModelConfig, path: str) -> None:
    settings = {"features": list(config.features), "boosting": asdict(config.boosting)}
    if config.codebook:
        settings["dictionaries"] = config.codebook.dictionaries
    storage.write_text(
        spark, path, yaml.safe_dump(settings, sort_keys=False, allow_unicode=True)
    )
