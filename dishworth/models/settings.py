"""Training run configuration, with one section of settings per model family."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import SparkSession

from dishworth.models.features import EmbeddingDims
from dishworth.models.grid import ParameterGrid
from dishworth.models.trainer import TrainingSettings
from dishworth.models.word_vectors import WordVectorSettings
from dishworth.storage import filesystem

# The path of a TOML file, or its sections as a mapping.
Configuration = str | Mapping[str, Mapping[str, object]] | None


@dataclass(frozen=True)
class ModelSettings:
    widths: EmbeddingDims
    projection: int | None
    hidden: tuple[int, ...]
    training: TrainingSettings
    tree_grid: ParameterGrid
    ridge_penalty: float
    word_vectors: WordVectorSettings


def load_settings(
    spark: SparkSession, config: Configuration = None, dims: EmbeddingDims | None = None
) -> ModelSettings:
    """Load the packaged defaults and apply `dims` and `config` overrides. Reject unknown keys."""
    sections = tomllib.loads(
        files("dishworth.models").joinpath("settings.toml").read_text()
    )
    if dims:
        sections["encoding_widths"] = dims._asdict()
    if isinstance(config, str):
        config = tomllib.loads(filesystem.read_bytes(spark, config).decode())
    for family, overrides in (config or {}).items():
        if family not in sections or not isinstance(overrides, Mapping):
            raise ValueError(f"{family!r} is no section; use {list(sections)}")
        if unknown := [key for key in overrides if key not in sections[family]]:
            raise ValueError(
                f"unknown {family} settings {unknown}; use {list(sections[family])}"
            )
        sections[family] |= overrides

    projection, hidden = map(sections["network"].pop, ("projection", "hidden"))
    max_iter = sections["trees"].pop("max_iter")
    return ModelSettings(
        widths=EmbeddingDims(**sections["encoding_widths"]),
        projection=projection or None,
        hidden=(hidden,) if isinstance(hidden, int) else tuple(hidden),
        training=TrainingSettings(**sections["network"]),
        tree_grid=ParameterGrid(sections["trees"], max_iter),
        ridge_penalty=sections["linear"]["penalty"],
        word_vectors=WordVectorSettings(**sections["word_vectors"]),
    )
