"""Versioned storage for fitted models. Each save creates a new version directory.

Partially saved models are never loaded, and jobs using an older version are unaffected.
"""

from __future__ import annotations

import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from txforge.sources import files


def save_model(
    spark: SparkSession, model: PipelineModel, model_dir: str
) -> PipelineModel:
    """Save `model` as the next version in `model_dir` and return the reloaded model."""
    version = (
        max(
            map(_parse_version, files.glob_paths(spark, model_dir, "version=*")),
            default=0,
        )
        + 1
    )
    path = f"{model_dir}/version={version}"
    model.save(path)
    files.write_success_marker(spark, path)
    return PipelineModel.load(path)


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel | None:
    """Load the latest fully saved model, or return None if there is none."""
    markers = files.glob_paths(spark, model_dir, f"version=*/{files.SUCCESS_MARKER}")
    latest_path = max(map(posixpath.dirname, markers), key=_parse_version, default=None)
    return PipelineModel.load(latest_path) if latest_path else None


def _parse_version(path: str) -> int:
    return int(path.rpartition("=")[2])
