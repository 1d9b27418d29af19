"""Save and load the parameters of a fitted model as JSON."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from orderflow.files import FileSystem


def save_parameters(
    spark: SparkSession, model_dir: str, parameters: dict[str, Any]
) -> None:
    """Write the parameters. Fails if ``model_dir`` already holds a model: each fit needs its own directory."""
    FileSystem(spark, model_dir).write_text(
        f"{model_dir}/parameters.json", json.dumps(parameters, indent=2)
    )


def load_parameters(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    """Load the parameters written by :func:`save_parameters`."""
    return json.loads(
        FileSystem(spark, model_dir).read_text(f"{model_dir}/parameters.json")
    )
