"""Model persistence with the same atomic commits as tables."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from rookery.runtime import create_small_dataframe
from rookery.sources.tables import Table


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model to a new directory under ``path``, then publish it as the current version."""
    model_dir = f"model-{uuid.uuid4().hex}"
    model.save(f"{path}/{model_dir}")
    Table(spark, f"{path}/current").replace(
        create_small_dataframe(spark, [(model_dir,)], "folder string")
    )


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest successfully saved model under ``path``."""
    (model_dir,) = Table(spark, f"{path}/current").read().first()
    return PipelineModel.load(f"{path}/{model_dir}")
