"""Scratch paths and checkpoints for intermediate results, kept on shared storage to survive executor loss."""

import re
import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartsift.sources.files import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartsift-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return ManagedFolder(spark, get_shared_folder(spark), prefix).path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return a :func:`checkpoint` of ``df`` and the value of an aggregate ``metric``, computed in a single pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, metric.alias("value")))
    return checkpointed_df, observation.get["value"]
