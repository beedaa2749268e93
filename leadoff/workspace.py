"""The directory shared by all executors, used for checkpoints and default job output."""

import os
import tempfile
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="leadoff-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory for a job with no output directory."""
    return f"{get_checkpoint_dir(spark)}/leadoff-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that executor loss cannot change its rows."""
    get_checkpoint_dir(df.sparkSession)
    # A checkpoint keeps its source's column IDs, which can break a join between the two.
    return df.checkpoint().toDF(*df.columns)


def share_package(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH so they can import it without installation."""
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    project_root = str(Path(__file__).resolve().parents[1])
    if project_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, project_root])
