"""The shared directory for job checkpoints and scratch tables."""

import tempfile

from pyspark.sql import SparkSession

from lullcast.sources.files import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it up for `checkpoint()` if needed.

    The setting is optional only in local mode, since only there is a temporary directory visible
    to every executor.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lullcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path under the shared checkpoint directory."""
    return Location(spark, ensure_checkpoint_dir(spark)).fresh_child(purpose).uri
