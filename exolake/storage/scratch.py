"""Scratch tables stored in the shared directory configured by `spark.checkpoint.dir`."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from exolake.session import session_settings
from exolake.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    return files.create_temporary_folder(spark, parent)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path whose contents are deleted when the application exits."""
    return f"{_get_session_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid4().hex[:12]}"


def resolve_output_path(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new scratch path if none was given."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps
    column pruning and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_large(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` and delete its shuffle files as soon as the table is written.

    Spark otherwise retains shuffle files until garbage collection, so a job with several large
    steps would need enough disk space for all of them at once.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(df.sparkSession, cleanup_conf):
        return materialize(df, prefix)
