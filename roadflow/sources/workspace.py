"""Intermediate data, kept in the shared folder named by ``spark.checkpoint.dir``.

Every executor can read that folder, so intermediate results outlive the loss of any of them.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roadflow.session import session_setting
from roadflow.sources import files
from roadflow.sources.parquet import write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_folder = f"file:{tempfile.mkdtemp(prefix='roadflow-')}"
    file_system, hadoop_path = files.resolve_path(spark, temp_folder)
    file_system.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named folder that is deleted when the scope or application ends."""
    folder = f"{get_shared_folder(spark)}/roadflow-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append((file_system, hadoop_path))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. Required for long-running jobs."""
    scoped_folders = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for file_system, hadoop_path in scoped_folders:
            file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table and read them back.

    This truncates the lineage and gives Spark accurate size statistics. In a later join Spark
    broadcasts the rows only if they are small; otherwise it shuffles both sides and can split
    skewed partitions, which it cannot do when one side comes directly from an aggregation.
    """
    return stored(rows, f"{create_scratch_folder(rows.sparkSession, 'stage')}/rows")


def stored(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a new folder and read them back."""
    write_parquet(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def run_materialized_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply each step to the materialized result of the previous step.

    Once a result is written, its upstream scratch data is deleted. A chain of any length
    therefore needs storage for only two results and the scratch data of one step.
    """
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        folder = create_scratch_folder(spark, "step")
        with scratch_scope():
            rows = stored(step(rows), f"{folder}/rows")
        if previous_folder:
            file_system, hadoop_path = files.resolve_path(spark, previous_folder)
            file_system.delete(hadoop_path, True)
        previous_folder = folder
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    # Without this setting, a small cached DataFrame would stay spread over every shuffle partition.
    coalesce_conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with session_setting(rows.sparkSession, coalesce_conf_key, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
