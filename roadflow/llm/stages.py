"""Checkpointed corpus pipelines that can resume after an interruption."""

import hashlib
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from roadflow.sources import files
from roadflow.sources.parquet import write_parquet
from roadflow.sources.workspace import scratch_scope

Step = Callable[[DataFrame], DataFrame]


def run_with_checkpoints(
    df: DataFrame, steps: Mapping[str, Step], checkpoint_dir: str
) -> dict[str, DataFrame]:
    """Apply each step to the previous step's output and return all outputs by step name.

    Outputs are written under ``checkpoint_dir``, keyed by their input file names. Later calls reuse
    complete checkpoints, so an interrupted run resumes where it stopped, and steps downstream of a
    changed set of files are recomputed. Changes to a file or step that keeps its name are not
    detected. Each attempt writes to its own subdirectory, which is never cleaned up.
    """
    spark, results = df.sparkSession, {}
    for name, step in steps.items():
        attempts_dir = f"{checkpoint_dir}/{name}/from-{_hash_inputs(df)}"
        attempts = (
            f"{attempts_dir}/{entry}"
            for entry in files.list_entry_names(spark, attempts_dir, "*")
        )
        checkpoint_path = next(
            (path for path in attempts if files.is_complete(spark, path)), None
        )
        if checkpoint_path is None:
            checkpoint_path = f"{attempts_dir}/{uuid.uuid4().hex}"
            with scratch_scope():
                write_parquet(step(df), checkpoint_path)
        df = results[name] = spark.read.parquet(checkpoint_path)
    return results


def _hash_inputs(df: DataFrame) -> str:
    input_files = sorted(files.list_input_files(df))
    if not input_files:
        raise ValueError("Only rows that are read from files can be recognised again")
    return hashlib.sha256("\n".join(input_files).encode()).hexdigest()[:16]
