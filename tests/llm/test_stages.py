"""Tests for checkpointing and resuming pipeline stages."""

from functools import partial

import pytest
from pyspark.errors import PySparkException

from roadflow.llm.stages import run_with_checkpoints
from roadflow.sources.workspace import stored
from tests.helpers import assert_rows_equal


def test_rerun_executes_only_incomplete_or_stale_stages(spark, tmp_path):
    source_dir = str(tmp_path / "source")
    checkpoint_dir = str(tmp_path / "stages")
    started_stages = []

    def make_stages(**expressions: str) -> dict:
        def apply_stage(name, df):
            started_stages.append(name)
            return df.selectExpr(f"{expressions[name]} AS id")

        return {name: partial(apply_stage, name) for name in expressions}

    source_df = stored(spark.range(2), source_dir)
    with pytest.raises(PySparkException, match="stop"):
        run_with_checkpoints(
            source_df,
            make_stages(add="id + 1", double="bigint(raise_error('stop'))"),
            checkpoint_dir,
        )
    valid_stages = make_stages(add="id + 1", double="2 * id")
    for _ in range(2):
        assert_rows_equal(
            run_with_checkpoints(source_df, valid_stages, checkpoint_dir)["double"],
            [(2,), (4,)],
        )
    assert started_stages == ["add", "double", "double"]

    spark.range(9, 10).write.parquet(source_dir, mode="append")
    results = run_with_checkpoints(
        spark.read.parquet(source_dir), valid_stages, checkpoint_dir
    )
    assert_rows_equal(results["double"], [(2,), (4,), (20,)])
    assert started_stages[3:] == ["add", "double"]


def test_propagates_empty_results_and_requires_file_backed_input(spark, tmp_path):
    stages = {"none": lambda df: df.limit(0), "same": lambda df: df}
    source_df = stored(spark.range(2), str(tmp_path / "source"))
    assert (
        run_with_checkpoints(source_df, stages, str(tmp_path / "stages"))[
            "same"
        ].collect()
        == []
    )
    with pytest.raises(ValueError, match="from files"):
        run_with_checkpoints(spark.range(2), stages, str(tmp_path / "stages"))
