"""Tests for operators that partition long series across tasks, against pure-Python references."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from roadflow.operators.runs import find_runs
from roadflow.session import session_setting
from roadflow.sources.table import create_literal_df
from tests.helpers import assert_rows_equal


@pytest.fixture(autouse=True)
def many_slices(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture(scope="module")
def groups():
    """Return each group's weights in position order, skewed so one group has most rows."""
    rng = random.Random(1)
    sizes = enumerate([1, 300, 2, 20])
    return {group: [rng.randint(1, 1000) for _ in range(size)] for group, size in sizes}


def make_grouped_df(spark, groups):
    rows = [
        (group, *row) for group, weights in groups.items() for row in enumerate(weights)
    ]
    return create_literal_df(spark, rows, "name int, place int, weight bigint")


@pytest.mark.parametrize(
    ("block_size", "max_step"), [(1, None), (7, None), (7, 2), (10_000, 2)]
)
def test_runs_are_independent_of_block_size(spark, block_size, max_step):
    rng = random.Random(2)

    def sample_next_state(state, _):
        return state if rng.random() < 0.7 else rng.randrange(3)

    points, expected = [], []
    for series in range(4):
        positions = sorted(rng.sample(range(-100, 100), 120))
        states = list(accumulate(positions, sample_next_state, initial=1))[1:]
        points += [
            (series, position, state, 2) for position, state in zip(positions, states)
        ]
        steps = [0] + [
            current - previous for previous, current in zip(positions, positions[1:])
        ]
        segment_ids = list(
            accumulate(max_step is not None and step > max_step for step in steps)
        )
        for (state, _), run in groupby(
            range(120), key=lambda i: (states[i], segment_ids[i])
        ):
            run = list(run)
            if state > 0 and len(run) >= 2:
                first = positions[run[0]]
                last = positions[run[-1]]
                next_position = [*positions, None][run[-1] + 1]
                expected.append(
                    (series, state, first, last, len(run), next_position, 2 * len(run))
                )

    points_df = create_literal_df(
        spark, points, "series int, position bigint, state int, load bigint"
    )
    blocks_df = points_df.withColumn("block", floor(col("position") / block_size))
    runs_df = find_runs(blocks_df, "series", "state > 0", 2, max_step, {"load": F.sum})
    assert_rows_equal(runs_df, expected)
