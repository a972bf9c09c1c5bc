"""Persisted daily sketches for approximate queries over long periods without the raw readings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import sketches
from roadflow.schemas import TableSpec
from roadflow.sources.batches import BatchTable

Transformation = Callable[[DataFrame], DataFrame]


class SketchStore:
    """Stores one type of mergeable sketch. Late readings append another sketch for their day."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        summarise: Transformation,
        estimate: Transformation,
    ):
        self.table = BatchTable(spark, folder, spec)
        self._summarise = summarise
        self._estimate = estimate

    def add(self, readings: DataFrame, label: str) -> None:
        """Write sketches for a batch of readings. No-op if ``label`` already exists."""
        if label not in self.table.labels():
            self.table.write(self._summarise(readings), self.table.next_number(), label)

    def estimates(self) -> DataFrame:
        """Return estimates for all periods, using only the stored sketches."""
        return self._estimate(self.table.read())


def flow_sketches(spark: SparkSession, folder: str) -> SketchStore:
    """Return the sketch store for each sensor's median and upper flow quantiles."""
    return SketchStore(
        spark,
        folder,
        sketches.FLOW_SKETCHES,
        sketches.daily_flow_sketches,
        sketches.flow_quantiles,
    )


def coverage_sketches(spark: SparkSession, folder: str) -> SketchStore:
    """Return the sketch store for distinct counts of sensors and sensor-seconds with live data."""
    return SketchStore(
        spark,
        folder,
        sketches.COVERAGE_SKETCHES,
        sketches.daily_coverage_sketches,
        sketches.network_coverage,
    )
