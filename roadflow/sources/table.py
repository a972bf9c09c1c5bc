"""The storage-agnostic table interface used by the jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadflow.schemas import TableSpec


class Table(ABC):
    def __init__(self, spark: SparkSession, spec: TableSpec):
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all stored rows."""

    @abstractmethod
    def write(self, df: DataFrame, replace: bool = False) -> None:
        """Append the table's columns from ``df``, or overwrite the table if ``replace`` is set."""

    def latest_stamp(self) -> datetime | None:
        """Return the maximum of the stamp column in whole seconds, or None for an empty table."""
        df = self._stamped_rows()
        if df is None:
            return None
        (epoch_seconds,) = df.selectExpr(
            f"max(unix_seconds({self.spec.stamp_column}))"
        ).first()
        return (
            None
            if epoch_seconds is None
            else datetime.fromtimestamp(epoch_seconds, UTC)
        )

    def _stamped_rows(self) -> DataFrame | None:
        """Return the rows to scan for the latest timestamp, or None if nothing was ever written."""
        df = self.read()
        return df if df.inputFiles() else None


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of metadata rows that can be read without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
