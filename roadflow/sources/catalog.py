"""Spark catalog database containing the four core tables."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from roadflow.schemas import AGGREGATES, AUDIT_LOG, READINGS, REGRESSION, TableSpec
from roadflow.sources.parquet import use_microsecond_timestamps
from roadflow.sources.table import Table, create_literal_df
from roadflow.sources.workspace import create_scratch_folder

DEFAULT_DATABASE = "traffic_db"


class CatalogTable(Table):
    def __init__(self, spark: SparkSession, database: str, spec: TableSpec):
        super().__init__(spark, spec)
        self.name = f"{database}.{spec.name}"

    def create_if_missing(self) -> None:
        defaults = {self.spec.stamp_column: "DEFAULT current_timestamp()"}
        columns_ddl = ", ".join(
            f"{name} {dtype} {defaults.get(name, '')}"
            for name, dtype in self.spec.columns.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet"
            f" TBLPROPERTIES ('sort_key' = '{','.join(self.spec.sort_key)}')"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def write(self, df: DataFrame, replace: bool = False) -> None:
        """Write each file in sort-key order, adding the write timestamp column if it is missing."""
        stamp_column = self.spec.stamp_column
        if stamp_column and stamp_column not in df.columns:
            df = df.withColumn(stamp_column, current_timestamp())
        sorted_df = df.select(*self.read().columns).sortWithinPartitions(
            *self.spec.sort_key
        )
        with use_microsecond_timestamps(df.sparkSession):
            sorted_df.write.insertInto(self.name, overwrite=replace)

    def layout(self) -> list[tuple[str, str, int, str, int | None]]:
        """Return (table, column, position, type, sort-key position) for each catalog column."""
        sort_key_row = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.name} ('sort_key')"
        ).first()
        sort_positions = {
            name: i for i, name in enumerate(sort_key_row.value.split(","), start=1)
        }
        return [
            (self.spec.name, name, position, dtype, sort_positions.get(name))
            for position, (name, dtype) in enumerate(self.read().dtypes, start=1)
        ]


class Warehouse:
    """A database containing the readings, aggregates, regression and audit log tables."""

    def __init__(
        self,
        spark: SparkSession,
        database: str = DEFAULT_DATABASE,
        location: str | None = None,
    ):
        if not re.fullmatch(r"\w+", database):
            raise ValueError(f"{database!r} is not a plain database name")
        self.spark = spark
        self.database = database
        self.location = location
        self.readings = CatalogTable(spark, database, READINGS)
        self.aggregates = CatalogTable(spark, database, AGGREGATES)
        self.regression = CatalogTable(spark, database, REGRESSION)
        self.audit_log = CatalogTable(spark, database, AUDIT_LOG)
        self.tables = (self.readings, self.aggregates, self.regression, self.audit_log)

    def bootstrap(self) -> None:
        """Create the database and tables if missing. Existing tables and data are unchanged."""
        statement = f"CREATE DATABASE IF NOT EXISTS {self.database}"
        if self.location:
            escaped = self.location.replace("\\", "\\\\").replace("'", "\\'")
            statement += f" LOCATION '{escaped}'"
        self.spark.sql(statement)
        for table in self.tables:
            table.create_if_missing()

    def describe(self) -> DataFrame:
        """Return one row of metadata per column, including its table's row count."""
        columns_df = create_literal_df(
            self.spark,
            [column for table in self.tables for column in table.layout()],
            "table_name string, column_name string, column_position int, data_type string,"
            " sort_position int",
        )
        row_count_dfs = [
            table.read().selectExpr(
                f"'{table.spec.name}' AS table_name", "count(*) AS table_rows"
            )
            for table in self.tables
        ]
        return columns_df.join(reduce(DataFrame.union, row_count_dfs), "table_name")


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a uniquely named temporary warehouse and drop its database on exit."""
    database = f"scratch_{uuid.uuid4().hex}"
    try:
        yield Warehouse(
            spark, database, f"{create_scratch_folder(spark, 'warehouse')}/{database}"
        )
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
