"""Tables stored as folders of Parquet files."""

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, closing, suppress
from datetime import date
from itertools import compress
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.functions.clock import utc_month
from roadflow.schemas import TableSpec
from roadflow.session import session_setting
from roadflow.sources import files
from roadflow.sources.table import Table, create_literal_df

MONTH_COLUMN = "utc_month"

_MAX_CONCURRENT_READS = 32


def use_microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write TIMESTAMP_MICROS, since Spark's default INT96 has no column statistics."""
    return session_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def read_in_splits(
    spark: SparkSession, path: str, ddl: str, split_bytes: int
) -> DataFrame:
    """Read all rows, limiting each task to about ``split_bytes``. Row groups are never split.

    Spark reads the split size at scan time from the session that opened the files. The files are
    therefore opened in a copy of the session, so other scans are unaffected.
    """
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # Application-level configs cannot be set per session and do not need to be copied.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    scan_session.conf.set(
        "spark.sql.files.maxPartitionBytes", min(split_bytes, max_partition_bytes)
    )
    # A union uses the session of its left side, and the optimizer prunes the empty relation.
    return create_literal_df(spark, [], ddl).union(
        scan_session.read.schema(ddl).parquet(path)
    )


def find_non_empty_paths(spark: SparkSession, paths: Collection[str]) -> list[str]:
    """Return the files or folders that contain rows. Reads only footers, usually one per path."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    reader_cls = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    input_file_cls = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )

    def read_row_count(file_status) -> int:
        with closing(
            reader_cls.open(input_file_cls.fromStatus(file_status, hadoop_conf))
        ) as reader:
            return reader.getRecordCount()

    def has_rows(path: str) -> bool:
        return any(map(read_row_count, files.iter_data_files(spark, path)))

    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        return list(compress(paths, pool.map(has_rows, paths)))


def write_parquet(
    df: DataFrame,
    folder: str,
    mode: str = "error",
    partition_by: str | None = None,
    partition_overwrite_mode: str = "static",
) -> None:
    """Write Parquet with timestamp statistics for data skipping, plus a ``_SUCCESS`` marker."""
    writer = df.write.option("partitionOverwriteMode", partition_overwrite_mode).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    with use_microsecond_timestamps(df.sparkSession):
        writer.parquet(folder, mode=mode, partitionBy=partition_by)


def replace_parquet(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Overwrite the folder's previous output, whether complete or partial, with ``df``."""
    files.require_replaceable(
        df, folder, f"{partition_by}=*" if partition_by else "part-*.parquet"
    )
    write_parquet(df, folder, "overwrite", partition_by)


def repartition_by_month(df: DataFrame, time_column: str) -> DataFrame:
    """Rebalance previously shuffled rows by month into evenly sized partitions.

    Otherwise every task would write a small file to every month partition.
    """
    return (
        df.withColumn(MONTH_COLUMN, utc_month(time_column))
        .hint("rebalance", MONTH_COLUMN)
        .drop(MONTH_COLUMN)
    )


class ParquetTable(Table):
    """A folder of Parquet files, each sorted by the table's sort key."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        super().__init__(spark, spec)
        self.folder = folder

    @classmethod
    def under(cls, spark: SparkSession, parent: str, spec: TableSpec) -> Self:
        """Return the table located in the ``spec.name`` subfolder of ``parent``."""
        return cls(spark, f"{parent}/{spec.name}", spec)

    def read(self) -> DataFrame:
        return self._scan(self.spec.ddl).select(*self.spec.columns)

    def write(self, df: DataFrame, replace: bool = False) -> None:
        if replace:
            replace_parquet(self._sorted(df), self.folder)
        else:
            write_parquet(self._sorted(df), self.folder, "append")

    def _scan(self, ddl: str) -> DataFrame:
        if not files.exists(self.spark, self.folder):
            return create_literal_df(self.spark, [], ddl)
        return self.spark.read.schema(ddl).parquet(self.folder)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.select(*self.spec.columns).sortWithinPartitions(*self.spec.sort_key)


class MonthlyTable(ParquetTable):
    """A Parquet table partitioned by UTC month, with per-partition reads and overwrites."""

    def months(self) -> list[date]:
        """Return the first day of each month that has a partition."""
        partition_names = files.list_entry_names(
            self.spark, self.folder, f"{MONTH_COLUMN}=????-??"
        )
        return [
            date.fromisoformat(f"{name.partition('=')[2]}-01")
            for name in partition_names
        ]

    def month_folder(self, month: date) -> str:
        return f"{self.folder}/{MONTH_COLUMN}={_label(month)}"

    def read_months(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read the months from ``start`` to ``end`` inclusive, pruning all other partitions."""
        month = col(MONTH_COLUMN)
        in_range = month.between(_label(start or date.min), _label(end or date.max))
        return (
            self._scan(f"{self.spec.ddl}, {MONTH_COLUMN} string")
            .filter(in_range)
            .drop(MONTH_COLUMN)
        )

    def write(self, df: DataFrame, replace: bool = False) -> None:
        if replace:
            replace_parquet(self._by_month(df), self.folder, MONTH_COLUMN)
        else:
            write_parquet(self._by_month(df), self.folder, "append", MONTH_COLUMN)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the month partitions present in ``df``, which may be read from this table.

        Existing files stay in place until all new ones are written.
        """
        write_parquet(
            self._by_month(df), self.folder, "overwrite", MONTH_COLUMN, "dynamic"
        )

    def replace_month(self, month: date, df: DataFrame) -> None:
        """Overwrite one month partition with its rows from ``df``, even if there are none."""
        month_df = df.filter(utc_month(self.spec.time_column) == _label(month))
        ParquetTable(self.spark, self.month_folder(month), self.spec).write(
            month_df, replace=True
        )

    def clear_month(self, month: date) -> None:
        self.replace_month(month, create_literal_df(self.spark, [], self.spec.ddl))

    def _by_month(self, df: DataFrame) -> DataFrame:
        df = df.select(
            *self.spec.columns, utc_month(self.spec.time_column).alias(MONTH_COLUMN)
        )
        return df.sortWithinPartitions(MONTH_COLUMN, *self.spec.sort_key)


def _label(month: date) -> str:
    return f"{month.year:04d}-{month.month:02d}"
