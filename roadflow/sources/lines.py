"""Read text files as lines with source file metadata. Large files are split across tasks."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.functions.expressions import named_columns
from roadflow.functions.parsing import strip_carriage_return


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read LF- or CRLF-terminated lines, dropping any leading byte-order mark."""
    return spark.read.text(path, lineSep="\n").select(
        *named_columns(
            file_path="_metadata.file_path",
            file_name="_metadata.file_name",
            split_start="_metadata.file_block_start",
            line=strip_carriage_return("value"),
        )
    )


def with_position(lines_df: DataFrame) -> DataFrame:
    """Add a ``position`` column that increases monotonically within each file, without a shuffle.

    The high bits hold the start offset of the file split in kilobytes, and the low 33 bits hold
    the line index within the task.
    """
    task_line_index = "monotonically_increasing_id() & (shiftleft(1L, 33) - 1)"
    position = f"shiftleft(split_start div 1024, 33) + ({task_line_index})"
    return lines_df.select("*", *named_columns(position=position))
