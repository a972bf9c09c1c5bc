"""Helpers for running NumPy functions as vectorized UDFs."""

import importlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from roadflow.functions.segments import lengths_to_offsets


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(importlib.import_module("roadflow"))


def series_udf(
    func: Callable[..., Sequence], output_schema: str
) -> Callable[[str], Column]:
    """Build an Arrow UDF that maps an array of structs to an array of ``output_schema`` structs.

    ``func`` is called once per batch with the series offsets, then one flattened array per field.
    It returns the series index of each output row, then one array per output field.
    """
    register_pickle_by_value()
    result_type = ArrayType(DataType.fromDDL(output_schema))
    fields = list(to_arrow_type(result_type.elementType))

    def apply(series: pa.Array) -> pa.Array:
        columns = (
            field.to_numpy(zero_copy_only=False) for field in series.flatten().flatten()
        )
        with np.errstate(all="ignore"):
            series_ids, *results = func(
                lengths_to_offsets(series.value_lengths().to_numpy()), *columns
            )
        arrays = [
            pa.array(values, field.type) for values, field in zip(results, fields)
        ]
        rows = pa.StructArray.from_arrays(arrays, fields=fields)
        offsets = lengths_to_offsets(np.bincount(series_ids, minlength=len(series)))
        return pa.ListArray.from_arrays(
            offsets, rows.take(np.argsort(series_ids, kind="stable"))
        )

    return arrow_udf(apply, result_type)


def collect_in_order(value_expr: str, order_by: str) -> Column:
    """Aggregate ``value_expr`` into one array per group, sorted by ``order_by``."""
    return expr(
        f"sort_array(collect_list(struct({order_by} AS place, {value_expr} AS item))).item"
    )
