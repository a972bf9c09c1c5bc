"""Per-second sensor aggregates, packed into arrays of several seconds to reduce shuffle size.

Nearly every second has one reading, so grouping by second does not reduce the row count. A *pack*
is one row with a separate aggregate for each of its seconds: per-second data needs eight times
fewer rows, and duplicate timestamps from a frozen clock still benefit from map-side aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode

from roadflow.functions.expressions import named_columns

PACK_SECONDS = 8


def pack_seconds(
    readings: DataFrame, *keys: Column, width: int = PACK_SECONDS, **aggregates: str
) -> DataFrame:
    """Group by sensor, ``pack_start`` (epoch seconds) and ``keys``, with one array per aggregate.

    ``aggregates`` are SQL templates in which ``{value}`` stands for the values of one second. A
    pack spans ``width`` seconds, which must be a power of two. Empty slots use as much memory as
    populated ones, so use a smaller width when computing more aggregates per second.
    """
    slot = f"unix_seconds(measured_at) & {width - 1}"
    slot_values = [f"if(slot = {index}, value, NULL)" for index in range(width)]
    array_exprs = {
        name: f"array({', '.join(template.format(value=value) for value in slot_values)})"
        for name, template in aggregates.items()
    }
    pack_start = named_columns(pack_start="unix_seconds(measured_at) - slot")
    return (
        readings.withColumn("slot", expr(slot))
        .groupBy("sensor_id", *pack_start, *keys)
        .agg(*named_columns(**array_exprs))
    )


def unpack_seconds(packs: DataFrame, *array_cols: str) -> DataFrame:
    """Explode to one row per ``second`` where the first array is non-null, without a shuffle."""
    first_col, *other_cols = array_cols
    passthrough_cols = [
        name for name in packs.columns if name not in ("pack_start", *array_cols)
    ]
    return (
        packs.select("*", posexplode(first_col).alias("slot", "figure"))
        .filter("figure IS NOT NULL")
        .select(
            *passthrough_cols,
            *named_columns(second="pack_start + slot", **{first_col: "figure"}),
            *named_columns(**{name: f"{name}[slot]" for name in other_cols}),
        )
    )
