"""Clustering of daily traffic patterns, such as morning peak, evening peak or weekend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from roadflow.functions.expressions import named_columns
from roadflow.functions.udfs import collect_in_order
from roadflow.operators.series import HOURS_PER_DAY, aggregate_complete_days
from roadflow.schemas import TableSpec
from roadflow.sources.table import Table
from roadflow.sources.workspace import materialize

CENTRES = TableSpec(
    "day_shape_centres",
    {"cluster_id": "int", "days_count": "bigint", "centre": "array<double>"},
    ("cluster_id",),
)


def compute_day_shapes(hourly_flows: DataFrame) -> DataFrame:
    """Compute each complete sensor-day's ``shape``: its 24 hourly flows divided by their mean."""
    days = aggregate_complete_days(
        hourly_flows, flows=collect_in_order("flow", "window_start"), level="avg(flow)"
    )
    return days.select(
        "sensor_id",
        "utc_date",
        *named_columns(shape="transform(flows, f -> f / level)"),
    )


def cluster_days(
    hourly_flows: DataFrame, centres_table: Table, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each complete sensor-day to a k-means cluster, with its distance from the centre.

    Overwrites ``centres_table`` with the mean shape and size of each cluster.
    """
    day_shapes = materialize(compute_day_shapes(hourly_flows)).withColumn(
        "features", array_to_vector(col("shape"))
    )
    if day_shapes.isEmpty():
        assignments = day_shapes.withColumn("cluster_id", lit(0))
    else:
        k_means = KMeans(
            k=num_clusters, maxIter=100, seed=seed, predictionCol="cluster_id"
        )
        assignments = k_means.fit(day_shapes).transform(day_shapes)

    hourly_means_sql = ", ".join(f"avg(shape[{hour}])" for hour in range(HOURS_PER_DAY))
    cluster_aggregates = named_columns(
        days_count="count(*)", centre=f"array({hourly_means_sql})"
    )
    centres_table.write(
        assignments.groupBy("cluster_id").agg(*cluster_aggregates), replace=True
    )

    squared_distance_sql = " + ".join(
        f"pow(shape[{hour}] - centre[{hour}], 2)" for hour in range(HOURS_PER_DAY)
    )
    return assignments.join(broadcast(centres_table.read()), "cluster_id").select(
        "sensor_id",
        "utc_date",
        "cluster_id",
        *named_columns(distance=f"sqrt({squared_distance_sql})"),
    )
