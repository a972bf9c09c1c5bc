"""Schemas and sort keys of the stored tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """Storage-independent table definition.

    ``time_column`` is the event-time column used for partition pruning and data skipping.
    ``stamp_column`` defaults to the write timestamp in catalog tables.
    """

    name: str
    columns: dict[str, str]
    sort_key: tuple[str, ...] = ()
    time_column: str | None = None
    stamp_column: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


READING_COLUMNS = {"sensor_id": "bigint", "measured_at": "timestamp", "value": "double"}
READING_KEY = ("sensor_id", "measured_at")

WINDOW_KEY_COLUMNS = {"sensor_id": "bigint", "window_start": "timestamp"}
WINDOW_KEY = tuple(WINDOW_KEY_COLUMNS)

CHECK_COLUMNS = {"check_name": "string", "check_status": "string", "details": "string"}

READINGS = TableSpec(
    "measurements_history", READING_COLUMNS, READING_KEY, "measured_at"
)

FEED = TableSpec("measurements_feed", {**READING_COLUMNS, "received_at": "timestamp"})

QUARANTINE = TableSpec(
    "quarantined_readings", {**READING_COLUMNS, "reason": "string"}, READING_KEY
)

AGGREGATES = TableSpec(
    "traffic_window_aggregates",
    {
        **WINDOW_KEY_COLUMNS,
        "window_end": "timestamp",
        "records_count": "bigint",
        "avg_cars_per_hour": "double",
        "min_cars_per_hour": "double",
        "max_cars_per_hour": "double",
        "stddev_cars_per_hour": "double",
        "calculated_at": "timestamp",
    },
    WINDOW_KEY,
    time_column="window_start",
    stamp_column="calculated_at",
)

REGRESSION = TableSpec(
    "traffic_local_regression",
    {
        **WINDOW_KEY_COLUMNS,
        "window_end": "timestamp",
        "records_count": "bigint",
        "slope_per_second": "double",
        "intercept": "double",
        "r2_score": "double",
        "trend_label": "string",
        "calculated_at": "timestamp",
    },
    WINDOW_KEY,
    time_column="window_start",
    stamp_column="calculated_at",
)

# Combined per-window metrics from the aggregate and regression tables.
METRICS = TableSpec(
    "window_metrics",
    {
        name: dtype
        for name, dtype in (AGGREGATES.columns | REGRESSION.columns).items()
        if name != "calculated_at"
    },
    WINDOW_KEY,
    time_column="window_start",
)

AUDIT_LOG = TableSpec(
    "quality_checks",
    {**CHECK_COLUMNS, "checked_at": "timestamp"},
    ("checked_at",),
    stamp_column="checked_at",
)
