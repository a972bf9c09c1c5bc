"""Shared DuckDB common table expressions (CTEs) used to build each query's SQL."""

from roadflow.schemas import METRICS, READING_COLUMNS

IS_VALID = "sensor_id IS NOT NULL AND measured_at IS NOT NULL AND isfinite(value) AND value >= 0"

METRIC_COLUMNS = ", ".join(METRICS.columns)


def utc(timestamp: str) -> str:
    """Build SQL that converts a timestamp to naive UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def readings(table: str) -> str:
    """Build the ``readings`` (all rows) and ``valid`` (valid rows only) CTEs for a table."""
    return f"""
    readings AS (SELECT * REPLACE ({utc("measured_at")} AS measured_at) FROM {table}),
    valid AS (SELECT * FROM readings WHERE {IS_VALID})"""


def label(slope: str) -> str:
    return f"""CASE WHEN round({slope}, 13) > 0.01 THEN 'growing'
                    WHEN round({slope}, 13) < -0.01 THEN 'falling' ELSE 'stable' END"""


def metrics(
    name: str = "metrics",
    source: str = "valid",
    start: str = "date_trunc('hour', measured_at)",
    seconds: str = "3600",
) -> str:
    """Build a CTE with the statistics and linear fit for each sensor and window of ``source``."""
    return f"""
    {name} AS (
        SELECT *, avg_cars_per_hour - slope_per_second * mean_x AS intercept,
               {label("slope_per_second")} AS trend_label,
               window_start + to_seconds(window_seconds) AS window_end
        FROM (
            SELECT sensor_id, window_start, window_seconds, count(*) AS records_count,
                   avg(value) AS avg_cars_per_hour, min(value) AS min_cars_per_hour,
                   max(value) AS max_cars_per_hour,
                   coalesce(stddev_samp(value), 0) AS stddev_cars_per_hour,
                   avg(x) AS mean_x, min(measured_at) AS first_at, max(measured_at) AS last_at,
                   min(x) < max(x) AND min(value) < max(value) AS varies,
                   if(varies, regr_slope(value, x), 0) AS slope_per_second,
                   if(varies, least(regr_r2(value, x), 1), 0) AS r2_score
            FROM (
                SELECT sensor_id, measured_at, value, {start} AS window_start,
                       ({seconds})::BIGINT AS window_seconds,
                       floor(epoch(measured_at)) - epoch({start}) AS x
                FROM {source})
            GROUP BY sensor_id, window_start, window_seconds))"""


def metrics_by_size(*sizes: int) -> str:
    """Build the ``metrics`` CTE over valid readings for each window size, given in seconds."""
    start = (
        "make_timestamp((floor(epoch(measured_at) / size) * size)::BIGINT * 1000000)"
    )
    exploded_sql = f"(SELECT *, unnest({list(sizes)}) AS size FROM valid)"
    return metrics(source=exploded_sql, start=start, seconds="size")


def parse_cells_sql(*cells: str) -> str:
    """Build SQL that casts a reading's three text cells to typed columns, null if malformed."""
    timestamp_pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    sensor_id, measured_at, value = (f"trim({cell}, ' ')" for cell in cells)
    return f"""
        CASE WHEN regexp_full_match({sensor_id}, '[0-9]+')
             THEN try_cast({sensor_id} AS UINTEGER)::BIGINT END AS sensor_id,
        CASE WHEN regexp_full_match({measured_at}, '{timestamp_pattern}') AND {measured_at} >= '0001'
             THEN try_cast({measured_at} AS TIMESTAMP) END AS measured_at,
        CASE WHEN regexp_full_match({value}, '{number_pattern}') AND isfinite(try_cast({value} AS DOUBLE))
             THEN try_cast({value} AS DOUBLE) END AS value"""


HISTORY = readings("measurements_history")
DEMO = readings("measurements_demo")
FEED = readings(
    f"(SELECT * REPLACE ({utc('received_at')} AS received_at) FROM measurements_feed)"
)

HISTORY_METRICS = f"{HISTORY}, {metrics()}"

HOURLY_FLOW = f"""
    hourly AS (
        SELECT sensor_id, date_trunc('hour', {utc("measured_at")}) AS window_start,
               avg(value) AS flow, count(*) AS records_count
        FROM measurements_history WHERE {IS_VALID} AND value >= 1 GROUP BY ALL)"""

EXPORT = f"exported AS (SELECT {parse_cells_sql(*READING_COLUMNS)} FROM export_rows)"

# Mask commas inside quotes so they are not treated as delimiters when splitting.
CHUNK_LINES = r"""
    chunk_lines AS (
        SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place) AS line_number,
               CASE WHEN len(pieces) % 2 = 1 THEN string_split(array_to_string(list_transform(
                   pieces, lambda piece, i: if(i % 2 = 0, replace(piece, ',', ';'), piece)),
                   ''), ',')
               END AS cells
        FROM (
            SELECT file_id, place, string_split(line, '"') AS pieces
            FROM (
                SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
                FROM (
                    SELECT file_id, regexp_split_to_array(
                        regexp_replace(content, '^\x{FEFF}', ''), '\r?\n|\r$') AS lines
                    FROM chunk_files))
            WHERE line != '')),
    headers AS (SELECT file_id, cells AS names FROM chunk_lines WHERE line_number = 1)"""

_CHUNK_CELLS = [f"cells[list_position(names, '{name}')]" for name in READING_COLUMNS]

CHUNK_READINGS = f"""{CHUNK_LINES},
    chunk_readings AS (
        SELECT * FROM (
            SELECT file_id, {parse_cells_sql(*_CHUNK_CELLS)}
            FROM chunk_lines JOIN headers USING (file_id)
            WHERE line_number > 1 AND len(cells) = len(names))
        WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND value IS NOT NULL)"""
