"""Spark jobs that turn road-sensor readings into flow statistics, trends and alerts.

A reading is ``(sensor_id, measured_at, value)``, with ``value`` in cars per hour.
"""

__version__ = "0.1.0"
