"""Column expressions shared by the jobs; all run JVM-side inside codegen."""

from sensor_warehouse.functions.paths import path_ingest_date, path_parameter, path_station, staged_path
from sensor_warehouse.functions.rounding import round_mean
from sensor_warehouse.functions.timeparse import ISO_INSTANT_PATTERN, parse_instant, utc_day, utc_hour

__all__ = [
    "ISO_INSTANT_PATTERN", "parse_instant", "utc_day", "utc_hour", "round_mean",
    "path_ingest_date", "path_parameter", "path_station", "staged_path",
]
