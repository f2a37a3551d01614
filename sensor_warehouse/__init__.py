"""Spark jobs for an air-quality sensor warehouse.

Raw measurement records arrive from a REST API, are staged as JSON, flattened
and deduplicated into a date-partitioned fact table, and published as hourly
averages per station and parameter.  Every step is a DataFrame transformation,
so the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``functions`` -- column expressions shared by all jobs (time parsing,
  rounding, path parsing, reply decoding).
* ``sources``   -- reading and writing tables: parquet inputs, JSON staging,
  the ORC fact table, CSV and JDBC snapshots, the REST fetcher.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- named jobs over a folder of tables, each returning a
  DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

from sensor_warehouse.session import ensure_utc, get_or_create_session, scratch_folder

__all__ = ["ensure_utc", "get_or_create_session", "scratch_folder"]
