"""Fixed schemas of the warehouse tables.

Schemas are always declared, never inferred: inference per file lets types
drift (a file holding only integer values would store ``value`` as a long).
"""

from pyspark.sql import types as T

# The twelve parameter names the measurements API publishes.
KNOWN_PARAMETERS = (
    "pm1", "pm10", "pm25", "um003", "um005", "um010", "um025", "um050", "um100",
    "temperature", "humidity", "pressure",
)

DATE_STRUCT = T.StructType([
    T.StructField("utc", T.StringType()),
    T.StructField("local", T.StringType()),
])

COORDINATES_STRUCT = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# One measurement record as the API returns it.
MEASUREMENT = T.StructType([
    T.StructField("locationId", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("date", DATE_STRUCT),
    T.StructField("unit", T.StringType()),
    T.StructField("coordinates", COORDINATES_STRUCT),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("isMobile", T.BooleanType()),
    T.StructField("isAnalysis", T.BooleanType()),
    T.StructField("entity", T.StringType()),
    T.StructField("sensorType", T.StringType()),
])

# A staged record: the measurement plus the file it was staged in.
STAGED = T.StructType([T.StructField("file_path", T.StringType())] + list(MEASUREMENT.fields))

# A reply body of the measurements API; only ``results`` is used.
RESPONSE_BODY = T.StructType([
    T.StructField("results", T.ArrayType(MEASUREMENT)),
])

# The fact table as stored: typed, partitioned by the UTC date of ``utc``.
READING = T.StructType([
    T.StructField("locationId", T.LongType()),
    T.StructField("utc", T.TimestampType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

READING_PARTITIONED = T.StructType(list(READING.fields) + [T.StructField("utc_date", T.DateType())])

# The published hourly snapshot.
SNAPSHOT = T.StructType([
    T.StructField("locationId", T.LongType()),
    T.StructField("utc_timestamp", T.TimestampType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("hourly_avg_value", T.DoubleType()),
])

# Quarantined staged records.
REJECTED = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("locationId", T.LongType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("utc_text", T.StringType()),
])

FACT_COLUMNS = ("locationId", "utc", "parameter", "value")
