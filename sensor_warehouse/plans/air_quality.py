"""Air quality jobs: the daily index, hourly means in common units, checks against reference monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensor_warehouse.operators import air_quality as aq
from sensor_warehouse.operators import units
from sensor_warehouse.operators.dimensions import dim_city
from sensor_warehouse.plans.dimensions import DIM_CITY_SQL
from sensor_warehouse.plans.sqlparts import STORED_FACTS, rounded
from sensor_warehouse.sources.tables import read_table


def daily_air_quality_index(spark: SparkSession, tables: str) -> DataFrame:
    """Air quality index of every station and UTC day, with the parameter that sets it."""
    return aq.daily_air_quality_index(read_table(spark, tables, "readings"))


DAILY_AIR_QUALITY_INDEX_SQL = f"""
WITH scale(parameter, low, high, first, last) AS (VALUES
  ('pm25', 0, 30, 0, 50), ('pm25', 30, 60, 50, 100), ('pm25', 60, 90, 100, 200), ('pm25', 90, 120, 200, 300),
  ('pm25', 120, 250, 300, 400), ('pm25', 250, 380, 400, 500),
  ('pm10', 0, 50, 0, 50), ('pm10', 50, 100, 50, 100), ('pm10', 100, 250, 100, 200), ('pm10', 250, 350, 200, 300),
  ('pm10', 350, 430, 300, 400), ('pm10', 430, 510, 400, 500)),
h AS (SELECT locationId, parameter, date_trunc('hour', utc) AS t, avg(value) AS m FROM ({STORED_FACTS})
      WHERE parameter IN ('pm25', 'pm10') AND value >= 0 GROUP BY 1, 2, 3),
d AS (SELECT locationId, parameter, CAST(t AS DATE) AS day, avg(m) AS c, count(*) AS n FROM h GROUP BY 1, 2, 3),
i AS (SELECT d.*, round(coalesce(first + (c - low) * (last - first) / (high - low), 500), 8) AS idx
      FROM d LEFT JOIN scale s ON s.parameter = d.parameter AND c >= low AND c < high)
SELECT locationId, day, CAST(round(idx) AS INTEGER) AS air_quality_index, parameter AS main_parameter,
       CAST(n AS INTEGER) AS n_hours
FROM i QUALIFY row_number() OVER (PARTITION BY locationId, day ORDER BY idx DESC, parameter DESC) = 1
"""


def hourly_average_normalized(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly means of the stored facts in common units, as the sensor listing gives them."""
    return units.hourly_average_normalized(read_table(spark, tables, "readings"), read_table(spark, tables, "sensors"))


HOURLY_AVERAGE_NORMALIZED_SQL = f"""
WITH u AS (SELECT locationId, parameter, lower(unit) AS unit FROM sensors WHERE unit IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY locationId, parameter ORDER BY listed_on DESC, entry_id DESC) = 1),
f AS (SELECT f.*, u.unit, CASE WHEN u.unit = 'f' AND value <> -999 THEN (value - 32) * 5 / 9 ELSE value END AS v
      FROM ({STORED_FACTS}) f LEFT JOIN u ON u.locationId = f.locationId AND u.parameter = f.parameter)
SELECT locationId, date_trunc('hour', utc) AS utc_timestamp, parameter,
       CASE unit WHEN 'f' THEN 'c' WHEN 'mb' THEN 'hpa' WHEN 'ug/m3' THEN 'µg/m³' ELSE unit END AS unit,
       {rounded('avg(v)')} AS hourly_avg_value, count(*) AS n_readings
FROM f GROUP BY 1, 2, 3, 4
"""


def reference_station_check(spark: SparkSession, tables: str) -> DataFrame:
    """Each community station's hourly pm25 against the nearest governmental station."""
    return aq.reference_station_check(read_table(spark, tables, "readings"),
                                      dim_city(read_table(spark, tables, "measurements")))


REFERENCE_STATION_CHECK_SQL = f"""
WITH h AS (SELECT locationId, date_trunc('hour', utc) AS t, avg(value) AS m FROM ({STORED_FACTS})
           WHERE parameter = 'pm25' AND value >= 0 GROUP BY 1, 2),
s AS (SELECT locationId, radians(latitude) AS lat, radians(longitude) AS lon,
             coalesce(entity = 'Governmental Organization', false) AS ref
      FROM ({DIM_CITY_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND locationId IN (SELECT locationId FROM h)),
n AS (SELECT a.locationId, b.locationId AS reference_id, 2 * 6371 * asin(sqrt(least(1.0,
             pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_km
      FROM s a LEFT JOIN s b ON b.ref WHERE NOT a.ref
      QUALIFY row_number() OVER (PARTITION BY a.locationId ORDER BY distance_km, b.locationId) = 1)
SELECT n.locationId, n.reference_id, n.distance_km, count(r.m) AS n_hours, avg(o.m - r.m) AS mean_difference,
       CASE WHEN min(round(o.m, 8)) FILTER (WHERE r.m IS NOT NULL) < max(round(o.m, 8)) FILTER (WHERE r.m IS NOT NULL)
             AND min(round(r.m, 8)) < max(round(r.m, 8)) THEN corr(o.m, r.m) END AS correlation
FROM n LEFT JOIN h o ON o.locationId = n.locationId LEFT JOIN h r ON r.locationId = n.reference_id AND r.t = o.t
GROUP BY 1, 2, 3
"""
