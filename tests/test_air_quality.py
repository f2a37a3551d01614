"""Air quality jobs on small cases worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensor_warehouse.operators import air_quality as aq
from sensor_warehouse.operators import catalog, units

READINGS = "locationId bigint, utc string, parameter string, value double"


def test_index_follows_the_worse_parameter(spark):
    rows = [(1, "2024-03-01T00:10:00Z", "pm25", 40.0), (1, "2024-03-01T00:20:00Z", "pm25", 50.0),
            (1, "2024-03-01T05:00:00Z", "pm25", 75.0),  # the hours' means are 45 and 75, so 60 gives 100
            (1, "2024-03-01T05:00:00Z", "pm25", -999.0), (1, "2024-03-01T06:00:00Z", "pm10", 175.0),  # 150
            (2, "2024-03-01T01:00:00Z", "pm25", 30.0), (2, "2024-03-01T01:00:00Z", "pm10", 50.0),  # both 50
            (3, "2024-03-01T01:00:00Z", "pm25", 900.0), (4, "2024-03-01T01:00:00Z", "PM25", 10.0)]
    day = dt.date(2024, 3, 1)
    found = sorted(map(tuple, aq.daily_air_quality_index(spark.createDataFrame(rows, READINGS)).collect()))
    assert found == [(1, day, 150, "pm10", 1), (2, day, 50, "pm25", 1), (3, day, 500, "pm25", 1)]


def test_fahrenheit_is_averaged_as_celsius(spark):
    rows = [(1, "2024-03-01T00:10:00Z", "temperature", 50.0), (1, "2024-03-01T00:20:00Z", "temperature", 68.0),
            (2, "2024-03-01T00:10:00Z", "temperature", -999.0), (3, "2024-03-01T00:10:00Z", "pressure", 1000.0)]
    sensors = [(1, dt.date(2024, 1, 1), 1, "temperature", "c"), (2, dt.date(2024, 2, 1), 1, "temperature", "F"),
               (3, dt.date(2024, 3, 1), 1, "temperature", None), (4, dt.date(2024, 2, 1), 2, "temperature", "f")]
    found = units.hourly_average_normalized(spark.createDataFrame(rows, READINGS), spark.createDataFrame(
        sensors, "entry_id bigint, listed_on date, locationId bigint, parameter string, unit string"))
    assert sorted((r.locationId, r.unit, r.hourly_avg_value, r.n_readings) for r in found.collect()) == sorted(
        [(1, "c", 15.0, 2), (2, "c", -999.0, 1), (3, None, 1000.0, 1)], key=lambda r: r[0])


def test_nearest_reference_at_any_distance(spark):
    stations = spark.createDataFrame([(1, 10.0, 179.9), (2, 89.9, 0.0), (3, -80.0, 20.0)],
                                     "locationId bigint, latitude double, longitude double")
    references = spark.createDataFrame([(7, 10.0, -179.9), (8, 10.0, 170.0), (9, 89.9, 180.0), (6, 10.0, -179.9)],
                                       "locationId bigint, latitude double, longitude double")
    found = {r.locationId: (r.reference_id, r.distance_km) for r in aq.nearest_references(stations, references).collect()}
    assert found[1] == (6, pytest.approx(21.9, abs=0.1))  # across the date line; the smaller id of two equals
    assert found[2] == (9, pytest.approx(22.2, abs=0.1))  # across the pole
    place = aq.distance_km(F.lit(-80.0), F.lit(20.0), F.col("latitude"), F.col("longitude"))
    assert found[3][1] == pytest.approx(references.agg(F.min(place)).first()[0])


def test_station_against_its_reference(spark):
    rows = [(s, f"2024-03-01T0{h}:00:00Z", "pm25", v) for s, values in ((1, (5.0, 7.0, 9.0)), (2, (4.0, 5.0, 6.0)), (3, (1.0, 1.0)))
            for h, v in enumerate(values)]
    city = spark.createDataFrame([(1, 1.0, 1.0, None), (2, 1.0, 1.1, aq.REFERENCE_ENTITY), (3, 1.0, 1.2, "Community Organization")],
                                 "locationId bigint, latitude double, longitude double, entity string")
    readings = spark.createDataFrame(rows, READINGS)
    found = {r.locationId: r for r in aq.reference_station_check(readings, city).collect()}
    assert (found[1].reference_id, found[1].n_hours, found[1].mean_difference) == (2, 3, 2.0)
    assert found[1].correlation == pytest.approx(1.0)
    assert (found[3].n_hours, found[3].mean_difference, found[3].correlation) == (2, -3.5, None)
    alone = aq.reference_station_check(readings, city.where("locationId <> 2")).collect()
    assert sorted((r.locationId, r.reference_id, r.distance_km, r.n_hours) for r in alone) == [(1, None, None, 0), (3, None, None, 0)]


def test_catalog_changes(spark):
    sensors = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1, "pm1"), (dt.date(2024, 2, 1), 1, "pm25"), (dt.date(2024, 2, 1), 1, "pm10"), (dt.date(2024, 2, 1), 1, "x")],
        "listed_on date, locationId bigint, parameter string")
    old = spark.createDataFrame([(1, "pm10"), (1, "pm1pm25")], "locationId bigint, parameter string")
    found = {(r.parameter, r.change) for r in catalog.catalog_changes(old, catalog.listed_pairs(sensors)).collect()}
    assert found == {("pm25", "added"), ("pm10", "kept"), ("pm1pm25", "removed")}
    assert catalog.listed_pairs(sensors.limit(0)) is None
