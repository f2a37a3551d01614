"""Air quality index, and how community stations compare with reference monitors."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensor_warehouse.functions.timeparse import utc_day
from sensor_warehouse.operators.facts import parse_stored, valid
from sensor_warehouse.operators.hourly import hourly_means

# India's national scale for particles: 24-hour concentrations in µg/m³ and the index at each.
INDEX_POINTS = (0, 50, 100, 200, 300, 400, 500)
CONCENTRATION_POINTS = {"pm25": (0, 30, 60, 90, 120, 250, 380), "pm10": (0, 50, 100, 250, 350, 430, 510)}

REFERENCE_ENTITY = "Governmental Organization"
EARTH_RADIUS_KM = 6371.0
# Widths of the search cells, as parts of the earth's radius: about 100, 400 and 1,600 km, then everywhere.
CELL_WIDTHS = (1 / 64, 1 / 16, 1 / 4, 2.0)


def measured_hours(readings: DataFrame, *parameters: str) -> DataFrame:
    """Unrounded hourly means of real measurements (0 or more) of the given parameters."""
    rows = readings.where(F.col("parameter").isin(*parameters) & (F.col("value") >= 0))
    return hourly_means(valid(parse_stored(rows)), rounded=False)


def index_at(concentration: Column, points: tuple[int, ...]) -> Column:
    """Index on the straight lines between the scale's points; the highest one beyond them."""
    out = F.lit(float(INDEX_POINTS[-1]))
    for (low, at), (high, to) in reversed(list(pairwise(zip(points, INDEX_POINTS)))):
        out = F.when(concentration <= high, at + (concentration - low) * (to - at) / (high - low)).otherwise(out)
    return out


def daily_air_quality_index(readings: DataFrame) -> DataFrame:
    """Per station and UTC day the higher of the particle indexes, pm25 if they are equal."""
    days = (measured_hours(readings, *CONCENTRATION_POINTS)
            .groupBy("locationId", utc_day("utc_timestamp").alias("day"), "parameter")
            .agg(F.avg("mean").alias("concentration"), F.count("*").cast("int").alias("n_hours")))
    index = F.coalesce(*[F.when(F.col("parameter") == name, index_at(F.col("concentration"), points))
                         for name, points in CONCENTRATION_POINTS.items()])
    main = F.max(F.struct(F.round(index, 8).alias("index"), (F.col("parameter") == "pm25").alias("first"),
                          "parameter", "n_hours"))
    return days.groupBy("locationId", "day").agg(main.alias("main")).select(
        "locationId", "day", F.round("main.index").cast("int").alias("air_quality_index"),
        F.col("main.parameter").alias("main_parameter"), "main.n_hours")


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(width: float) -> list[Column]:
    """Cell of a place on the unit sphere, cut into cubes; this has no seam and no poles."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(x / width).cast("int") for x in place]


def nearest_references(stations: DataFrame, references: DataFrame) -> DataFrame:
    """Nearest of ``references`` for each of ``stations``: ``locationId, reference_id, distance_km``.

    Both have ``locationId, latitude, longitude``.  Stations meet the references of their own and the
    bordering cells only.  Whoever finds none within a cell's width looks again in wider cells, so
    few pairs are compared and the nearest is never missed.  Ties go to the smaller ``locationId``.
    """
    todo, found = stations.select("locationId", "latitude", "longitude"), None
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    for width in CELL_WIDTHS:
        asked = todo
        for name, cell in zip("xyz", _cell(width)):
            asked = asked.withColumn(name, cell)
        for name in "xyz":
            asked = asked.withColumn("_step", F.explode(around)).withColumn(name, F.col(name) + F.col("_step")).drop("_step")
        offered = references.select(F.col("locationId").alias("reference_id"), F.col("latitude").alias("_lat"),
                                    F.col("longitude").alias("_lon"), *[c.alias(n) for n, c in zip("xyz", _cell(width))])
        distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
        near = (asked.join(offered, ["x", "y", "z"])
                .groupBy("locationId").agg(F.min(F.struct(distance.alias("distance_km"), "reference_id")).alias("best"))
                .select("locationId", "best.reference_id", "best.distance_km")
                .where(2 * F.sin(F.col("distance_km") / (2 * EARTH_RADIUS_KM)) <= width).checkpoint(eager=True))
        found = near if found is None else found.unionByName(near)
        todo = todo.join(near, "locationId", "left_anti")
    return found


def reference_station_check(readings: DataFrame, city: DataFrame) -> DataFrame:
    """Compare each community station's hourly pm25 with its nearest reference station.

    ``city`` is the station dimension.  Only stations with hourly means and coordinates take part.
    """
    hours = measured_hours(readings, "pm25").select("locationId", "utc_timestamp", "mean").checkpoint(eager=True)
    placed = (city.where("latitude IS NOT NULL AND longitude IS NOT NULL")
              .join(hours.select("locationId").distinct(), "locationId", "left_semi")
              .select("locationId", "latitude", "longitude",
                      F.coalesce(F.col("entity") == REFERENCE_ENTITY, F.lit(False)).alias("is_reference"))
              .checkpoint(eager=True))
    others = placed.where("NOT is_reference")
    nearest = nearest_references(others, placed.where("is_reference"))
    reference = hours.select(F.col("locationId").alias("reference_id"), "utc_timestamp", F.col("mean").alias("reference"))
    both = hours.join(nearest, "locationId").join(reference, ["reference_id", "utc_timestamp"])

    def varies(column: str) -> Column:
        return F.min(F.round(column, 8)) < F.max(F.round(column, 8))

    compared = both.groupBy("locationId").agg(
        F.count("*").alias("n_hours"), F.avg(F.col("mean") - F.col("reference")).alias("mean_difference"),
        F.when(varies("mean") & varies("reference"), F.try_divide(  # corr() fails where a side is constant
            F.covar_pop("mean", "reference"), F.stddev_pop("mean") * F.stddev_pop("reference"))).alias("correlation"))
    return (others.select("locationId").join(nearest, "locationId", "left").join(compared, "locationId", "left")
            .select("locationId", "reference_id", "distance_km", F.coalesce("n_hours", F.lit(0)).alias("n_hours"),
                    "mean_difference", "correlation"))
