"""The station catalog: which (station, parameter) pairs to fetch and load.

The catalog is typed by hand, so a list can repeat a name, fuse several names
into one (``um010um100pressure``) or be empty.  Pairs are deduplicated and
marked valid when the name is one the API publishes.  Staged files are judged
by their path: the path's station and parameter must be a catalogued pair.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensor_warehouse.functions.paths import path_in_days, path_ingest_date, path_parameter, path_station
from sensor_warehouse.functions.timeparse import as_date
from sensor_warehouse.operators.sizing import broadcast_if_small
from sensor_warehouse.schemas import KNOWN_PARAMETERS


def is_known(parameter) -> F.Column:
    return F.coalesce(parameter.isin(*KNOWN_PARAMETERS), F.lit(False))


def catalog_pairs(stations: DataFrame) -> DataFrame:
    """Distinct (locationId, parameter) pairs, text as typed, with a ``valid`` flag."""
    pairs = stations.select("locationId", F.explode("parameters").alias("parameter")).distinct()
    return pairs.select("locationId", "parameter", is_known(F.col("parameter")).alias("valid"))


def valid_pairs(stations: DataFrame) -> DataFrame:
    return catalog_pairs(stations).where("valid").select("locationId", "parameter")


def all_pairs(stations: DataFrame) -> DataFrame:
    return catalog_pairs(stations).select("locationId", "parameter")


def listed_pairs(sensors: DataFrame) -> DataFrame | None:
    """Pairs with a known parameter in the newest listing of the API; None without any listing."""
    newest = sensors.agg(F.max("listed_on")).first()[0]
    if newest is None:
        return None
    return (sensors.where((F.col("listed_on") == F.lit(newest)) & is_known(F.col("parameter")))
            .select("locationId", "parameter").distinct())


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every pair of either catalog with its ``change``: added, removed or kept."""
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    change = F.when(F.bool_and("_new"), "added").when(F.bool_or("_new"), "kept").otherwise("removed")
    return both.groupBy("locationId", "parameter").agg(change.alias("change"))


def catalog_audit(stations: DataFrame) -> DataFrame:
    """Findings per station: repeated names, unknown names and empty lists."""
    listed = (stations.select("locationId", F.explode("parameters").alias("parameter"))
              .groupBy("locationId", "parameter").agg(F.count(F.lit(1)).cast("int").alias("n_listed")))
    repeated = listed.where(F.col("n_listed") > 1).select(
        "locationId", "parameter", F.lit("repeated").alias("issue"), "n_listed")
    unknown = listed.where(~is_known(F.col("parameter"))).select(
        "locationId", "parameter", F.lit("unknown").alias("issue"), "n_listed")
    empty = stations.where(F.size("parameters") == 0).select(
        "locationId", F.lit(None).cast("string").alias("parameter"),
        F.lit("empty_list").alias("issue"), F.lit(0).alias("n_listed"))
    return repeated.unionByName(unknown).unionByName(empty)


def with_path_parts(measurements: DataFrame) -> DataFrame:
    return (measurements
            .withColumn("ingest_date", path_ingest_date("file_path"))
            .withColumn("req_location_id", path_station("file_path"))
            .withColumn("req_parameter", path_parameter("file_path")))


def catalog_lookup(pairs: DataFrame) -> DataFrame:
    """Catalog pairs prepared for path matching: distinct, materialised, broadcast when small."""
    return broadcast_if_small(pairs.select(
        F.col("locationId").alias("_pair_station"), F.col("parameter").alias("_pair_parameter")).distinct())


def restrict_to_catalog(measurements: DataFrame, pairs: DataFrame | None = None,
                        lookup: DataFrame | None = None) -> DataFrame:
    """Staged records whose *path* names a catalogued pair (record fields ignored).

    Pass ``lookup`` (from :func:`catalog_lookup`) to reuse one prepared
    catalog across many batches.
    """
    if lookup is None:
        lookup = catalog_lookup(pairs)
    cond = ((path_station(F.col("file_path")) == F.col("_pair_station"))
            & (path_parameter(F.col("file_path")) == F.col("_pair_parameter")))
    return measurements.join(lookup, cond, "left_semi")


def staged_days(measurements: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Staged records of ingest days ``start``..``end`` with their request key."""
    lo, hi = as_date(start), as_date(end)
    parts = with_path_parts(measurements.where(path_in_days("file_path", lo, hi)))
    return parts.where((F.col("ingest_date") >= F.lit(lo)) & (F.col("ingest_date") <= F.lit(hi)))


def request_table(pairs: DataFrame, start: str | dt.date, end: str | dt.date,
                  base: str, limit: int = 1000) -> DataFrame:
    """Every pair for every day of the window, with its request address."""
    lo, hi = as_date(start), as_date(end)
    if lo > hi:
        raise ValueError(f"window start {lo} is after its end {hi}")
    days = F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))
    req = pairs.select("locationId", "parameter", F.explode(days).alias("ingest_date"))
    req = req.withColumn("date_to", F.date_add("ingest_date", 1))
    url = F.concat(
        F.lit(base), F.lit("?location_id="), F.col("locationId").cast("string"),
        F.lit("&parameter="), F.col("parameter"),
        F.lit("&date_from="), F.date_format("ingest_date", "yyyy-MM-dd"),
        F.lit("&date_to="), F.date_format("date_to", "yyyy-MM-dd"),
        F.lit(f"&limit={int(limit)}"))
    return req.withColumn("url", url)


def uncatalogued_files(measurements: DataFrame, pairs: DataFrame) -> DataFrame:
    """Staged files whose path pair is not in the catalog, with their record counts."""
    files = measurements.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_records"))
    files = with_path_parts(files)
    lookup = broadcast_if_small(pairs.select(
        F.col("locationId").alias("_s"), F.col("parameter").alias("_p")).distinct())
    cond = (F.col("req_location_id") == F.col("_s")) & (F.col("req_parameter") == F.col("_p"))
    out = files.join(lookup, cond, "left_anti")
    return out.select("file_path", F.col("req_location_id").alias("locationId"),
                      F.col("req_parameter").alias("parameter"), "ingest_date", "n_records")


def staging_coverage(measurements: DataFrame, stations: DataFrame,
                     start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Per ingest day: expected valid pairs, how many have a file, and extra files."""
    lo, hi = as_date(start), as_date(end)
    lookup = broadcast_if_small(valid_pairs(stations).select(
        F.col("locationId").alias("_s"), F.col("parameter").alias("_p"), F.lit(True).alias("_expected")))
    n_expected = lookup.count()
    files = with_path_parts(measurements.where(path_in_days("file_path", lo, hi)).select("file_path").distinct())
    files = files.where((F.col("ingest_date") >= F.lit(lo)) & (F.col("ingest_date") <= F.lit(hi)))
    cond = (F.col("req_location_id") == F.col("_s")) & (F.col("req_parameter") == F.col("_p"))
    tagged = files.join(lookup, cond, "left")
    per_day = tagged.groupBy("ingest_date").agg(
        F.count_distinct(F.when(F.col("_expected"), F.struct("_s", "_p"))).alias("n_present"),
        F.count(F.when(F.col("_expected").isNull(), F.lit(1))).alias("n_extra"))
    days = per_day.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))).alias("ingest_date"))
    out = days.join(per_day, "ingest_date", "left")
    return out.select("ingest_date", F.lit(n_expected).cast("bigint").alias("n_expected"),
                      F.coalesce("n_present", F.lit(0)).cast("bigint").alias("n_present"),
                      F.coalesce("n_extra", F.lit(0)).cast("bigint").alias("n_extra"))
