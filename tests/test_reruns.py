"""Reruns and repeated merges leave results unchanged."""

from pyspark.sql import functions as F

from sensor_warehouse.operators import dimensions as dm
from sensor_warehouse.session import scratch_folder
from sensor_warehouse.sources.tables import read_table


def test_dimension_day_merge_is_idempotent(spark, sf001):
    m = dm.with_ingest_date(read_table(spark, sf001, "measurements"))
    daily = dm.daily_candidates(m).checkpoint(eager=True)
    day = daily.agg(F.max("ingest_date")).first()[0]
    start = daily.where(F.col("ingest_date") < F.lit(day)).groupBy("locationId").agg(F.max("best").alias("best"))
    todays = daily.where(F.col("ingest_date") == F.lit(day)).drop("ingest_date")
    once = dm.merge_city(start, todays).checkpoint(eager=True)
    twice = dm.merge_city(once, todays)
    assert sorted(map(tuple, dm.city_rows(once).collect())) == sorted(map(tuple, dm.city_rows(twice).collect()))
