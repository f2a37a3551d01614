"""The steps of the daily chain: fetched once, rerun alone, and free of rows from earlier runs."""

import datetime as dt
import json

from sensor_warehouse.plans import chain
from sensor_warehouse.session import scratch_folder

DAY = "2024-03-05"


def _record(station, minute, value):
    return {"locationId": station, "parameter": "pm25", "value": value, "date": {"utc": f"{DAY}T04:{minute:02d}:00+00:00"}}


def _tables(spark):
    folder = scratch_folder(spark, "t-chain-tables")
    spark.createDataFrame([(1, ["pm25"]), (2, ["pm25"])], "locationId bigint, parameters array<string>").write.parquet(
        f"{folder}/stations.parquet")
    spark.createDataFrame([(1, f"{DAY}T04:00:00Z", "pm25", 1.0)], "locationId bigint, utc string, parameter string, value double"
                          ).write.parquet(f"{folder}/readings.parquet")
    return folder


def _api(second_station_works):
    """Replies made up for the test; station 2 fails at first."""
    def factory():
        def get(row, url):
            if row["locationId"] == 2 and not second_station_works:
                return 500, "down"
            return 200, json.dumps({"results": [_record(int(row["locationId"]), 30, 4.0)]})
        return get
    return factory


def test_corrupt_staged_lines_reach_the_quarantine(spark, sf001, tmp_path):
    day = tmp_path / "staged" / "ingest_date=2024-03-20"
    day.mkdir(parents=True)
    # A line cut off on purpose.
    (day / "part-0.json").write_text('{"file_path": "2024/03/20/8051/pm25.json", "locationId": 80\n')
    for _ in range(2):
        loaded = chain.load_staged(spark, sf001, "2024-03-19", "2024-03-21", f"{tmp_path}/staged", f"{tmp_path}/facts")
        assert loaded.count() == 0
        rows = spark.read.parquet(f"{tmp_path}/facts-rejects-files").collect()
        assert [(r.reason, str(r.ingest_date)) for r in rows] == [("corrupt_json", "2024-03-20")] and "8051" in rows[0].record
