import pytest

from sensor_warehouse.operators import catalog as cat
from sensor_warehouse.operators import runs


def stations(spark):
    # A catalog made up for the test: a repeated name, a fused name, an empty list, exact-case text.
    return spark.createDataFrame(
        [(1, ["pm25", "pm10", "pm25"]), (2, ["um010um100pressure", "um003"]), (3, []), (4, ["PM25"])],
        "locationId bigint, parameters array<string>")


def test_pairs_and_validity(spark):
    got = sorted((r.locationId, r.parameter, r.valid) for r in cat.catalog_pairs(stations(spark)).collect())
    assert got == [(1, "pm10", True), (1, "pm25", True), (2, "um003", True), (2, "um010um100pressure", False),
                   (4, "PM25", False)]


def test_audit_findings(spark):
    got = sorted((r.locationId, r.parameter or "", r.issue, r.n_listed)
                 for r in cat.catalog_audit(stations(spark)).collect())
    assert got == [(1, "pm25", "repeated", 2), (2, "um010um100pressure", "unknown", 1), (3, "", "empty_list", 0),
                   (4, "PM25", "unknown", 1)]


def test_request_window(spark):
    pairs = cat.valid_pairs(stations(spark))
    req = cat.request_table(pairs, "2024-03-30", "2024-04-01", "https://api.invalid/m")
    rows = req.where("locationId = 2").collect()
    assert [str(r.ingest_date) for r in rows] == ["2024-03-30", "2024-03-31", "2024-04-01"]
    assert rows[-1].url == ("https://api.invalid/m?location_id=2&parameter=um003&date_from=2024-04-01"
                            "&date_to=2024-04-02&limit=1000")
    with pytest.raises(ValueError):
        cat.request_table(pairs, "2024-04-02", "2024-04-01", "https://api.invalid/m")


def test_run_date_from_run_id(spark):
    df = spark.createDataFrame([("scheduled__2024-01-25T00:00:00+00:00",), ("manual__2024-02-03T10:11:12+00:00",)],
                               "dag_run string")
    assert [str(r.d) for r in df.select(runs.run_date("dag_run").alias("d")).collect()] == ["2024-01-25", "2024-02-03"]
