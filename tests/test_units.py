import pytest

from sensor_warehouse.operators import units
from sensor_warehouse.schemas import STAGED


def test_conversions(spark):
    # Records made up for the test: Fahrenheit, millibar, the sentinel, an unknown unit, an upper-case name.
    rows = [(f"2024/03/05/1/{p}.json", 1, "x", p, v, ("2024-03-05T04:00:00Z", None), u, None, None, None,
             None, None, None, None)
            for p, u, v in [("temperature", "f", 212.0), ("temperature", "f", 32.0), ("temperature", "f", -999.0),
                            ("pressure", "mb", 1013.25), ("pm25", "ug/m3", 12.5), ("pm25", "ppm", 3.0),
                            ("PM10", "µg/m³", 40.0)]]
    out = units.normalized_readings(spark.createDataFrame(rows, STAGED)).collect()
    got = [(r.parameter, r.reported_unit, r.value, r.canonical_unit, r.converted) for r in out]
    assert sorted(got, key=str) == sorted([
        ("temperature", "f", pytest.approx(100.0), "c", True),
        ("temperature", "f", pytest.approx(0.0), "c", True),
        ("temperature", "f", -999.0, "c", True),
        ("pressure", "mb", 1013.25, "hpa", True),
        ("pm25", "ug/m3", 12.5, "µg/m³", True),
        ("pm25", "ppm", 3.0, None, False),
        ("PM10", "µg/m³", 40.0, "µg/m³", True),
    ], key=str)
