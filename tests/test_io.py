"""Round trips through staging JSON, the ORC fact table, CSV and JDBC."""

import datetime as dt
import json
import os

import pytest

from sensor_warehouse.schemas import SNAPSHOT
from sensor_warehouse.session import scratch_folder
from sensor_warehouse.sources import fs

LONG_NAME = "Ward Monitoring Site " * 15

# Invented staged records covering nulls, nested structs, Unicode, long text and awkward doubles.
ODD_ROWS = [
    ("2024/03/05/1/pm25.json", 1, "Nagarā Kato", "pm25", 0.1 + 0.2, ("2024-03-05T04:30:00+00:00", None),
     "µg/m³", (20.5, 75.25), "IN", None, False, None, "Governmental Organization", "reference grade"),
    ("2024/03/05/1/pm25.json", 1, "Nagarā Kato", "pm25", 0.1 + 0.2, ("2024-03-05T04:30:00+00:00", None),
     "µg/m³", (20.5, 75.25), "IN", None, False, None, "Governmental Organization", "reference grade"),
    ("2024/03/05/2/pm10.json", 2, LONG_NAME, "pm10", 1e-300, None, None, None, None, "Zürich", True, True, None, None),
    ("2024/03/06/2/pm10.json", None, None, None, None, (None, None), None, (None, None), None, None, None, None,
     None, None),
    ("2024/03/06/3/um003.json", 3, "東京", "um003", -999.0, ("not-a-time", "x"), "particles/cm³", (-33.9, 151.2),
     "AU", "Sydney", False, False, "Research", "low-cost sensor"),
]


def test_rename_refuses_existing_target(spark):
    a = scratch_folder(spark, "t-a")
    b = scratch_folder(spark, "t-b")
    spark.range(1).write.parquet(a)
    spark.range(1).write.parquet(b)
    with pytest.raises(FileExistsError):
        fs.rename(spark, a, b)


def _snapshot(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT)
