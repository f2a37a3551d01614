"""Approximate, iterative and model-based jobs against brute-force answers."""

import datetime as dt
import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from sensor_warehouse.operators import models


def _con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW readings AS SELECT * FROM read_parquet('{folder}/readings.parquet')")
    return con


def brute_clip(values, k=3.0):
    kept = list(values)
    rounds = 0
    while True:
        mu = sum(kept) / len(kept)
        sd = math.sqrt(sum((v - mu) ** 2 for v in kept) / len(kept))
        nxt = [v for v in kept if not abs(v - mu) > k * sd]
        if len(nxt) == len(kept):
            return len(kept), len(values) - len(kept), mu, sd, rounds
        kept, rounds = nxt, rounds + 1


def _hourly_rows(series_fn, stations, days=30, params=("pm25",)):
    """Hourly readings made up for the test from a formula per station and parameter."""
    start = dt.datetime(2024, 1, 1)
    rows = []
    for loc in stations:
        for h in range(days * 24):
            t = start + dt.timedelta(hours=h)
            for p in params:
                v = series_fn(loc, p, h)
                if v is not None:
                    rows.append((loc, t, p, float(v)))
    return rows


def test_station_clusters_separate_profiles(spark):
    rng = random.Random(9)

    def level(loc, p, h):
        peak = 8 if loc <= 3 else 20
        return 30 + 20 * math.exp(-((h % 24 - peak) ** 2) / 4) * (1 + 0.1 * loc) + rng.gauss(0, 0.5)

    rows = _hourly_rows(level, [1, 2, 3, 4, 5, 6], days=10)
    df = spark.createDataFrame(rows, "locationId bigint, utc timestamp, parameter string, value double")
    got = {r.locationId: r for r in models.station_clusters(df, k=2).collect()}
    assert got[1].cluster == got[2].cluster == got[3].cluster
    assert got[4].cluster == got[5].cluster == got[6].cluster
    assert got[1].cluster != got[4].cluster
    assert got[1].peak_hour == 8 and got[5].peak_hour == 20


def test_forecast_beats_mean_on_held_out_hours(spark):
    # A made-up autoregressive pm25 series driven by a daily temperature cycle.
    rng = np.random.default_rng(11)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for loc in (1, 2, 3):
        x = 50.0
        for h in range(24 * 40):
            t = start + dt.timedelta(hours=h)
            temp = 20 + 5 * math.sin(2 * math.pi * h / 24)
            x = 0.85 * x + 0.15 * 50 + 0.8 * (temp - 20) + rng.normal(0, 2)
            rows += [(loc, t, "pm25", float(x)), (loc, t, "temperature", float(temp)), (loc, t, "humidity", 60.0)]
    df = spark.createDataFrame(rows, "locationId bigint, utc timestamp, parameter string, value double")
    out = models.pm25_forecast(df)
    hold = out.where("split = 'holdout'").select("predicted_pm25", "actual_pm25").toPandas()
    train_mean = out.where("split = 'train'").agg(F.avg("actual_pm25")).first()[0]
    rmse = float(np.sqrt(((hold.predicted_pm25 - hold.actual_pm25) ** 2).mean()))
    naive = float(np.sqrt(((train_mean - hold.actual_pm25) ** 2).mean()))
    assert len(hold) > 100 and rmse < 0.6 * naive
    fc = out.where("split = 'forecast'").collect()
    assert sorted(r.locationId for r in fc) == [1, 2, 3]
    assert all(r.utc_timestamp == start + dt.timedelta(hours=24 * 40) for r in fc)
