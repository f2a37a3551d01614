"""Models over hourly means: station clustering and next-hour pm25 forecasts.

Both build their features with DataFrame aggregations and windows over hourly
means, and fit with Spark ML, whose estimators train from partitioned data.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensor_warehouse.operators import hourly

SENTINEL = -999.0
POLLUTANT = "pm25"
WEATHER = ("temperature", "humidity", "pressure")


def _plausible(facts: DataFrame) -> DataFrame:
    """Drop sentinel and negative values before modelling (temperature may be negative)."""
    v = F.col("value")
    return facts.where(v.isNotNull() & (v != SENTINEL) & ((v >= 0) | (F.col("parameter") == "temperature")))


PARTICULATES = ("pm1", "pm10", "pm25")


def diurnal_profiles(facts: DataFrame, parameters: tuple[str, ...] = PARTICULATES) -> DataFrame:
    """Per station: for each parameter, 24 z-normalised mean levels by UTC hour of day.

    Columns ``{parameter}_h00`` .. ``{parameter}_h23``; a parameter the station
    does not report contributes zeros (a flat profile).  ``peak_hour`` is the
    hour of day with the highest mean level of the first parameter reported,
    in the order given.
    """
    h = hourly.hourly_means(_plausible(facts.where(F.col("parameter").isin(*parameters))), rounded=False)
    by_hour = h.groupBy("locationId", "parameter", F.hour("utc_timestamp").alias("hod")).agg(
        F.avg("mean").alias("level"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("locationId", "parameter")
    norm = (by_hour.withColumn("_mu", F.avg("level").over(w)).withColumn("_sd", F.stddev_pop("level").over(w))
            .withColumn("z", F.when(F.col("_sd") > 0, (F.col("level") - F.col("_mu")) / F.col("_sd"))
                        .otherwise(F.lit(0.0))))
    rank = F.array_position(F.array(*[F.lit(p) for p in parameters]), F.col("parameter"))
    wide = norm.groupBy("locationId").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws("_", "parameter", F.format_string("h%02d", "hod")),
                                                   "z"))).alias("_z"),
        F.sum("n").alias("n_hours"),
        F.min_by("hod", F.struct(rank, -F.col("level"))).alias("peak_hour"))
    cols = [F.coalesce(F.col("_z")[f"{p}_h{i:02d}"], F.lit(0.0)).alias(f"{p}_h{i:02d}")
            for p in parameters for i in range(24)]
    return wide.select("locationId", "n_hours", F.col("peak_hour").cast("int"), *cols)


def station_clusters(facts: DataFrame, k: int = 4, seed: int = 7,
                     parameters: tuple[str, ...] = PARTICULATES) -> DataFrame:
    """Cluster stations by the shape of their daily particulate cycles (k-means on z-profiles)."""
    profiles = diurnal_profiles(facts, parameters).checkpoint(eager=True)
    feature_cols = [c for c in profiles.columns if "_h" in c and c.split("_h")[0] in parameters]
    features = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(profiles)
    n = features.count()
    if n == 0:
        return profiles.select("locationId", F.lit(0).alias("cluster"), "peak_hour", "n_hours",
                               F.lit(0.0).alias("distance"))
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centers = model.clusterCenters()
    assigned = model.transform(features)
    center_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    diff = F.zip_with(vector_to_array("features"), F.element_at(center_col, F.col("cluster") + 1),
                      lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.select("locationId", F.col("cluster").cast("int"), "peak_hour", "n_hours",
                           dist.alias("distance"))


def forecast_features(facts: DataFrame) -> DataFrame:
    """Per station and hour: pm25 target, its lags (1, 2, 3, 24 h) and last hour's weather.

    Each station also gets a row for the hour after its last hour (``future``),
    whose lags come from the same windows, so forecasts use the features the
    model was trained on.  Lags are exact hour offsets (range frames over
    epoch seconds), so a missing hour yields a null lag, never a stale one.
    """
    params = (POLLUTANT, *WEATHER)
    h = hourly.hourly_means(_plausible(facts.where(F.col("parameter").isin(*params))), rounded=False)
    wide = (h.groupBy("locationId", "utc_timestamp").pivot("parameter", list(params)).agg(F.first("mean"))
            .withColumn("future", F.lit(False)))
    future = wide.groupBy("locationId").agg((F.max("utc_timestamp") + F.expr("INTERVAL 1 HOUR")).alias("utc_timestamp"))
    future = future.select("locationId", "utc_timestamp", *[F.lit(None).cast("double").alias(p) for p in params],
                           F.lit(True).alias("future"))
    out = wide.unionByName(future).withColumn("_t", F.unix_seconds("utc_timestamp"))

    def at_offset(col: str, hours: int):
        w = Window.partitionBy("locationId").orderBy("_t").rangeBetween(-hours * 3600, -hours * 3600)
        return F.max(col).over(w)

    for lag in (1, 2, 3, 24):
        out = out.withColumn(f"pm25_lag{lag}", at_offset(POLLUTANT, lag))
    for p in WEATHER:
        out = out.withColumn(f"{p}_lag1", at_offset(p, 1))
    return out.withColumnRenamed(POLLUTANT, "target")


FEATURES = ("pm25_lag1", "pm25_lag2", "pm25_lag3", "pm25_lag24", "temperature_lag1", "humidity_lag1")


def pm25_forecast(facts: DataFrame, holdout_fraction: float = 0.2, reg: float = 0.01) -> DataFrame:
    """Fit a linear next-hour pm25 model on earlier hours, score later hours and the next hour.

    Rows: every station hour with a pm25 target and last hour's pm25, split by
    time into ``train`` and ``holdout`` (the last ``holdout_fraction`` of the
    span), plus one ``forecast`` row per station for the hour after its last
    hour.  Missing features are imputed with training means.  The feature
    table is checkpointed once; fitting uses the normal equations, one pass.
    """
    feats = forecast_features(facts).where(F.col("pm25_lag1").isNotNull()).checkpoint(eager=True)
    known = feats.where(~F.col("future") & F.col("target").isNotNull())
    bounds = known.agg(F.min("_t").alias("lo"), F.max("_t").alias("hi")).first()
    cutoff = 0 if bounds is None or bounds["lo"] is None else bounds["hi"] - (bounds["hi"] - bounds["lo"]) * holdout_fraction
    split = (F.when(F.col("future"), F.lit("forecast"))
              .when(F.col("_t") <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("holdout")))
    scoring = feats.where(F.col("future") | F.col("target").isNotNull()).withColumn("split", split)
    train = scoring.where(F.col("split") == "train")
    means = train.agg(*[F.avg(c).alias(c) for c in FEATURES]).first()
    fill = {c: float(means[c]) if means is not None and means[c] is not None else 0.0 for c in FEATURES}
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        scoring.fillna(fill, subset=list(FEATURES)))
    train_rows = assembled.where(F.col("split") == "train")
    if train_rows.limit(1).count() == 0:
        return assembled.select("locationId", "utc_timestamp", F.lit(None).cast("double").alias("predicted_pm25"),
                                F.col("target").alias("actual_pm25"), "split")
    model = LinearRegression(featuresCol="features", labelCol="target", regParam=reg,
                             elasticNetParam=0.0, solver="normal").fit(train_rows)
    return model.transform(assembled).select("locationId", "utc_timestamp", F.col("prediction").alias("predicted_pm25"),
                                             F.col("target").alias("actual_pm25"), "split")
