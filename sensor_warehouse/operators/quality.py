"""Data-quality reports: repeats, suspicious values, late records, units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensor_warehouse.functions.paths import path_ingest_date
from sensor_warehouse.functions.timeparse import utc_day
from sensor_warehouse.operators import facts as fx
from sensor_warehouse.operators.loading import stored_on
from sensor_warehouse.schemas import FACT_COLUMNS, MEASUREMENT

SENTINEL = -999.0


def duplicate_report(measurements: DataFrame) -> DataFrame:
    """Per staged file: records, distinct whole records, distinct facts, exact repeats.

    Counting runs in two partial aggregations (rows per distinct record, then
    per file), which keeps a large file from needing one hash set in one task.
    """
    whole = measurements.groupBy("file_path", *MEASUREMENT.fieldNames()).agg(F.count(F.lit(1)).alias("_n"))
    per_file = whole.groupBy("file_path").agg(
        F.sum("_n").alias("n_records"), F.count(F.lit(1)).alias("n_distinct_records"))
    facts = (measurements.select("file_path", "locationId", F.col("date.utc").alias("_utc"), "parameter", "value")
             .distinct().groupBy("file_path").agg(F.count(F.lit(1)).alias("n_distinct_facts")))
    out = per_file.join(facts, "file_path", "left")
    return out.select("file_path", F.col("n_records").cast("bigint"), "n_distinct_records",
                      F.coalesce("n_distinct_facts", F.lit(0)).cast("bigint").alias("n_distinct_facts"),
                      (F.col("n_records") - F.col("n_distinct_records")).cast("bigint").alias("n_exact_repeats"))


def value_sanity(facts: DataFrame) -> DataFrame:
    """Per series: rows with null values, the -999 sentinel, or impossible negatives."""
    d = fx.distinct_facts(facts)
    v = F.col("value")
    counts = d.groupBy("locationId", "parameter").agg(
        F.count(F.lit(1)).alias("_total"),
        F.count(F.when(v.isNull(), F.lit(1))).alias("null"),
        F.count(F.when(v == SENTINEL, F.lit(1))).alias("sentinel"),
        F.count(F.when((v < 0) & (v != SENTINEL) & (F.col("parameter") != "temperature"), F.lit(1))).alias("negative"))
    issues = F.explode(F.array(*[F.struct(F.lit(k).alias("issue"), F.col(k).alias("n_rows"))
                                 for k in ("null", "sentinel", "negative")]))
    long = counts.select("locationId", "parameter", "_total", issues.alias("i"))
    long = long.where(F.col("i.n_rows") > 0)
    return long.select("locationId", "parameter", F.col("i.issue").alias("issue"),
                       F.col("i.n_rows").alias("n_rows"),
                       (F.col("i.n_rows") / F.col("_total")).alias("share"))


def late_records(measurements: DataFrame) -> DataFrame:
    """Staged records measured before the day of the file they were staged in."""
    m = measurements.select("file_path", "locationId", "parameter",
                            fx.parse_instant(F.col("date.utc")).alias("utc"),
                            path_ingest_date("file_path").alias("ingest_date"))
    m = m.where(F.col("utc").isNotNull())
    late = F.datediff("ingest_date", utc_day("utc"))
    return m.where(late >= 1).select("file_path", "locationId", "parameter", "utc", "ingest_date",
                                     late.cast("int").alias("days_late"))


def stored_duplicate_audit(parsed_rows: DataFrame) -> DataFrame:
    """Per (station, parameter, UTC day): rows stored more than once."""
    rows = parsed_rows.where(F.col("utc").isNotNull()).withColumn("day", utc_day("utc"))
    per_fact = rows.groupBy("locationId", "parameter", "day", "utc", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_day = per_fact.groupBy("locationId", "parameter", "day").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    out = per_day.where(F.col("n_rows") > F.col("n_distinct"))
    return out.select("locationId", "parameter", "day", F.col("n_rows").cast("bigint"), "n_distinct",
                      (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_repeats"))


def load_reconciliation(measurements: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Per staged file: distinct valid facts, and how many are already stored.

    Stored facts are narrowed to the UTC days the staged facts fall on (a
    short list) before the null-safe join, so the join never shuffles the
    whole fact table.
    """
    staged = (measurements.select("file_path", *[F.col(c) for c in ("locationId", "parameter", "value")],
                                  fx.parse_instant(F.col("date.utc")).alias("utc"))
              .where(fx.is_valid_fact()).select("file_path", *FACT_COLUMNS).distinct())
    days = [r["d"] for r in staged.select(utc_day("utc").alias("d")).distinct().collect()]
    near = stored_on(stored_facts, days).select(*FACT_COLUMNS).distinct()
    s = near.select(*[F.col(c).alias(f"_s_{c}") for c in FACT_COLUMNS]).withColumn("_stored", F.lit(1))
    cond = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in FACT_COLUMNS]
    tagged = staged.join(s, cond, "left")
    counts = tagged.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_staged"),
                                             F.count("_stored").alias("n_stored"))
    files = measurements.select("file_path").distinct()
    out = files.join(counts, "file_path", "left")
    n_staged = F.coalesce("n_staged", F.lit(0)).cast("bigint")
    n_stored = F.coalesce("n_stored", F.lit(0)).cast("bigint")
    return out.select("file_path", path_ingest_date("file_path").alias("ingest_date"),
                      n_staged.alias("n_staged"), n_stored.alias("n_stored"), (n_staged - n_stored).alias("n_missing"))


def unit_conflicts(measurements: DataFrame) -> DataFrame:
    """Parameters reported in several units, with records and stations per unit."""
    pu = (measurements.where(F.col("parameter").isNotNull() & F.col("unit").isNotNull())
          .groupBy("parameter", "unit").agg(F.count(F.lit(1)).alias("n_records"),
                                            F.count_distinct("locationId").alias("n_stations")))
    w = Window.partitionBy("parameter")
    return (pu.withColumn("_units", F.count(F.lit(1)).over(w)).where(F.col("_units") >= 2)
            .select("parameter", "unit", "n_records", "n_stations"))


