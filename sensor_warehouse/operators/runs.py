"""The scheduler's task log of the daily chain.

The chain runs five tasks in order for each execution date.  A date is
*published* once ``build_latest_table`` succeeded; dates never published are
rerun oldest first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensor_warehouse.functions.timeparse import as_date

# Tasks of the daily chain, in run order.
CHAIN_TASKS = ("extract", "transform_load", "delete_local_data", "wait_for_safemode", "build_latest_table")
PUBLISH_TASK = "build_latest_table"


def run_date(dag_run) -> F.Column:
    """Execution date of a run id such as ``scheduled__2024-01-25T00:00:00+00:00``."""
    text = F.substring(F.substring_index(dag_run, "__", -1), 1, 10)
    return F.try_to_date(text, "yyyy-MM-dd")


def day_windows(runs: DataFrame) -> DataFrame:
    """Distinct run days from rendered execution dates, with window and path parts."""
    text = F.substring(F.regexp_replace("execution_date", r"^\s+", ""), 1, 10)
    days = (runs.where(F.col("execution_date").isNotNull())
            .select(F.try_to_date(text, "yyyy-MM-dd").alias("run_day"))
            .where(F.col("run_day").isNotNull()).distinct())
    return days.select("run_day", F.date_add("run_day", 1).alias("date_to"),
                       F.date_format("run_day", "yyyy-MM-dd").alias("day_text"),
                       F.date_format("run_day", "yyyy/MM/dd").alias("day_path"))


def _task_rank(task) -> F.Column:
    expr = F.lit(None).cast("int")
    for i, name in enumerate(CHAIN_TASKS):
        expr = F.when(task == name, F.lit(i)).otherwise(expr)
    return expr


def run_day_status(runs: DataFrame) -> DataFrame:
    """Per execution date: published, furthest successful task, attempts, failures, times."""
    r = runs.withColumn("run_date", run_date(F.col("dag_run")))
    success = F.col("state") == "success"
    agg = r.groupBy("run_date").agg(
        F.max(success & (F.col("task") == PUBLISH_TASK)).alias("published"),
        F.max_by(F.col("task"), F.when(success, _task_rank(F.col("task")))).alias("last_success_task"),
        F.count(F.when(F.col("try_number") > 0, F.lit(1))).alias("n_attempts"),
        F.count(F.when(F.col("state") == "failed", F.lit(1))).alias("n_failed"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"))
    return agg.select("run_date", F.coalesce("published", F.lit(False)).alias("published"),
                      "last_success_task", "n_attempts", "n_failed", "first_start", "last_end")


def task_durations(runs: DataFrame) -> DataFrame:
    """Per task: attempts, outcomes and durations of finished attempts."""
    finished = F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    seconds = F.when(finished, F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6)
    agg = runs.groupBy("task").agg(
        F.count(F.when(F.col("try_number") > 0, F.lit(1))).alias("n_attempts"),
        F.count(F.when(F.col("state") == "success", F.lit(1))).alias("n_success"),
        F.count(F.when(F.col("state") == "failed", F.lit(1))).alias("n_failed"),
        F.count(F.when(F.col("state") == "up_for_retry", F.lit(1))).alias("n_retry"),
        F.avg(seconds).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"))
    rate = F.when(F.col("n_attempts") > 0, F.col("n_failed") / F.col("n_attempts"))
    return agg.select("task", "n_attempts", "n_success", "n_failed", "n_retry",
                      F.col("mean_seconds").cast("double"), F.col("max_seconds").cast("double"),
                      rate.cast("double").alias("failure_rate"))


def catch_up_runs(runs: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Dates of the window never published, oldest first, with their last state."""
    lo, hi = as_date(start), as_date(end)
    r = runs.withColumn("run_date", run_date(F.col("dag_run")))
    per_day = r.groupBy("run_date").agg(
        F.max((F.col("state") == "success") & (F.col("task") == PUBLISH_TASK)).alias("published"),
        F.max_by("state", "run_id").alias("last_state"),
        F.count(F.when(F.col("try_number") > 0, F.lit(1))).alias("n_attempts"))
    days = runs.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))).alias("run_date"))
    joined = days.join(per_day, "run_date", "left")
    out = joined.where(~F.coalesce(F.col("published"), F.lit(False)))
    return out.select("run_date", "last_state",
                      F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts")).orderBy("run_date")
