"""Jobs over the scheduler's task log of the daily chain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sensor_warehouse.operators import runs as rn
from sensor_warehouse.plans.sqlparts import days
from sensor_warehouse.session import ensure_utc
from sensor_warehouse.sources.tables import read_table


def day_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Run days parsed from rendered execution dates, with window and path parts."""
    ensure_utc(spark)
    return rn.day_windows(read_table(spark, tables, "runs"))


DAY_WINDOWS_SQL = """
WITH d AS (SELECT DISTINCT TRY_CAST(try_strptime(left(trim(execution_date), 10), '%Y-%m-%d') AS DATE) AS run_day
           FROM runs WHERE execution_date IS NOT NULL)
SELECT run_day, run_day + 1 AS date_to, strftime(run_day, '%Y-%m-%d') AS day_text,
       strftime(run_day, '%Y/%m/%d') AS day_path
FROM d WHERE run_day IS NOT NULL
"""

_RUN_DATE = "TRY_CAST(try_strptime(left(split_part(dag_run, '__', -1), 10), '%Y-%m-%d') AS DATE)"


def run_day_status(spark: SparkSession, tables: str) -> DataFrame:
    """Per execution date: published or not, furthest task, attempts, failures, times."""
    ensure_utc(spark)
    return rn.run_day_status(read_table(spark, tables, "runs"))


RUN_DAY_STATUS_SQL = f"""
WITH r AS (SELECT *, {_RUN_DATE} AS run_date,
                  CASE task WHEN 'extract' THEN 0 WHEN 'transform_load' THEN 1 WHEN 'delete_local_data' THEN 2
                            WHEN 'wait_for_safemode' THEN 3 WHEN 'build_latest_table' THEN 4 END AS task_rank
           FROM runs)
SELECT run_date,
       coalesce(bool_or(task = 'build_latest_table' AND state = 'success'), false) AS published,
       arg_max(task, task_rank) FILTER (WHERE state = 'success' AND task_rank IS NOT NULL) AS last_success_task,
       count(*) FILTER (WHERE try_number > 0) AS n_attempts,
       count(*) FILTER (WHERE state = 'failed') AS n_failed,
       min(start_time) AT TIME ZONE 'UTC' AS first_start, max(end_time) AT TIME ZONE 'UTC' AS last_end
FROM r GROUP BY run_date
"""


def task_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Per task: attempts, successes, failures, retries and finished-attempt durations."""
    ensure_utc(spark)
    return rn.task_durations(read_table(spark, tables, "runs"))


TASK_DURATIONS_SQL = """
SELECT task, count(*) FILTER (WHERE try_number > 0) AS n_attempts,
       count(*) FILTER (WHERE state = 'success') AS n_success,
       count(*) FILTER (WHERE state = 'failed') AS n_failed,
       count(*) FILTER (WHERE state = 'up_for_retry') AS n_retry,
       avg(epoch(end_time) - epoch(start_time)) FILTER (WHERE start_time IS NOT NULL AND end_time IS NOT NULL)
         AS mean_seconds,
       CAST(max(epoch(end_time) - epoch(start_time)) FILTER (WHERE start_time IS NOT NULL AND end_time IS NOT NULL)
         AS DOUBLE) AS max_seconds,
       CASE WHEN count(*) FILTER (WHERE try_number > 0) > 0
            THEN count(*) FILTER (WHERE state = 'failed') / count(*) FILTER (WHERE try_number > 0) END
         AS failure_rate
FROM runs GROUP BY task
"""


def catch_up_runs(spark: SparkSession, tables: str, start: str | dt.date = "2024-01-25",
                  end: str | dt.date = "2024-03-31") -> DataFrame:
    """Execution dates never published, oldest first: the rerun order after a stop."""
    ensure_utc(spark)
    return rn.catch_up_runs(read_table(spark, tables, "runs"), start, end)


CATCH_UP_RUNS_SQL = f"""
WITH r AS (SELECT *, {_RUN_DATE} AS run_date FROM runs),
g AS (SELECT run_date, bool_or(task = 'build_latest_table' AND state = 'success') AS published,
             arg_max(state, run_id) AS last_state, count(*) FILTER (WHERE try_number > 0) AS n_attempts
      FROM r GROUP BY run_date),
dd AS ({days('2024-01-25', '2024-03-31', 'run_date')})
SELECT dd.run_date, g.last_state, CAST(coalesce(g.n_attempts, 0) AS BIGINT) AS n_attempts
FROM dd LEFT JOIN g ON dd.run_date = g.run_date
WHERE NOT coalesce(g.published, false)
ORDER BY dd.run_date
"""
