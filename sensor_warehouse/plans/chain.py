"""The daily chain over a window of days, one function per step: fetch, stage, load, publish.

Every step reads what the one before it stored.  Each can run again alone, and running it again
for the same days changes nothing but what was missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensor_warehouse.operators import catalog as cat
from sensor_warehouse.plans import fetching, jobs
from sensor_warehouse.plans.catalog import API_BASE
from sensor_warehouse.plans.loading import load_batch
from sensor_warehouse.plans.sqlparts import CATALOG_PAIRS, CLASSIFIED_REPLIES, STORED_FACTS, parsed, rounded
from sensor_warehouse.session import scratch_folder
from sensor_warehouse.sources import fs, staging
from sensor_warehouse.sources.quarantine import write_quarantine
from sensor_warehouse.sources.tables import read_table


def fetch_days(spark: SparkSession, tables: str, start: str | dt.date, end: str | dt.date, replies: str,
               base: str = API_BASE, transport_factory=None, **options) -> DataFrame:
    """Fetch what the store ``replies`` still lacks of the window's requests; returns the fetch log.

    Each reply is stored once.  Requests that failed are in the log and are sent again by the next run.
    """
    pairs = cat.all_pairs(read_table(spark, tables, "stations")).where("parameter IS NOT NULL")
    if not fs.exists(spark, replies):
        spark.createDataFrame([], fetching.REPLY_STORE).write.parquet(replies)
    return fetching.refetch_until_complete(spark, cat.request_table(pairs, start, end, base), replies,
                                           transport_factory, max_rounds=1, **options)


def load_staged(spark: SparkSession, tables: str, start: str | dt.date, end: str | dt.date, staged: str,
                table: str) -> DataFrame:
    """Load the days of the folder ``staged`` into the fact table; returns the rows appended.

    Lines that are no valid JSON go to ``{table}-rejects-files`` with their file and text.
    """
    records, corrupt = staging.split_corrupt(staging.read_staged(spark, staged, start, end, keep_corrupt=True))
    write_quarantine(corrupt, f"{table}-rejects-files", start, end)
    return load_batch(spark, records.drop("ingest_date"), read_table(spark, tables, "stations"),
                      read_table(spark, tables, "readings"), start, end, table, f"{table}-rejects")


def full_chain_run(spark: SparkSession, tables: str, start: str | dt.date = "2024-03-20",
                   end: str | dt.date = "2024-03-31", folder: str | None = None, replies: str | None = None,
                   csv_folders: list[str] | None = None, jdbc: dict | None = None) -> DataFrame:
    """Stage the stored replies of the window, load them and publish the snapshot of its last day.

    ``replies`` is the store that :func:`fetch_days` fills, by default the table ``responses``.
    Staged records, the fetch log and the fact table are kept below ``folder``.
    """
    root = folder or scratch_folder(spark, "chain")
    jobs.extract_days(spark, tables, start, end, f"{root}/staging", f"{root}/log", replies)
    load_staged(spark, tables, start, end, f"{root}/staging", f"{root}/facts")
    return jobs.publish_facts(spark, tables, end, f"{root}/facts", csv_folders, jdbc)


FULL_CHAIN_RUN_SQL = f"""
WITH f AS (SELECT c.* FROM ({CLASSIFIED_REPLIES}) c JOIN ({CATALOG_PAIRS}) p
             ON p.locationId = c.locationId AND p.parameter = c.parameter
           WHERE final_rank = 1 AND ok AND ingest_date BETWEEN DATE '2024-03-20' AND DATE '2024-03-31'),
r AS (SELECT unnest(json_extract(body, '$.results[*]')) AS rec FROM f
      WHERE (locationId, parameter, ingest_date) IN (SELECT (locationId, parameter, ingest_date) FROM f WHERE page = 1)),
s AS (SELECT TRY_CAST(rec ->> '$.locationId' AS BIGINT) AS locationId, {parsed("(rec ->> '$.date.utc')")} AS utc,
             rec ->> '$.parameter' AS parameter, TRY_CAST(rec ->> '$.value' AS DOUBLE) AS value FROM r),
facts AS (SELECT * FROM s WHERE locationId IS NOT NULL AND parameter IS NOT NULL AND utc IS NOT NULL UNION {STORED_FACTS})
SELECT locationId, date_trunc('hour', utc) AS utc_timestamp, parameter, {rounded('avg(value)')} AS hourly_avg_value
FROM facts WHERE utc >= TIMESTAMP '2024-01-01 00:00:00' AND utc < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1, 2, 3
"""
