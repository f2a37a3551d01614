"""Recorded API replies: outcomes, final replies per page, fetch log.

A request ``(locationId, parameter, ingest_date)`` may take several attempts
per page and several pages.  Each reply is decoded once, reduced to a few
small columns, and the final reply of a page is chosen by
``max_by(..., (attempt, fetched_at, response_id))`` -- a partial aggregate, so
a request with many replies never gathers its bodies in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensor_warehouse.functions.paths import path_in_days, path_ingest_date
from sensor_warehouse.functions.replies import PAGE_SIZE, decoded_results, reply_outcome, reply_succeeded
from sensor_warehouse.functions.timeparse import as_date
from sensor_warehouse.operators.sizing import broadcast_if_small

REQUEST_KEY = ("locationId", "parameter", "ingest_date")


def classify(responses: DataFrame) -> DataFrame:
    """Every reply with ``succeeded``, ``outcome`` and ``n_results`` (records on the page)."""
    decoded = responses.withColumn("_results", decoded_results("body"))
    return (decoded
            .withColumn("succeeded", reply_succeeded("status", "_results"))
            .withColumn("outcome", reply_outcome("status", "_results"))
            .withColumn("n_results", F.when(F.col("succeeded"), F.size("_results")).otherwise(F.lit(0)))
            .drop("_results"))


def response_outcomes(responses: DataFrame) -> DataFrame:
    c = classify(responses)
    n = F.when(F.col("outcome") == "ok", F.col("n_results")).otherwise(F.lit(0)).cast("bigint")
    return c.select("response_id", "locationId", "parameter", "ingest_date", "page", "attempt", "outcome",
                    n.alias("n_records"), (n == PAGE_SIZE).alias("full_page"))


def _order_key():
    return F.struct("attempt", "fetched_at", "response_id")


def final_replies(classified: DataFrame) -> DataFrame:
    """The final reply of every (request, page): highest attempt, then time, then id."""
    return (classified.groupBy(*REQUEST_KEY, "page").agg(
        F.max_by(F.struct("status", "succeeded", "n_results", "response_id"), _order_key()).alias("final"),
        F.max("attempt").alias("max_attempt"))
        .select(*REQUEST_KEY, "page", "max_attempt", "final.*"))


def for_requests(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Replies of the given requests only, selected before any body is decoded."""
    keys = broadcast_if_small(requests.select(*REQUEST_KEY).distinct())
    return responses.join(keys, list(REQUEST_KEY), "left_semi")


def fetch_log(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """One fetch-log row per request: outcome, records, attempts, truncation."""
    finals = final_replies(classify(for_requests(responses, requests)))
    per_request = finals.groupBy(*REQUEST_KEY).agg(
        F.max(F.when(F.col("page") == 1, F.struct("succeeded", "n_results"))).alias("p1"),
        F.max(F.when(F.col("page") == 1, F.col("max_attempt"))).alias("attempts"),
        F.sum(F.when(F.col("succeeded"), F.col("n_results"))).alias("n_success_records"),
        F.max_by("n_results", F.when(F.col("succeeded"), F.col("page"))).alias("last_page_records"))
    joined = requests.join(per_request, list(REQUEST_KEY), "left")
    p1_ok = F.coalesce(F.col("p1.succeeded"), F.lit(False))
    outcome = (F.when(p1_ok & (F.col("p1.n_results") > 0), F.lit("ok"))
                .when(p1_ok, F.lit("empty")).otherwise(F.lit("failed")))
    return joined.select(
        *REQUEST_KEY, outcome.alias("outcome"),
        F.when(outcome == "ok", F.col("n_success_records")).otherwise(F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
        F.coalesce(F.col("last_page_records") == PAGE_SIZE, F.lit(False)).alias("truncated"))


def window_requests(pairs: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    lo, hi = as_date(start), as_date(end)
    if lo > hi:
        raise ValueError(f"window start {lo} is after its end {hi}")
    days = F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))
    return pairs.select("locationId", "parameter", F.explode(days).alias("ingest_date"))


def backfill_gaps(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests whose final page-1 reply is missing or not a valid reply object."""
    page1 = classify(for_requests(responses.where(F.col("page") == 1), requests))
    finals = page1.groupBy(*REQUEST_KEY).agg(
        F.max_by(F.struct("status", "succeeded"), _order_key()).alias("final"))
    joined = requests.join(finals, list(REQUEST_KEY), "left")
    return joined.where(~F.coalesce(F.col("final.succeeded"), F.lit(False))).select(
        *REQUEST_KEY, F.col("final.status").cast("int").alias("last_status"))


def incomplete_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests that still lack a page: none succeeded, one failed, or the last one is full."""
    finals = final_replies(classify(for_requests(responses, requests)))
    state = finals.groupBy(*REQUEST_KEY).agg(
        F.min("page").alias("first"), F.bool_and("succeeded").alias("whole"), F.max_by("n_results", "page").alias("last"))
    done = state.where((F.col("first") == 1) & F.col("whole") & (F.col("last") < PAGE_SIZE))
    return requests.select(*REQUEST_KEY).join(done, list(REQUEST_KEY), "left_anti")


def unnest(responses: DataFrame) -> DataFrame:
    """One row per record of every valid status-200 reply (all attempts and pages)."""
    decoded = responses.where(F.col("status") == 200).withColumn("_results", decoded_results("body"))
    rows = decoded.where(F.col("_results").isNotNull()).select(
        "response_id", F.col("locationId").alias("req_location_id"),
        F.col("parameter").alias("req_parameter"), "ingest_date", F.explode("_results").alias("r"))
    return rows.select(
        "response_id", "req_location_id", "req_parameter", "ingest_date",
        "r.locationId", "r.location", "r.parameter", "r.value",
        F.col("r.date.utc").alias("utc_text"), F.col("r.date.local").alias("local_text"),
        "r.unit", F.col("r.coordinates.latitude").alias("latitude"),
        F.col("r.coordinates.longitude").alias("longitude"),
        "r.country", "r.city", "r.isMobile", "r.isAnalysis", "r.entity", "r.sensorType")


def final_page_records(responses: DataFrame, ok_requests: DataFrame) -> DataFrame:
    """Staged-record rows of the final succeeding reply of every page of ok requests."""
    c = classify(responses)
    finals = c.groupBy(*REQUEST_KEY, "page").agg(
        F.max_by("response_id", _order_key()).alias("response_id"),
        F.max_by("succeeded", _order_key()).alias("succeeded"))
    finals = finals.where("succeeded").join(broadcast_if_small(ok_requests.select(*REQUEST_KEY)),
                                            list(REQUEST_KEY), "left_semi")
    chosen = responses.join(finals.select("response_id"), "response_id", "left_semi")
    decoded = chosen.withColumn("_results", decoded_results("body"))
    rows = decoded.select("locationId", "parameter", "ingest_date", F.explode("_results").alias("r"))
    path = F.concat(F.date_format("ingest_date", "yyyy/MM/dd"), F.lit("/"), F.col("locationId").cast("string"),
                    F.lit("/"), F.col("parameter"), F.lit(".json"))
    return rows.select(path.alias("file_path"), "r.*", "ingest_date")


def retry_summary(responses: DataFrame) -> DataFrame:
    """Per request (page 1): attempts, first and final status, waiting time, give-ups."""
    p1 = responses.where(F.col("page") == 1)
    agg = p1.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("attempt").alias("max_attempt"),
        F.min_by("status", _order_key()).alias("first_status"),
        F.max_by("status", _order_key()).alias("final_status"),
        (F.unix_seconds(F.max("fetched_at")) - F.unix_seconds(F.min("fetched_at"))).alias("wait_seconds"))
    gave_up = (F.col("max_attempt") == 4) & ~F.coalesce(F.col("final_status") == 200, F.lit(False))
    return agg.select(*REQUEST_KEY, "n_rows", F.col("max_attempt").cast("int"),
                      F.col("first_status").cast("int"), F.col("final_status").cast("int"),
                      F.col("wait_seconds").cast("bigint"), gave_up.alias("gave_up"))


def fetch_stage_reconcile(responses: DataFrame, measurements: DataFrame,
                          start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Records returned by the API versus records staged, per request of the window."""
    lo, hi = as_date(start), as_date(end)
    in_window = (F.col("ingest_date") >= F.lit(lo)) & (F.col("ingest_date") <= F.lit(hi))
    c = classify(responses.where(in_window))
    returned = c.groupBy(*REQUEST_KEY).agg(
        F.sum(F.when(F.col("succeeded"), F.col("n_results")).otherwise(F.lit(0))).alias("n_returned"))
    path = F.concat(F.date_format("ingest_date", "yyyy/MM/dd"), F.lit("/"), F.col("locationId").cast("string"),
                    F.lit("/"), F.col("parameter"), F.lit(".json"))
    returned = returned.withColumn("file_path", path)
    day = path_ingest_date("file_path")
    staged = (measurements.where(path_in_days("file_path", lo, hi)).where((day >= F.lit(lo)) & (day <= F.lit(hi)))
              .groupBy("file_path").agg(F.count(F.lit(1)).alias("n_staged")))
    out = returned.join(staged, "file_path", "left")
    n_staged = F.coalesce("n_staged", F.lit(0)).cast("bigint")
    return out.select(*REQUEST_KEY, F.col("n_returned").cast("bigint"), n_staged.alias("n_staged"),
                      (F.col("n_returned") == n_staged).alias("match"))
