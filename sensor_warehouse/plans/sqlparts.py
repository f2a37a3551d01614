"""SQL fragments shared by the ``*_SQL`` statements of the jobs.

The statements are plain SQL over the input tables registered as views
(DuckDB dialect).  They restate what each job returns, independently of the
DataFrame code, and are used as test oracles.
"""

from __future__ import annotations

_ISO_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})"


def parsed(col: str) -> str:
    """SQL expression: ISO-8601 text with offset -> UTC timestamp, else null."""
    return (f"(CASE WHEN regexp_full_match({col}, '{_ISO_SHAPE}') "
            f"THEN (try_strptime(replace({col}, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') "
            f"AT TIME ZONE 'UTC') END)")


def rounded(expr: str) -> str:
    """SQL expression: a mean rounded to 8 and then half away from zero to 2 places."""
    return (f"coalesce(CAST(round(TRY_CAST({expr} AS DECIMAL(38, 8)), 2) AS DOUBLE), "
            f"round({expr}, 2))")


# Distinct valid stored facts.
STORED_FACTS = (f"SELECT DISTINCT locationId, {parsed('utc')} AS utc, parameter, value FROM readings "
                f"WHERE locationId IS NOT NULL AND parameter IS NOT NULL AND {parsed('utc')} IS NOT NULL")

# Distinct valid staged facts.
STAGED_FACTS = (f"SELECT DISTINCT locationId, {parsed('date.utc')} AS utc, parameter, value FROM measurements "
                f"WHERE locationId IS NOT NULL AND parameter IS NOT NULL AND {parsed('date.utc')} IS NOT NULL")

KNOWN_PARAMETERS_SQL = ("('pm1', 'pm10', 'pm25', 'um003', 'um005', 'um010', 'um025', 'um050', 'um100', "
                        "'temperature', 'humidity', 'pressure')")

# Path parts of measurements.file_path.
PATH_RE = r"(?:^|/)(\d{4})/(\d{2})/(\d{2})/([^/]+)/([^/]+)\.json$"


def path_date(col: str) -> str:
    return (f"try_strptime(regexp_extract({col}, '{PATH_RE}', 1) || '-' || regexp_extract({col}, '{PATH_RE}', 2)"
            f" || '-' || regexp_extract({col}, '{PATH_RE}', 3), '%Y-%m-%d')::DATE")


def path_station(col: str) -> str:
    return f"TRY_CAST(regexp_extract({col}, '{PATH_RE}', 4) AS BIGINT)"


def path_parameter(col: str) -> str:
    return f"nullif(regexp_extract({col}, '{PATH_RE}', 5), '')"

# Distinct catalog pairs, text as typed.
CATALOG_PAIRS = ("SELECT DISTINCT locationId, parameter FROM "
                 "(SELECT locationId, unnest(parameters) AS parameter FROM stations)")
VALID_PAIRS = f"SELECT * FROM ({CATALOG_PAIRS}) WHERE parameter IN {KNOWN_PARAMETERS_SQL}"


def days(start: str, end: str, name: str = "ingest_date") -> str:
    """SQL relation of every date from ``start`` to ``end`` inclusive."""
    return (f"SELECT CAST(d AS DATE) AS {name} FROM "
            f"range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)")


# Replies with success flag and record count; the final reply of a page is rank 1.
CLASSIFIED_REPLIES = """
SELECT *,
       coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                AND json_type(body, '$.results') = 'ARRAY' END, false) AS ok,
       row_number() OVER (PARTITION BY locationId, parameter, ingest_date, page
                          ORDER BY attempt DESC, fetched_at DESC, response_id DESC) AS final_rank
FROM responses
"""
N_RESULTS = "CASE WHEN ok THEN json_array_length(CASE WHEN ok THEN body END, '$.results') ELSE 0 END"
