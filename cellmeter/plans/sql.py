"""Reference SQL (DuckDB dialect, UTC) for the hourly jobs, scans and loads.

Each constant states what the job of the same name returns, over views named
after the landing tables; the hour is the busiest archived hour, ties to the
earliest. Tests compare the jobs with these statements.
"""



from cellmeter.plans.messages import TIME_PARTITION_COLUMNS_SQL


def _busiest_hour(table: str) -> str:
    return f"""(SELECT year, month, day, hour FROM {table}
        WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, year, month, day, hour LIMIT 1)"""


def _in_busiest_hour(alias: str, table: str) -> str:
    return f"""({alias}.year, {alias}.month, {alias}.day, {alias}.hour) IN (SELECT * FROM {_busiest_hour(table)})"""


HOURLY_PARTITION_SCAN_SQL = f"""
    SELECT d.* FROM device_archive d WHERE {_in_busiest_hour('d', 'device_archive')}"""

HOURLY_TELEMETRY_SCAN_SQL = f"""
    SELECT t.* FROM telemetry_archive t WHERE {_in_busiest_hour('t', 'telemetry_archive')}"""


def _hourly_totals(where: str, archive: str = "device_archive") -> str:
    """bytes_hourly rows from the ``archive`` rows selected by ``where``."""
    parts = []
    for key, width, tag in [("d.antenna_id", "30 seconds", "total_bytes_by_antenna"),
                            ("u.email", "1 hour", "total_bytes_transmited_by_email"),
                            ("d.app", "1 hour", "total_bytes_transmited_by_app")]:
        parts.append(f"""
    SELECT time_bucket(INTERVAL '{width}', d."timestamp"::TIMESTAMP) AS "timestamp", {key} AS id,
           CAST(sum(d.bytes) AS BIGINT) AS value, '{tag}' AS type
    FROM {archive} d JOIN user_metadata u ON d.id = u.id
    WHERE d."timestamp" IS NOT NULL AND {where}
    GROUP BY 1, 2""")
    return " UNION ALL ".join(parts)


BACKFILL_USAGE_HOURS_SQL = _hourly_totals("true")

HOURLY_USAGE_JOB_SQL = _hourly_totals(_in_busiest_hour("d", "device_archive"))

BATCH_JDBC_SINK_SQL = f"""
    SELECT u.email, CAST(sum(d.bytes) AS BIGINT) AS usage, max(u.quota) AS quota,
           time_bucket(INTERVAL '1 hour', d."timestamp"::TIMESTAMP) AS "timestamp"
    FROM device_archive d JOIN user_metadata u ON d.id = u.id
    WHERE (year(d."timestamp"), month(d."timestamp"), day(d."timestamp"), hour(d."timestamp"))
          IN (SELECT * FROM {_busiest_hour('device_archive')})
    GROUP BY u.email, 4
    HAVING sum(d.bytes) > max(u.quota)"""

HISTORICAL_ARCHIVE_SQL = """
    SELECT * FROM device_archive
    WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL"""

_DEVICE_COUNTS_1H = """
    SELECT a.location, time_bucket(INTERVAL '1 hour', t."timestamp"::TIMESTAMP) AS date,
           CAST(round(avg(t.value)) AS BIGINT) AS avg_devices_count,
           max(t.value) AS max_devices_count, min(t.value) AS min_devices_count
    FROM telemetry_archive t JOIN antenna_metadata a ON t.id = a.id
    WHERE t.metric = 'devices_count' AND t."timestamp" IS NOT NULL"""

BACKFILL_ANTENNA_HOURS_SQL = _DEVICE_COUNTS_1H + " GROUP BY 1, 2"

HOURLY_ANTENNA_JOB_SQL = _DEVICE_COUNTS_1H + f" AND {_in_busiest_hour('t', 'telemetry_archive')} GROUP BY 1, 2"

WITHDRAW_ANTENNA_HOUR_SQL = _DEVICE_COUNTS_1H + f"""
    AND NOT coalesce({_in_busiest_hour('t', 'telemetry_archive')}, false) GROUP BY 1, 2"""

USER_DIMENSION_SCAN_SQL = "SELECT * FROM user_metadata"
ANTENNA_DIMENSION_SCAN_SQL = "SELECT * FROM antenna_metadata"

USER_DIMENSION_LOAD_SQL = """
    SELECT * FROM user_metadata WHERE id IN (
        SELECT id FROM user_metadata WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)"""

ANTENNA_DIMENSION_LOAD_SQL = """
    SELECT * FROM antenna_metadata WHERE id IN (
        SELECT id FROM antenna_metadata WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)"""

ARCHIVE_THEN_HOURLY_USAGE_SQL = _hourly_totals(
    _in_busiest_hour("d", f"({TIME_PARTITION_COLUMNS_SQL})"), f"({TIME_PARTITION_COLUMNS_SQL})")
