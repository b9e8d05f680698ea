"""Batch jobs over the case topic, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the landed tables (``case_messages.parquet``
and friends).  The continuously maintained tables have streaming twins in
``epiflow.streaming.jobs``; the functions here compute the same result over
everything landed so far.

Given a :class:`DecodedStore` in place of the folder, as ``land_area_records``
returns it, the analytical jobs read its typed Parquet tables instead of parsing
the JSON topic again: columnar, pruned to the columns each job needs, with the
level filter pushed to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from epiflow.operators import cases, forecasts, messages, reports, snapshots, trends
from epiflow.sources.decoded import DecodedStore
from epiflow.sources.tables import CASE_TOPIC, LINES_TOPIC, SUPPLY_TOPIC, read_table

Source = str | DecodedStore


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CASE_TOPIC)


def _records(spark: SparkSession, data_dir: Source) -> DataFrame:
    if isinstance(data_dir, DecodedStore):
        return data_dir.table(spark, "records")
    return cases.area_records(_messages(spark, data_dir))


def _provinces(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Province records only; city messages are skipped before parsing."""
    if isinstance(data_dir, DecodedStore):
        return data_dir.table(spark, "records").where(F.col("level") == "province")
    return cases.area_records(_messages(spark, data_dir), provinces_only=True)


def _history(spark: SparkSession, data_dir: Source) -> DataFrame:
    """History rows of a decoded store, else the province records to unnest."""
    if isinstance(data_dir, DecodedStore):
        return data_dir.table(spark, "history")
    return _provinces(spark, data_dir)


def land_area_records(spark: SparkSession, data_dir: str, store: str) -> DecodedStore:
    """Decode all case messages landed so far into typed tables (records, history, rejects).

    Each call writes a new folder under ``store`` and returns it once complete,
    so landing again takes in new messages and a broken run is never read.
    """
    decoded = DecodedStore.fresh(store)
    classified = cases.classify_area_messages(_messages(spark, data_dir)).persist()
    try:
        records = cases.records_of(classified)
        records.write.parquet(f"{decoded.path}/records")
        cases.history_rows(records, keep_arrival=True).write.parquet(f"{decoded.path}/history")
        cases.rejects_of(classified).write.parquet(f"{decoded.path}/rejects")
    finally:
        classified.unpersist()
    return decoded


def parse_area_messages(spark, data_dir):
    return cases.parse_area_messages(_messages(spark, data_dir))


def area_message_rejects(spark, data_dir):
    return cases.area_message_rejects(_messages(spark, data_dir))


def history_rows(spark, data_dir):
    rows = cases.as_history(_history(spark, data_dir))
    return rows.select("partition", "offset", "dateId", "provinceShortName", "locationId", "confirmedCount",
                       "currentConfirmedCount", "suspectedCount", "curedCount", "deadCount",
                       *cases.INCREMENTS)


def national_totals(spark, data_dir):
    return cases.national_totals(_provinces(spark, data_dir))


def province_snapshot(spark, data_dir):
    return cases.province_snapshot(_provinces(spark, data_dir))


def national_trend(spark, data_dir):
    return cases.national_trend(cases.as_history(_history(spark, data_dir), cases.TREND_MEASURES))


def imported_cases(spark, data_dir):
    return cases.imported_cases(_records(spark, data_dir))


def city_drilldown(spark, data_dir):
    return cases.city_drilldown(_records(spark, data_dir))


def national_totals_dedup(spark, data_dir):
    return trends.national_totals_dedup(_provinces(spark, data_dir))


def national_trend_dedup(spark, data_dir):
    return trends.national_trend_dedup(_history(spark, data_dir))


def province_daily_history(spark, data_dir):
    return trends.province_daily_history(_history(spark, data_dir))


def province_new_cases_7d(spark, data_dir):
    return trends.province_new_cases_7d(_history(spark, data_dir))


def province_growth_rank(spark, data_dir):
    return trends.province_growth_rank(_history(spark, data_dir))


def outbreak_waves(spark, data_dir, threshold: float = 10.0):
    return trends.outbreak_waves(_history(spark, data_dir), threshold)


def reporting_triangle(spark, data_dir):
    return trends.reporting_triangle(_records(spark, data_dir))


def new_case_forecast(spark, data_dir, cutoff: str | None = None):
    return forecasts.new_case_forecast(_history(spark, data_dir), cutoff)


def first_case_date(spark, data_dir):
    return trends.first_case_date(_history(spark, data_dir))


def increment_anomalies(spark, data_dir):
    return trends.increment_anomalies(_history(spark, data_dir))


def growth_rate_fit(spark, data_dir):
    return trends.growth_rate_fit(_history(spark, data_dir))


def monotone_cumulative_repair(spark, data_dir):
    return trends.monotone_cumulative_repair(_history(spark, data_dir))


def approx_increment_quantiles(spark, data_dir):
    return trends.approx_increment_quantiles(_history(spark, data_dir))


def history_restatements(spark, data_dir):
    return snapshots.history_restatements(_history(spark, data_dir))


def latest_province_snapshot(spark, data_dir):
    return snapshots.latest_province_snapshot(_provinces(spark, data_dir))


def province_case_fatality(spark, data_dir):
    return snapshots.province_case_fatality(_provinces(spark, data_dir))


def province_recovery_rate(spark, data_dir):
    return snapshots.province_recovery_rate(_provinces(spark, data_dir))


def history_staleness(spark, data_dir):
    return snapshots.history_staleness(_provinces(spark, data_dir))


def crawl_coverage_gaps(spark, data_dir):
    return snapshots.crawl_coverage_gaps(_provinces(spark, data_dir))


def city_daily_changes(spark, data_dir):
    return snapshots.city_daily_changes(_records(spark, data_dir))


def province_rank_by_current(spark, data_dir):
    return snapshots.province_rank_by_current(_provinces(spark, data_dir))


def imported_share(spark, data_dir):
    return snapshots.imported_share(_records(spark, data_dir))


def province_city_consistency(spark, data_dir):
    return snapshots.province_city_consistency(_records(spark, data_dir))


def snapshot_history_consistency(spark, data_dir):
    return snapshots.snapshot_history_consistency(_provinces(spark, data_dir))


def approx_distinct_cities_per_day(spark, data_dir):
    return snapshots.approx_distinct_cities_per_day(_records(spark, data_dir))


def message_schema_drift(spark, data_dir):
    return snapshots.message_schema_drift(_messages(spark, data_dir))


def dashboard_national_summary(spark, data_dir, day=None):
    return reports.national_summary(_provinces(spark, data_dir), day)


def dashboard_province_map(spark, data_dir, day=None):
    return reports.province_map(_provinces(spark, data_dir), day)


def dashboard_trend_series(spark, data_dir):
    return reports.trend_series(_history(spark, data_dir))


def dashboard_imported_top10(spark, data_dir, day=None):
    return reports.imported_top(_records(spark, data_dir), day, k=10)


def land_case_messages(spark, data_dir):
    return messages.landed_case_messages(_messages(spark, data_dir))


def hourly_message_volume(spark, data_dir):
    return messages.hourly_message_volume(_messages(spark, data_dir))


def late_message_report(spark, data_dir, delay_ms: int = 3_600_000):
    topics = {name: read_table(spark, data_dir, name, spread=False)
              for name in (CASE_TOPIC, SUPPLY_TOPIC, LINES_TOPIC)}
    return messages.late_message_report(topics, delay_ms)


# --- reference SQL (DuckDB) ---------------------------------------------------------
# Self-contained queries over the landed tables registered as views under their
# own names; the test suite runs them in DuckDB and compares with the jobs above.
# They restate the decoding rules: a message is a record when its UTF-8 text is
# valid JSON of type OBJECT; a count is a JSON integer or a string of digits,
# otherwise 0; a province record has a non-null statisticsData.

def _count(doc: str, field: str, default: str = "0") -> str:
    path = f"'$.{field}'"
    return (f"CASE WHEN json_type({doc}, {path}) IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract({doc}, {path}) AS BIGINT) "
            f"WHEN json_type({doc}, {path}) = 'VARCHAR' "
            f"AND regexp_full_match(json_extract_string({doc}, {path}), '[0-9]+') "
            f"THEN TRY_CAST(json_extract_string({doc}, {path}) AS BIGINT) ELSE {default} END")


_COUNTS = ["currentConfirmedCount", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]

_AREA_RECORDS = f"""
  records AS (
    SELECT "partition", "offset", timestamp, v,
           json_extract_string(v, '$.datetime') AS datetime,
           json_extract_string(v, '$.provinceShortName') AS provinceShortName,
           json_extract_string(v, '$.cityName') AS cityName,
           json_extract_string(v, '$.statisticsData') AS statisticsData,
           {_count('v', 'locationId')} AS locationId,
           {_count('v', 'pid')} AS pid,
           {', '.join(f"{_count('v', c)} AS {c}" for c in _COUNTS)}
    FROM (SELECT "partition", "offset", timestamp, decode(value) AS v FROM case_messages)
    WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
  provinces AS (SELECT * FROM records WHERE statisticsData IS NOT NULL),
  cities AS (SELECT * FROM records WHERE statisticsData IS NULL)"""

_LATEST = 'ORDER BY timestamp DESC, "partition" DESC, "offset" DESC'

PROVINCE_SNAPSHOT_SQL = f"""
WITH {_AREA_RECORDS}
SELECT datetime, locationId, provinceShortName, {', '.join(_COUNTS)}
FROM provinces
QUALIFY row_number() OVER (PARTITION BY datetime, locationId {_LATEST}) = 1
"""

CITY_DRILLDOWN_SQL = f"""
WITH {_AREA_RECORDS}
SELECT datetime, locationId, provinceShortName, cityName, {', '.join(_COUNTS)}
FROM cities WHERE provinceShortName = '北京'
QUALIFY row_number() OVER (PARTITION BY datetime, locationId, provinceShortName, cityName {_LATEST}) = 1
"""

NATIONAL_TOTALS_DEDUP_SQL = f"""
WITH {_AREA_RECORDS},
  latest AS (
    SELECT * FROM provinces WHERE datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY datetime, locationId {_LATEST}) = 1)
SELECT datetime, {', '.join(f'CAST(sum({c}) AS BIGINT) AS {c}' for c in _COUNTS)}
FROM latest GROUP BY datetime
"""

LATEST_PROVINCE_SNAPSHOT_SQL = f"""
WITH {_AREA_RECORDS}
SELECT locationId, provinceShortName, datetime, {', '.join(_COUNTS)}
FROM provinces
QUALIFY row_number() OVER (PARTITION BY locationId {_LATEST}) = 1
"""

PROVINCE_RANK_BY_CURRENT_SQL = f"""
WITH {_AREA_RECORDS},
  latest AS (
    SELECT * FROM provinces WHERE datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY datetime, locationId {_LATEST}) = 1)
SELECT datetime, locationId, currentConfirmedCount,
       CAST(rank() OVER (PARTITION BY datetime ORDER BY currentConfirmedCount DESC) AS INTEGER) AS rank
FROM latest
"""

DASHBOARD_NATIONAL_SUMMARY_SQL = f"""
WITH {_AREA_RECORDS}
SELECT datetime, {', '.join(f'CAST(sum({c}) AS BIGINT) AS {c}' for c in _COUNTS)}
FROM provinces WHERE datetime = (SELECT max(datetime) FROM provinces)
GROUP BY datetime
"""

NATIONAL_TOTALS_SQL = f"""
WITH {_AREA_RECORDS}
SELECT datetime, {', '.join(f'CAST(sum({c}) AS BIGINT) AS {c}' for c in _COUNTS)}
FROM records WHERE statisticsData IS NOT NULL
GROUP BY datetime
"""

IMPORTED_CASES_SQL = f"""
WITH {_AREA_RECORDS}
SELECT datetime, provinceShortName, pid, CAST(sum(confirmedCount) AS BIGINT) AS confirmedCount
FROM records
WHERE statisticsData IS NULL AND contains(cityName, '境外输入')
GROUP BY datetime, provinceShortName, pid
"""

_TREND = ["confirmedIncr", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]

NATIONAL_TREND_SQL = f"""
WITH {_AREA_RECORDS},
  docs AS (
    SELECT statisticsData AS d FROM records
    WHERE statisticsData IS NOT NULL AND json_valid(statisticsData)
      AND json_type(statisticsData) = 'OBJECT' AND json_type(statisticsData, '$.data') = 'ARRAY'),
  elements AS (SELECT unnest(CAST(json_extract(d, '$.data') AS JSON[])) AS e FROM docs)
SELECT json_extract_string(e, '$.dateId') AS dateId,
       {', '.join(f"CAST(sum({_count('e', m)}) AS BIGINT) AS {m}" for m in _TREND)}
FROM elements
GROUP BY 1
"""

_HISTORY = f"""{_AREA_RECORDS},
  documents AS (
    SELECT "partition", "offset", timestamp, locationId, CAST(json_extract(statisticsData, '$.data') AS JSON[]) AS data
    FROM provinces
    WHERE json_valid(statisticsData) AND json_type(statisticsData) = 'OBJECT' AND json_type(statisticsData, '$.data') = 'ARRAY'),
  numbered AS (
    SELECT * EXCLUDE data, unnest(data) AS e, generate_subscripts(data, 1) AS pos FROM documents),
  history AS (
    SELECT "partition", "offset", timestamp, pos, locationId, {_count('e', 'confirmedIncr')} AS confirmedIncr,
           CAST(try_strptime(json_extract_string(e, '$.dateId'), '%Y%m%d') AS DATE) AS day
    FROM numbered WHERE regexp_full_match(json_extract_string(e, '$.dateId'), '[0-9]{{8}}'))"""

OUTBREAK_WAVES_SQL = f"""
WITH {_HISTORY},
  latest AS (
    SELECT locationId, day, confirmedIncr FROM history WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY locationId, day {_LATEST}, pos DESC) = 1),
  calendar AS (
    SELECT locationId, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM latest GROUP BY locationId),
  averages AS (
    SELECT locationId, day, coalesce(confirmedIncr, 0) AS cases,
           sum(coalesce(confirmedIncr, 0)) OVER (PARTITION BY locationId ORDER BY day ROWS 6 PRECEDING) / 7.0::DOUBLE AS avg7
    FROM calendar LEFT JOIN latest USING (locationId, day)),
  runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY locationId ORDER BY day) AS INTEGER) AS run
    FROM averages WHERE avg7 >= 10)
SELECT locationId, strftime(min(day), '%Y%m%d') AS start_day, strftime(max(day), '%Y%m%d') AS end_day,
       strftime(arg_max(day, (avg7, -datediff('day', DATE '1970-01-01', day))), '%Y%m%d') AS peak_day,
       max(avg7) AS peak_avg7, CAST(sum(cases) AS BIGINT) AS new_cases
FROM runs GROUP BY locationId, run
"""

REPORTING_TRIANGLE_SQL = f"""
WITH {_HISTORY},
  reports AS (
    SELECT *, CAST(timezone('Asia/Shanghai', timestamp) AS DATE) AS reported FROM history WHERE day IS NOT NULL),
  cells AS (
    SELECT day, delay FROM (SELECT DISTINCT day FROM reports), range(15) AS delays(delay)
    WHERE day + CAST(delay AS INTEGER) <= (SELECT max(CAST(timezone('Asia/Shanghai', timestamp) AS DATE)) FROM records)),
  known AS (
    SELECT day, delay, confirmedIncr FROM cells JOIN reports USING (day)
    WHERE reported <= day + CAST(delay AS INTEGER)
    QUALIFY row_number() OVER (PARTITION BY day, delay, locationId {_LATEST}, pos DESC) = 1)
SELECT strftime(day, '%Y%m%d') AS dateId, delay, count(confirmedIncr) AS provinces, CAST(coalesce(sum(confirmedIncr), 0) AS BIGINT) AS new_cases
FROM cells LEFT JOIN known USING (day, delay) GROUP BY day, delay
"""
