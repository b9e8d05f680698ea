"""Case messages: decoding, classification and the five continuously kept tables.

A case message carries one *area record* as JSON: either a province (it has a
``statisticsData`` history document) or a city.  Everything downstream reads
the typed records produced here, so the decoding rules live in one place:

* the value must decode as UTF-8 to one JSON object, anything else is a
  reject with a reason (``not_json`` / ``not_object``);
* field names match exactly;
* a count is a JSON integer or a string of digits, anything else reads as 0
  (the consumer's primitive default; ``locationId`` and ``pid`` follow it);
* string fields are taken as given, other JSON values keep their JSON text.

All functions accept batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.functions.json import (decode_utf8, is_json_object, json_array, json_count,
                                    json_text, parse_json, with_columns_once)
from epiflow.functions.time import parse_day

# The five case measures, in the order the result tables use.
COUNTS = ["currentConfirmedCount", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]
# Daily increments carried by history rows.
INCREMENTS = ["confirmedIncr", "currentConfirmedIncr", "suspectedCountIncr", "curedIncr", "deadIncr"]
# All measures of a history row.
HISTORY_MEASURES = ["confirmedCount", "currentConfirmedCount", "suspectedCount", "curedCount", "deadCount", *INCREMENTS]
# What the national trend sums up.
TREND_MEASURES = ["confirmedIncr", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]
# What the merged daily history holds of each province and day.
DAILY_MEASURES = ["confirmedCount", "confirmedIncr", "currentConfirmedCount", "suspectedCount", "curedCount", "deadCount"]
# The thirteen fields of an area record.
AREA_FIELDS = ["provinceName", "provinceShortName", "cityName", *COUNTS,
               "locationId", "pid", "cities", "statisticsData", "datetime"]

# "Imported from abroad": matched as a substring of a city name.
IMPORTED_MARKER = "境外输入"
# Beijing, the province the city drill-down follows by default.
DRILLDOWN_PROVINCE = "北京"

# Arrival order of a message; the greatest is the latest.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]

_STRING_FIELDS = ["provinceName", "provinceShortName", "cityName", "statisticsData", "datetime"]


def may_be_province(text: Column) -> Column:
    """A cheap necessary condition for a province record, tested before parsing.

    A province names ``statisticsData``; a text without that word (and without
    ``\\u`` escapes, which could spell it) cannot be one.  Cities, the bulk of
    the topic, are thus skipped without being parsed.
    """
    return text.contains("statisticsData") | text.contains("\\u")


def decode_area_messages(messages: DataFrame, provinces_only: bool = False) -> DataFrame:
    """Parse each message once and attach a reject reason (null when readable).

    Output: ``partition, offset, timestamp, value`` (text), ``record`` (VARIANT)
    and ``reject_reason``.  With ``provinces_only``, messages that cannot be
    province records are dropped before parsing.
    """
    if provinces_only:  # looking for a word is cheaper than checking that the bytes are text
        messages = messages.where(may_be_province(F.col("value").cast("string")))
    rows = messages.select("partition", "offset", "timestamp", decode_utf8("value").alias("value"))
    if provinces_only:
        rows = rows.where(F.col("value").isNotNull())
    return (with_columns_once(rows, {"record": parse_json(F.col("value"))})
            .withColumn("reject_reason",
                        F.when(F.col("record").isNull(), F.lit("not_json"))
                        .when(~is_json_object(F.col("record"), F.col("value")),
                              F.lit("not_object"))))


def classify_area_messages(messages: DataFrame, provinces_only: bool = False) -> DataFrame:
    """Every message with its reject reason and, when readable, its typed fields.

    ``value`` (the text) is kept only for rejected messages, which is all a
    quarantine needs; readable messages carry ``level`` and the typed fields.
    """
    decoded = decode_area_messages(messages, provinces_only)
    typed = decoded.select("partition", "offset", "timestamp", "reject_reason",
                           F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
                           *_typed_fields(F.col("record")))
    level = (F.when(F.col("reject_reason").isNotNull(), F.lit(None).cast("string"))
             .when(F.col("statisticsData").isNotNull(), F.lit("province")).otherwise(F.lit("city")))
    return typed.select(
        "partition", "offset", "timestamp", "reject_reason", "value", level.alias("level"),
        "provinceName", "provinceShortName", "cityName", "locationId", "pid",
        *COUNTS, "statisticsData", "datetime")


def rejects_of(classified: DataFrame) -> DataFrame:
    """The quarantine rows of classified messages."""
    return (classified.where(F.col("reject_reason").isNotNull())
            .select("partition", "offset", F.col("reject_reason").alias("reason"), "value"))


def records_of(classified: DataFrame) -> DataFrame:
    """The typed area records of classified messages."""
    return classified.where(F.col("reject_reason").isNull()).drop("reject_reason", "value")


def area_message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that are not readable area records, with the reason (the quarantine)."""
    return (decode_area_messages(messages)
            .where(F.col("reject_reason").isNotNull())
            .select("partition", "offset", F.col("reject_reason").alias("reason"), "value"))


def _typed_fields(record: Column) -> list[Column]:
    cols = [json_text(record, f).alias(f) for f in _STRING_FIELDS]
    cols += [json_count(record, f).alias(f) for f in ["locationId", "pid", *COUNTS]]
    return cols


def area_records(messages: DataFrame, provinces_only: bool = False) -> DataFrame:
    """Typed area records, one per readable message (copies included).

    ``level`` is ``province`` when ``statisticsData`` is present and not null,
    otherwise ``city`` -- so a province whose history fetch failed reads as a
    city without a name, exactly as the upstream consumer treats it.  With
    ``provinces_only`` just the province records are returned, and messages
    that cannot be provinces are never parsed.
    """
    decoded = (decode_area_messages(messages, provinces_only)
               .where(F.col("reject_reason").isNull()))
    typed = decoded.select("partition", "offset", "timestamp", *_typed_fields(F.col("record")))
    level = F.when(F.col("statisticsData").isNotNull(), F.lit("province")).otherwise(F.lit("city"))
    if provinces_only:
        typed = typed.where(F.col("statisticsData").isNotNull())
    return typed.select(
        "partition", "offset", "timestamp", level.alias("level"),
        "provinceName", "provinceShortName", "cityName", "locationId", "pid",
        *COUNTS, "statisticsData", "datetime")


def parse_area_messages(messages: DataFrame) -> DataFrame:
    """Typed, classified area records in the published column order."""
    return area_records(messages).drop("timestamp")


def province_rows(records: DataFrame) -> DataFrame:
    return records.where(F.col("level") == "province")


def city_rows(records: DataFrame) -> DataFrame:
    return records.where(F.col("level") == "city")


def latest_by(df: DataFrame, keys: list[str], values: list[str],
              order: list[str] | None = None) -> DataFrame:
    """One row per key with ``values`` taken from the row of greatest ``order``.

    A hash aggregate (``max_by`` over a struct) rather than a sorted window:
    it combines map-side, so a hot key never funnels all its rows to one task.
    Null keys form their own groups.
    """
    order = order or ARRIVAL_ORDER
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return (df.groupBy(*keys).agg(picked.alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values]))


# --- history documents ------------------------------------------------------

def history_rows(records: DataFrame, keep_arrival: bool = False, all_records: bool = False,
                 measures: list[str] | None = None) -> DataFrame:
    """One row per element of each province record's history ``data`` array.

    ``provinceShortName`` and ``locationId`` come from the province record;
    ``dateId`` is the element's ``dateId`` as text.  Documents that do not parse,
    or lack the array, give no rows.  A day repeated by several crawls gives a
    row per crawl.  With ``keep_arrival`` the record's arrival order and the
    element's position (``pos``) are kept for picking current rows.  With
    ``all_records``, a record without history gives one row without a ``dateId``.
    Rows have all measures or those named; each one left out spares reading it.
    """
    explode = F.posexplode_outer if all_records else F.posexplode
    measures = measures or HISTORY_MEASURES
    fields = f"struct<{', '.join(f'{name}: variant' for name in ['dateId', *measures])}>"
    data = parse_json(F.col("statisticsData"), lambda doc, at: json_array(doc, "data", at, fields))
    exploded = ((records if all_records else province_rows(records))
                .select("partition", "offset", "timestamp", "provinceShortName", "locationId",
                        explode(data).alias("pos", "element")))
    e = F.col("element")
    cols = [F.col("partition"), F.col("offset")]
    if keep_arrival:
        cols += [F.col("timestamp"), F.col("pos")]
    cols += [json_text(e["dateId"]).alias("dateId"), F.col("provinceShortName"), F.col("locationId")]
    cols += [json_count(e[m]).alias(m) for m in measures]
    return exploded.select(*cols)


def as_history(source: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """History rows (with arrival order) from area records, with all measures or those
    named, or ``source`` itself when it already holds history rows (a decoded history table)."""
    return source if "dateId" in source.columns else history_rows(source, keep_arrival=True, measures=measures)


def current_history(records: DataFrame, valid_days_only: bool = False, measures: list[str] | None = None) -> DataFrame:
    """The current row of each (locationId, dateId), with all measures or those named.

    It comes from the latest province record holding that day, by
    (timestamp, partition, offset); within one document the later element
    wins.  So recrawls, replays and restatements count once.  ``records`` may
    also be a decoded history table.
    """
    measures = measures or HISTORY_MEASURES
    rows = as_history(records, measures)
    if valid_days_only:
        rows = rows.where(parse_day("dateId", "yyyyMMdd").isNotNull())
    return latest_by(rows, ["locationId", "dateId"], measures,
                     order=[*ARRIVAL_ORDER, "pos"])


# --- the five result tables ---------------------------------------------------

def national_totals(records: DataFrame) -> DataFrame:
    """Sum of the five counts over province records per crawl day.

    Every record counts: copies, replays and same-day recrawls all add, as the
    upstream pipeline does.  ``national_totals_dedup`` gives true totals.
    """
    return (province_rows(records).groupBy("datetime")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS]))


def province_snapshot(records: DataFrame) -> DataFrame:
    """Each province's latest counts per (crawl day, locationId)."""
    return latest_by(province_rows(records), ["datetime", "locationId"],
                     ["provinceShortName", *COUNTS])


def national_trend(history: DataFrame) -> DataFrame:
    """Per history day, sums over all history rows (a day seen by N crawls counts N times)."""
    return history.groupBy("dateId").agg(*[F.sum(m).cast("bigint").alias(m) for m in TREND_MEASURES])


def imported_rows(records: DataFrame, marker: str = IMPORTED_MARKER) -> DataFrame:
    """City records whose name contains the marker (null names never match)."""
    return city_rows(records).where(F.col("cityName").contains(marker))


def imported_cases(records: DataFrame, marker: str = IMPORTED_MARKER) -> DataFrame:
    """Imported confirmed cases per (crawl day, province short name, pid)."""
    return (imported_rows(records, marker)
            .groupBy("datetime", "provinceShortName", "pid")
            .agg(F.sum("confirmedCount").cast("bigint").alias("confirmedCount")))


def city_drilldown(records: DataFrame, province: str = DRILLDOWN_PROVINCE) -> DataFrame:
    """Latest city-level counts of one province per crawl day.

    The short name is compared exactly.  Province records without a history
    document are city records here, with a null ``cityName``.
    """
    cities = city_rows(records).where(F.col("provinceShortName") == F.lit(province))
    return latest_by(cities, ["datetime", "locationId", "provinceShortName", "cityName"], COUNTS)
