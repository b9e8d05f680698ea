"""Crawled dashboard pages: from page snapshots to keyed area messages.

A page embeds the regional statistics as a JSON array inside
``<script id="getAreaStat">``; each element is a province with its cities
and the URL of its history document.  This module extracts the array, turns
it into province and city rows stamped with the local crawl day, resolves the
history URLs against the fetched documents, and encodes the rows as the
messages the case jobs consume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epiflow.functions.html import array_text, script_element, script_text, selector_texts, title
from epiflow.functions.json import (is_json_array, json_array, json_count, json_integer, json_text, parse_json,
                                    with_columns_once)
from epiflow.functions.time import LOCAL_ZONE, format_millis, local_day_from_millis
from epiflow.operators.cases import COUNTS
from epiflow.operators.messages import int_to_key
from epiflow.sources.http import PooledTransport, fetch_urls

DEFAULT_SELECTOR = ".ulon .a_gd"
OK = 200


def page_area_script(pages: DataFrame) -> DataFrame:
    """Each page's area script element, exactly as in the page, or ``""``."""
    return pages.select("page_id", script_element(F.col("html")).alias("script"))


def page_area_json(pages: DataFrame) -> DataFrame:
    """The JSON array text inside each page's area script, or ``""``."""
    text = script_text(F.col("html"))
    return pages.select("page_id", F.coalesce(array_text(text), F.lit("")).alias("area_json"))


def page_arrays(pages: DataFrame) -> DataFrame:
    """Per page: the area script's text, the array text and, when it is a JSON
    array of objects, its elements (ARRAY<VARIANT>) -- each computed once."""
    staged = with_columns_once(pages, {"text": script_text(F.col("html"))})
    staged = with_columns_once(staged, {"arr": array_text(F.col("text"))})
    staged = with_columns_once(staged, {"doc": parse_json(F.col("arr"))})
    elements = F.try_variant_get(F.col("doc"), "$", "array<variant>")
    all_objects = F.forall(elements, lambda e: F.schema_of_variant(e).startswith("OBJECT<"))
    valid = is_json_array(F.col("doc"), F.col("arr")) & all_objects
    return with_columns_once(staged, {"elements": F.when(valid, elements)})


def stamp_snapshot(pages: DataFrame, millis_col: str = "crawled_at_ms", zone: str = LOCAL_ZONE) -> DataFrame:
    """Stamp each snapshot with its crawl day (``datetime``) in the crawler's zone."""
    return pages.withColumn("datetime", local_day_from_millis(millis_col, zone))


def explode_provinces(pages: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per element of each page's area array: page, crawl day, position, element."""
    return stamp_snapshot(page_arrays(pages), "crawled_at_ms", zone).select(
        "page_id", "datetime", F.posexplode("elements").alias("province_pos", "area"))


def _province_cols(area: Column) -> list[Column]:
    return [json_text(area, "provinceName").alias("provinceName"),
            json_text(area, "provinceShortName").alias("provinceShortName"),
            json_integer(area, "locationId").alias("locationId"),
            *[json_integer(area, c).alias(c) for c in COUNTS],
            json_text(area, "statisticsData").alias("statisticsData")]


def page_province_records(pages: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One province row per array element, stamped with the local crawl day.

    ``statisticsData`` is still the history URL here; ``cities`` is dropped.
    """
    areas = explode_provinces(pages, zone)
    return areas.select("page_id", *_province_cols(F.col("area")), "datetime")


def explode_cities(pages: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per city of each province on each page.

    Cities inherit the crawl day and the province's short name; ``pid`` is the
    province's ``locationId``; an empty or missing list gives no rows.
    """
    areas = explode_provinces(pages, zone)
    a = F.col("area")
    exploded = areas.select(
        "page_id", "datetime", "province_pos",
        json_text(a, "provinceShortName").alias("provinceShortName"),
        json_integer(a, "locationId").alias("pid"),
        F.posexplode(json_array(a, "cities")).alias("city_pos", "city"))
    c = F.col("city")
    return exploded.select(
        "page_id", "province_pos", "city_pos", "provinceShortName", "pid",
        json_text(c, "cityName").alias("cityName"), json_integer(c, "locationId").alias("locationId"),
        *[json_integer(c, m).alias(m) for m in COUNTS], "datetime")


def page_city_records(pages: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per city of each page's provinces; ``pid`` is the province's id."""
    return explode_cities(pages, zone).drop("province_pos", "city_pos")


def latest_documents(documents: DataFrame) -> DataFrame:
    """Per URL, the body of the latest successful fetch, else the latest fetch's status.

    ``status`` is 200 with the body when some fetch succeeded with a body;
    otherwise the body is null and ``status`` is that of the latest fetch.
    """
    ok = (F.col("status") == OK) & F.col("body").isNotNull()
    ok_time = F.when(ok, F.col("fetched_at_ms"))
    summary = documents.groupBy("url").agg(
        F.max_by("body", ok_time).alias("ok_body"),
        F.max(ok_time).alias("ok_at"),
        F.max_by("status", "fetched_at_ms").alias("last_status"))
    return summary.select(
        "url",
        F.when(F.col("ok_at").isNotNull(), F.lit(OK)).otherwise(F.col("last_status")).cast("int")
        .alias("status"),
        F.when(F.col("ok_at").isNotNull(), F.col("ok_body")).alias("body"))


def history_urls(pages: DataFrame) -> DataFrame:
    """Distinct history-document URLs named by the provinces on the pages."""
    provinces = page_province_records(pages)
    return (provinces.where(F.col("statisticsData").isNotNull())
            .select(F.col("statisticsData").alias("url")).distinct())


def attach_history_docs(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Every history URL on the pages with the document fetched from it (null if none).

    Only the fetches of those URLs are aggregated (a semi-join first); adaptive
    execution turns the joins into broadcasts when a side turns out small.
    """
    urls = history_urls(pages)
    relevant = documents.join(urls, "url", "left_semi")
    return (urls.join(latest_documents(relevant), "url", "left")
            .select("url", F.col("status").cast("int"), "body"))


def crawl_date_local(pages: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each snapshot's crawl date and local time (to the second) in ``zone``."""
    return pages.select("page_id", local_day_from_millis("crawled_at_ms", zone).alias("datetime"),
                        format_millis("crawled_at_ms", "yyyy-MM-dd HH:mm:ss", zone).alias("local_time"))


def page_titles(pages: DataFrame) -> DataFrame:
    """Each page's title, entities decoded and whitespace normalised (null if no title)."""
    return pages.select("page_id", title(F.col("html")).alias("title"))


def page_link_texts(pages: DataFrame, selector: str = DEFAULT_SELECTOR) -> DataFrame:
    """Texts of the elements matching a CSS selector, per page in document order."""
    texts = pages.select("page_id", selector_texts(F.col("html"), selector).alias("texts"))
    return texts.select("page_id", F.posexplode("texts").alias("pos", "text")).select(
        "page_id", F.col("pos").cast("int"), "text")


def quarantine_reason() -> Column:
    """Why a page of :func:`page_arrays` yields no area records; null if it yields some."""
    return (F.when(F.col("text").isNull(), F.lit("no_script"))
            .when(F.col("arr") == F.lit(""), F.lit("no_array"))
            .when(F.col("elements").isNull(), F.lit("bad_json"))
            .when(F.size("elements") == 0, F.lit("empty")))


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Snapshots that yield no area records, with the reason."""
    staged = page_arrays(pages.select("page_id", "html"))
    return staged.select("page_id", quarantine_reason().alias("reason")).where(F.col("reason").isNotNull())


def join_documents(provinces: DataFrame, documents: DataFrame) -> DataFrame:
    """Replace each province's history URL with the body of the URL's latest successful fetch (null if none)."""
    docs = latest_documents(documents).where(F.col("status") == OK).select(
        F.col("url").alias("statisticsData"), F.col("body"))
    return (provinces.join(docs, "statisticsData", "left")
            .withColumn("statisticsData", F.col("body")).drop("body"))


def attach_history(provinces: DataFrame, documents: DataFrame) -> DataFrame:
    """:func:`join_documents` for a few provinces that are stored.

    Only the fetches of URLs these provinces name are aggregated (a semi-join
    first), so a micro-batch of pages does not shuffle the whole fetch history;
    adaptive execution broadcasts whichever side turns out small.
    """
    urls = (provinces.select(F.col("statisticsData").alias("url"))
            .where(F.col("url").isNotNull()).distinct())
    return join_documents(provinces, documents.join(urls, "url", "left_semi"))


def _area_fields(area: Column, names: list[str], count: Callable[[Column, str], Column]) -> list[Column]:
    return [*(json_text(area, name).alias(name) for name in names), json_integer(area, "locationId").alias("locationId"),
            *(count(area, name).alias(name) for name in COUNTS)]


def decode_pages(pages: DataFrame, zone: str = LOCAL_ZONE, count: Callable[[Column, str], Column] = json_count) -> DataFrame:
    """One row per page: its crawl day, its ``provinces`` with their ``cities``, or the ``reason`` why there are none.

    ``count`` reads a count: ``json_count`` gives 0 for an unreadable one, ``json_integer`` null.
    """
    def province(area: Column) -> Column:
        cities = F.transform(json_array(area, "cities"), lambda city: F.struct(*_area_fields(city, ["cityName"], count)))
        return F.struct(*_area_fields(area, ["provinceName", "provinceShortName", "statisticsData"], count), cities.alias("cities"))

    arrays = page_arrays(stamp_snapshot(pages.select("page_id", "html", "crawled_at_ms"), "crawled_at_ms", zone))
    return arrays.select("page_id", "crawled_at_ms", "datetime", quarantine_reason().alias("reason"),
                         F.transform("elements", province).alias("provinces"))


def decoded_provinces(decoded: DataFrame) -> DataFrame:
    """One row per province on each page of :func:`decode_pages`, with its place there and its ``cities``."""
    placed = decoded.select("page_id", "crawled_at_ms", "datetime", F.posexplode("provinces").alias("province_pos", "province"))
    return placed.select("page_id", "crawled_at_ms", "datetime", "province_pos", "province.*")


_AREA_FIELDS = ["provinceName", "provinceShortName", "cityName", "locationId", "pid", *COUNTS, "statisticsData"]
INGEST_COLUMNS = ["page_id", "level", "key_id", *_AREA_FIELDS, "datetime"]


def merge_levels(provinces: DataFrame) -> DataFrame:
    """Provinces and their cities as one keyed stream of area rows.

    ``key_id`` is the province id for both levels (a city's ``pid``), so a
    province and its cities share a topic partition.  ``province_pos`` and
    ``city_pos`` order a page's rows: each province's cities, then the province.
    """
    def row(level: str, **own: Column) -> Column:
        text = F.lit(None).cast("string")
        fields = {"provinceName": text, "cityName": text, "pid": F.lit(None).cast("bigint"), "statisticsData": text,
                  "provinceShortName": F.col("provinceShortName"), **own}
        return F.struct(F.lit(level).alias("level"), *(fields[name].alias(name) for name in _AREA_FIELDS))

    itself = F.array(row("province", **{c: F.col(c) for c in ["provinceName", "locationId", *COUNTS, "statisticsData"]}))
    cities = F.transform("cities", lambda city: row("city", pid=F.col("locationId"), **{c: city[c] for c in ["cityName", "locationId", *COUNTS]}))
    rows = F.when(F.col("cities").isNull(), itself).otherwise(F.concat(cities, itself))
    return (provinces.select("page_id", "datetime", "province_pos", F.col("locationId").alias("key_id"), F.posexplode(rows).alias("city_pos", "area"))
            .select("page_id", "key_id", "area.*", "datetime", "province_pos", "city_pos"))


def area_messages(pages: DataFrame, documents: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Province and city rows of every page, ready to publish; each page is read once.

    Province rows carry the fetched history document in ``statisticsData``;
    city rows carry the province's short name and id.
    """
    return merge_levels(join_documents(decoded_provinces(decode_pages(pages, zone, json_integer)), documents))


def ingest_crawl_pages(pages: DataFrame, documents: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Keyed area rows, one per province and city of every page snapshot."""
    return area_messages(pages, documents, zone).select(*INGEST_COLUMNS)


def in_publishing_order(messages: DataFrame) -> DataFrame:
    """Each page's messages of one key in one task, by ``seq``.

    Clustering by (key, page) rather than by key alone keeps a heavily crawled
    province from landing in a single task.
    """
    return messages.repartition("key_id", "page_id").sortWithinPartitions("key_id", "page_id", "seq")


def encode_messages(rows: DataFrame) -> DataFrame:
    """Area rows as topic messages: ``page_id, key_id, seq, key, value``.

    ``key`` is ``key_id`` as 4 big-endian bytes, ``value`` the row as JSON, fields by
    name and null ones omitted.  ``seq`` numbers a page's messages of one key from 1:
    a province's cities precede the province, as consumers expect, and rows come in that order.
    """
    value = F.to_json(F.struct(*sorted([*_AREA_FIELDS, "datetime"])))
    place = F.row_number().over(W.partitionBy("key_id", "page_id").orderBy("province_pos", "city_pos"))
    return rows.select("page_id", "key_id", place.cast("bigint").alias("seq"), int_to_key("key_id").alias("key"),
                       value.cast("binary").alias("value"))


def misplaced_messages(published: DataFrame) -> DataFrame:
    """Messages that a consumer meets too early or too late: a province before its cities, or any out of turn.

    ``published`` has what :func:`encode_messages` gives and ``position``, the
    place in the topic or table.  Of copies, which a topic holds after a task was
    run again, the first counts.
    """
    is_city = F.get_json_object(F.col("value").cast("string"), "$.pid").isNotNull()
    first = published.groupBy("key_id", "page_id", "seq").agg(F.min("position").alias("position"), F.max(is_city).alias("is_city"))
    turn = W.partitionBy("key_id", "page_id").orderBy("position")
    late = F.col("seq") != F.coalesce(F.lag("seq").over(turn), F.lit(0)) + 1
    alone = F.col("is_city") & F.lead("seq").over(turn).isNull()
    return first.withColumn("misplaced", late | alone).where("misplaced").select("page_id", "key_id", "seq", "position")


def history_fetch_status_daily(documents: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """History-document fetches per local day and status: rows, distinct URLs, empty bodies."""
    return (documents.withColumn("day", local_day_from_millis("fetched_at_ms", zone))
            .groupBy("day", "status")
            .agg(F.count(F.lit(1)).alias("fetches"), F.countDistinct("url").alias("urls"),
                 F.count(F.when(F.col("body").isNull(), True)).alias("empty")))


def fetch_history_documents(pages: DataFrame, transport_factory=None) -> DataFrame:
    """Fetch every history URL named on the pages: ``url, status, body, fetched_at_ms``.

    The result has the layout of the fetched-documents table, so it can be
    appended to it and used by ``attach_history_docs`` and ``area_messages``.
    """
    return fetch_urls(history_urls(pages), "url", transport_factory or PooledTransport)
