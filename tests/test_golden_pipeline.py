"""End to end on one hand-made page: page -> keyed messages -> case tables -> dashboard reads.

The page, its history documents and all counts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from epiflow.operators import cases, messages, pages, reports
from epiflow.streaming import sinks

AREAS = [
    {"provinceName": "北京市", "provinceShortName": "北京", "locationId": 110000, "currentConfirmedCount": 10,
     "confirmedCount": 30, "suspectedCount": 2, "curedCount": 19, "deadCount": 1, "statisticsData": "mem://bj",
     "cities": [{"cityName": "朝阳区", "locationId": 110105, "currentConfirmedCount": 7, "confirmedCount": 22,
                 "suspectedCount": 2, "curedCount": 14, "deadCount": 1},
                {"cityName": "境外输入", "currentConfirmedCount": 3, "confirmedCount": 8, "curedCount": 5}]},
    {"provinceName": "上海市", "provinceShortName": "上海", "locationId": 310000, "currentConfirmedCount": 4,
     "confirmedCount": 12, "suspectedCount": 1, "curedCount": 8, "deadCount": 0, "statisticsData": "mem://sh",
     "cities": [{"cityName": "境外输入", "confirmedCount": 7}, {"cityName": "境外输入人员", "confirmedCount": 5}]},
    {"provinceName": "青海省", "provinceShortName": "青海", "locationId": 630000, "confirmedCount": 1,
     "curedCount": 1, "comment": "ignored", "statisticsData": "mem://qh", "cities": []},
]
PAGE = ('<html><head><title> Cases &amp;  supplies </title><script id="other">var x = [1];</script></head>'
        '<body>\n<script id="getAreaStat">try { window.getAreaStat = '
        + json.dumps(AREAS, ensure_ascii=False, separators=(",", ":"))
        + ' } catch (e) {}</script>\n<ul class="ulon"><li><a class="a_gd x">One</a></li><li><a class="a_gd">'
        'Two <b>bold</b></a></li></ul><a class="a_gd">Outside</a>\n</body></html>')
DOCS = {
    "mem://bj": {"code": "success", "data": [
        {"dateId": 20200804, "confirmedIncr": 25, "confirmedCount": 25, "suspectedCount": 3, "curedCount": 15,
         "deadCount": 1},
        {"dateId": 20200805, "confirmedIncr": 5, "confirmedCount": 30, "suspectedCount": 2, "curedCount": 19,
         "deadCount": 1}]},
    "mem://sh": {"code": "success", "data": [
        {"dateId": 20200805, "confirmedIncr": 12, "confirmedCount": 12, "suspectedCount": 1, "curedCount": 8}]},
    "mem://qh": {"code": "success", "data": []},
}
CRAWLED = 1596643200000  # 2020-08-06 in UTC+8, still 2020-08-05 in UTC


def _page(spark):
    return spark.createDataFrame([(1, "https://board.example/area.html", PAGE, CRAWLED)],
                                 "page_id long, url string, html string, crawled_at_ms long")


def _docs(spark, urls):
    return spark.createDataFrame([(u, 200, json.dumps(DOCS[u]), CRAWLED + 1000) for u in urls],
                                 "url string, status int, body string, fetched_at_ms long")


def _as_topic(spark, encoded):
    rows = [(r.key, r.value, 0, i, dt.datetime(2020, 8, 6, tzinfo=dt.timezone.utc))
            for i, r in enumerate(encoded.collect())]
    return spark.createDataFrame(rows, "key binary, value binary, partition int, offset long, timestamp timestamp")


@pytest.fixture
def topic(spark):
    encoded = pages.encode_messages(pages.area_messages(_page(spark), _docs(spark, DOCS)))
    return _as_topic(spark, encoded)


def test_page_becomes_seven_keyed_messages(spark, topic):
    keys = [int.from_bytes(r.key, "big") for r in topic.collect()]
    assert sorted(keys) == [110000] * 3 + [310000] * 3 + [630000]
    # Within each key, the cities come before their province.
    levels = {}
    for r in topic.orderBy("offset").collect():
        doc = json.loads(r.value)
        levels.setdefault(int.from_bytes(r.key, "big"), []).append("statisticsData" in doc)
    assert all(seq[-1] and not any(seq[:-1]) for seq in levels.values())


def test_case_tables_from_the_page(spark, topic):
    records = cases.area_records(topic)
    assert [tuple(r)[1:] for r in cases.national_totals(records).collect()] == [(14, 43, 3, 28, 1)]
    assert tuple(cases.national_totals(records).first())[0] == "2020-08-06"
    snap = {tuple(r)[1:] for r in cases.province_snapshot(records).collect()}
    assert snap == {(110000, "北京", 10, 30, 2, 19, 1), (310000, "上海", 4, 12, 1, 8, 0),
                    (630000, "青海", 0, 1, 0, 1, 0)}
    trend = {tuple(r) for r in cases.national_trend(cases.history_rows(records)).collect()}
    assert trend == {("20200804", 25, 25, 3, 15, 1), ("20200805", 17, 42, 3, 27, 1)}
    imported = {tuple(r)[1:] for r in cases.imported_cases(records).collect()}
    assert imported == {("北京", 110000, 8), ("上海", 310000, 12)}
    drill = {tuple(r)[1:] for r in cases.city_drilldown(records).collect()}
    assert drill == {(110105, "北京", "朝阳区", 7, 22, 2, 14, 1), (0, "北京", "境外输入", 3, 8, 0, 5, 0)}
    top = [tuple(r) for r in reports.imported_top(records).orderBy(F.desc("value")).collect()]
    assert top == [("上海", 310000, 12, 60.0), ("北京", 110000, 8, 40.0)]


def test_missing_history_document_reads_as_city(spark):
    encoded = pages.encode_messages(pages.area_messages(_page(spark), _docs(spark, ["mem://bj", "mem://qh"])))
    records = cases.area_records(_as_topic(spark, encoded))
    assert [tuple(r)[1:] for r in cases.national_totals(records).collect()] == [(10, 31, 2, 20, 1)]
    imported = {tuple(r)[1:] for r in cases.imported_cases(records).collect()}
    assert imported == {("北京", 110000, 8), ("上海", 310000, 12)}


def test_page_helpers(spark):
    page = _page(spark)
    assert pages.page_titles(page).first().title == "Cases & supplies"
    assert [r.text for r in pages.page_link_texts(page).orderBy("pos").collect()] == ["One", "Two bold"]
    assert pages.page_area_json(page).first().area_json.startswith('[{"provinceName":"北京市"')
    assert pages.page_quarantine(page).count() == 0
    no_script = spark.createDataFrame([(2, "u", "<html><script>var a=[1]</script></html>", CRAWLED)],
                                      "page_id long, url string, html string, crawled_at_ms long")
    assert [tuple(r) for r in pages.page_quarantine(no_script).collect()] == [(2, "no_script")]


def test_share_of_total_pie_values(spark):
    df = spark.createDataFrame([(v,) for v in [235, 274, 310, 335, 400]], "value long")
    got = [r.percent for r in reports.share_of_total(df, "value").orderBy("value").collect()]
    assert got == [15.12, 17.63, 19.95, 21.56, 25.74]


def test_publish_json_keys(spark):
    df = spark.createDataFrame([(110000, "a", None), (-1, "b", 2)], "k long, name string, n long")
    got = [(r.key, json.loads(r.value)) for r in messages.publish_json(df, "k").collect()]
    assert got == [(bytes.fromhex("0001adb0"), {"name": "a"}), (bytes.fromhex("ffffffff"), {"name": "b", "n": 2})]
    back = messages.publish_json(df, "k").select(messages.key_to_int("key").alias("k")).collect()
    assert [r.k for r in back] == [110000, -1]


class _RecordingConnection:
    """A stand-in for a DB-API connection that appends statements to a file (made up for the test)."""

    def __init__(self, path):
        self.path = path

    def cursor(self):
        return self

    def executemany(self, statement, rows):
        with open(self.path, "a", encoding="utf-8") as out:
            for row in rows:
                out.write(json.dumps([statement, list(row)]) + "\n")

    def commit(self):
        pass

    def close(self):
        pass


def test_upsert_partitions_sends_every_row_once(spark, scratch):
    path = os.path.join(scratch, "statements.jsonl")
    df = spark.createDataFrame([(f"item{i}", i) for i in range(50)], "name string, kc long")
    sinks.upsert_partitions(df, lambda: _RecordingConnection(path), "REPLACE INTO t VALUES (?, ?)", ["name"])
    with open(path, encoding="utf-8") as lines:
        sent = sorted(tuple(json.loads(line)[1]) for line in lines)
    assert sent == sorted((f"item{i}", i) for i in range(50))
