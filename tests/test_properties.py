"""Properties over generated inputs (each example set runs as one Spark job)."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epiflow.operators import cases, words
from tests import brute

LINES = st.lists(st.text(alphabet=[" ", "a", "B", "\t", ",", "　", " ", "水"], max_size=12),
                 min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_split_matches_java_style_rule(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i long, value string")
    got = {r.i: r.w for r in df.select("i", words.split_words(F.col("value")).alias("w")).collect()}
    assert got == {i: brute.split_words(line) for i, line in enumerate(lines)}


MOVES = st.lists(st.tuples(st.sampled_from(["a", "b", "c "]),
                           st.sampled_from(["采购", "下拨", "捐赠", "消耗", "需求", "调拨", "采购 "]),
                           st.one_of(st.integers(min_value=0, max_value=2**40), st.none(),
                                     st.integers(min_value=0, max_value=999).map(str))),
                 min_size=1, max_size=60)


def _epoch():
    import datetime as dt
    return dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


RECORDS = st.lists(st.fixed_dictionaries({}, optional={
    "statisticsData": st.one_of(st.none(), st.just('{"code":"success","data":[]}')),
    "cityName": st.sampled_from(["境外输入", "朝阳区", "境外输入人员"]),
    "confirmedCount": st.one_of(st.integers(0, 50), st.integers(0, 50).map(str), st.just(1.5)),
    "datetime": st.sampled_from(["2022-01-10", "2022-01-11"])}), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(RECORDS)
def test_levels_partition_the_records(spark, records):
    rows = [(0, i, None, json.dumps(r, ensure_ascii=False).encode()) for i, r in enumerate(records)]
    msgs = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")
    recs = cases.area_records(msgs)
    provinces = cases.province_rows(recs).count()
    cities = cases.city_rows(recs).count()
    assert provinces + cities == len(records)
    assert provinces == sum(1 for r in records if r.get("statisticsData") is not None)
    totals = {r.datetime: r.confirmedCount for r in cases.national_totals(recs).collect()}
    expected = {}
    for r in records:
        if r.get("statisticsData") is not None:
            expected[r.get("datetime")] = expected.get(r.get("datetime"), 0) + brute.count(r.get("confirmedCount"))
    assert totals == expected
