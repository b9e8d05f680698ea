"""Reading rules at their edges, on small values made for the tests."""

import os
import re
import time

from pyspark.sql import functions as F
from epiflow.functions.json import json_integer, parse_json
from epiflow.operators.cases import area_records, history_rows
from epiflow.operators.reports import share_of_total
from epiflow.streaming import jobs
from epiflow.streaming.sinks import append_batch_once


def test_one_json_value_and_counts(spark):
    texts = {'{"n":7}': 7, '{"n":7} xyz': None, '{"n":7}{"n":8}': None, '{"n":7},{"n":8}': None, '{"n":7}] junk': None, '{"n":7}]': None,
             '{"n":7},': None, '{"n":7},"x"': None, '{"n":7},"x"]': None, '{"n":7} }': None, '{"a":{"b":"}"},"n":7}': 7, '{"a":{},"n":7}} ': None, '{"a":"}","n":7}': 7,
             '{"n":5.0}': None, '{"n":"236\\n"}': None,
             '{"n":1,"n":2}': 2, '{"n":"236"}': 236, '{"n":-3}': -3, '{"n":"-3"}': None, ' {"n":1} \n': 1, "": None, '{"n":99999999999999999999}': None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_integer(parse_json(F.col("t")), "n").alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts


def test_history_of_odd_documents(spark):
    """Elements that are no objects give rows too; the documents are made up for the test."""
    documents = ['{"data":[{"dateId":20200101,"confirmedCount":"7","confirmedIncr":5.0},{"dateId":"x","confirmedCount":-3,"confirmedIncr":"-3"}]}',
                 '{"data":[null,4,[1],{},{"dateId":null,"DateId":1,"confirmedCount":null}]}', '{"data":[1]}', '{"data":{"dateId":1}}', '{"data":[{"dateId":1}]} x',
                 '{"data":[{"dateId":1}],"data":[{"dateId":2,"dateId":3}]}', '{"data":[]}', '{"data":null}', "[]", "", None]
    records = spark.createDataFrame(list(enumerate(documents)), "offset long, statisticsData string").selectExpr(
        "0 AS partition", "offset", "current_timestamp() AS timestamp", "'province' AS level", "'p' AS provinceShortName", "offset AS locationId", "statisticsData")
    rows = history_rows(records, keep_arrival=True)
    found = [(r.offset, r.pos, r.dateId, r.confirmedCount, r.confirmedIncr) for r in rows.orderBy("offset", "pos").collect()]
    assert found == [(0, 0, "20200101", 7, 0), (0, 1, "x", -3, 0), *[(1, i, None, 0, 0) for i in range(5)], (2, 0, None, 0, 0), (5, 0, "3", 0, 0)]
    # One pass over each document picks the fields, without a copy of each element.
    assert "ArrayType(VariantType" not in rows._jdf.queryExecution().executedPlan().toString()


def test_provinces_are_found_before_bytes_are_validated(spark):
    """Bytes that are no text never give a province; the messages are made up for the test."""
    values = [b'{"statisticsData":"{}","locationId":1}', b'{"statisticsData":"\xff","locationId":2}', b'{"statistics\\u0044ata":"{}","locationId":3}',
              b'{"statisticsData":null,"locationId":4}', b'{"cityName":"c","locationId":5}', b'{"cityName":"\xff"}', b"", None]
    messages = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)], "partition int, offset long, timestamp timestamp, value binary")
    provinces = area_records(messages, provinces_only=True)
    assert sorted(r.locationId for r in provinces.collect()) == [1, 3]
    assert re.search(r"Filter \(+Contains", provinces._jdf.queryExecution().executedPlan().toString())


def test_share_rounds_once(spark):
    df = spark.createDataFrame([("a", 12793), ("b", 103629 - 12793)], "name string, value long")
    assert {r.name: r.percent for r in share_of_total(df, "value").collect()} == {"a": 12.34, "b": 87.66}
    half = spark.createDataFrame([("a", 1), ("b", 7)], "name string, value long")
    assert {r.name: r.percent for r in share_of_total(half, "value", digits=0).collect()} == {"a": 13.0, "b": 88.0}


def test_a_broken_batch_is_written_once(spark, scratch):
    rows, path = spark.range(10), os.path.join(scratch, "t")
    rows.write.parquet(f"{path}/_writing-lost/batch_id=0")  # what a crash in mid-write leaves
    for _ in range(2):
        append_batch_once(rows, path, 0)
    assert spark.read.parquet(path).count() == 10


def test_jobs_start_on_an_empty_store(spark, odd_dir, scratch):
    """With the default trigger, and with a stream as the source."""
    store = lambda name: os.path.join(scratch, name)
    case = jobs.topic_stream(spark, f"{odd_dir}/case_messages[.]parquet")
    queries = jobs.case_tables_job(spark, case, store("cases"), store("c1"))
    queries += jobs.supply_ledger_job(spark, f"{odd_dir}/supply_messages[.]parquet", store("ledger"), store("c2"), rejects=store("rejects"))
    try:
        end = time.time() + 90
        while time.time() < end and not all(os.path.isdir(f"{store(t)}/batch_id=0") for t in ("ledger", "cases/national_totals")):
            assert not [q.exception() for q in queries if q.exception()]
            time.sleep(0.5)
        assert os.path.isdir(f"{store('ledger')}/batch_id=0")
    finally:
        for q in queries:
            q.stop()
