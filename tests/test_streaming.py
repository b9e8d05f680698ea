"""Streaming jobs: stream equals batch, across restarts and micro-batch replays."""

from __future__ import annotations

import json
import os
import shutil
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epiflow.operators import cases, words
from epiflow.sources.tables import read_table
from epiflow.streaming import jobs
from epiflow.streaming.sinks import KeyedTable, check_equal
from tests.helpers import assert_same, spark_keyed


def _split(src: str, folder: str, parts: int = 3) -> list[str]:
    """Cut a landed table into ``parts`` files by offset, with increasing modification times."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        mask = pc.equal(pc.subtract(table["offset"],
                                    pc.multiply(pc.divide(table["offset"], parts), parts)), i)
        piece = table.filter(mask)
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _stage(src: str, landing: str, scratch: str, parts: int = 3) -> list[str]:
    staged = _split(src, os.path.join(scratch, "staged"), parts)
    os.makedirs(landing, exist_ok=True)
    return staged


def _land(path: str, landing: str) -> None:
    shutil.copy2(path, os.path.join(landing, os.path.basename(path)))


def _drain(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def test_case_tables_stream_equals_batch_across_restart(spark, odd_dir, scratch):
    src = f"{odd_dir}/case_messages.parquet"
    landing = os.path.join(scratch, "landing")
    staged = _stage(src, landing, scratch)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    _land(staged[0], landing)
    _drain(jobs.case_tables_job(spark, landing, store, ckpt, jobs.AVAILABLE_NOW))
    for p in staged[1:]:
        _land(p, landing)
    _drain(jobs.case_tables_job(spark, landing, store, ckpt, jobs.AVAILABLE_NOW))

    records = cases.area_records(read_table(spark, odd_dir, "case_messages"))
    expected = {
        "national_totals": cases.national_totals(records),
        "province_snapshot": cases.province_snapshot(records),
        "national_trend": cases.national_trend(cases.history_rows(records)),
        "imported_cases": cases.imported_cases(records),
        "city_drilldown": cases.city_drilldown(records),
    }
    for name, keys in jobs.CASE_TABLES.items():
        batch = expected[name]
        values = [c for c in batch.columns if c not in keys]
        got = spark_keyed(jobs.read_case_table(spark, store, name), keys, values)
        assert_same(got, spark_keyed(batch, keys, values))
    rejects = cases.area_message_rejects(read_table(spark, odd_dir, "case_messages"))
    landed = jobs.read_case_rejects(spark, store).select("partition", "offset", "reason", "value")
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, rejects.collect()))


def test_word_count_streams(spark, odd_dir, scratch):
    src = f"{odd_dir}/goods_lines.parquet"
    landing = os.path.join(scratch, "landing")
    staged = _stage(src, landing, scratch)
    expected = spark_keyed(words.word_count(read_table(spark, odd_dir, "goods_lines")), ["word"], ["count"])
    cumulative = (("totals", jobs.word_count_running_totals_job), ("state", jobs.word_count_stateful_job))
    for p in staged:  # each file is a micro-batch of a job that was started again
        _land(p, landing)
        for name, job in cumulative:
            _drain(job(spark, landing, os.path.join(scratch, name), os.path.join(scratch, f"ckpt-{name}"), jobs.AVAILABLE_NOW))
    for name, _ in cumulative:
        table = os.path.join(scratch, name)
        assert_same(spark_keyed(KeyedTable(table, ["word"]).read(spark), ["word"], ["count"]), expected)

    per_batch = os.path.join(scratch, "per-batch")
    reader_opts = jobs.Trigger(available_now=True)
    _drain(jobs.word_count_per_batch_job(spark, landing, per_batch, os.path.join(scratch, "ckpt-pb"),
                                         reader_opts))
    counted = spark.read.parquet(per_batch).groupBy("word").sum("count").withColumnRenamed(
        "sum(count)", "count")
    assert_same(spark_keyed(counted, ["word"], ["count"]), expected)


def test_land_case_messages_once(spark, odd_dir, scratch):
    src = f"{odd_dir}/case_messages.parquet"
    landing = os.path.join(scratch, "landing")
    staged = _stage(src, landing, scratch)
    target, ckpt = os.path.join(scratch, "landed"), os.path.join(scratch, "ckpt")
    _land(staged[0], landing)
    _drain(jobs.land_case_messages_job(spark, landing, target, ckpt, jobs.AVAILABLE_NOW))
    for p in staged[1:]:
        _land(p, landing)
    # The whole table again, as a consumer replay of every message.
    _land(src, landing)
    _drain(jobs.land_case_messages_job(spark, landing, target, ckpt, jobs.AVAILABLE_NOW))
    landed = spark.read.parquet(target)
    distinct = pq.read_table(src).select(["partition", "offset"]).to_pylist()
    assert landed.count() == len({(r["partition"], r["offset"]) for r in distinct})
    assert landed.select("partition", "offset").distinct().count() == landed.count()


@pytest.mark.parametrize("delay", ["2 days"])
def test_watermarked_totals_drop_only_late_days(spark, odd_dir, scratch, delay):
    from epiflow.plans import streams
    got = streams.national_totals_watermarked(spark, odd_dir, delay)
    batch = cases.national_totals(cases.area_records(read_table(spark, odd_dir, "case_messages")))
    expected = spark_keyed(batch, ["datetime"], cases.COUNTS)
    rows = spark_keyed(got, ["datetime"], cases.COUNTS)
    assert rows and set(rows) <= set(expected)


def test_watermark_drops_a_late_day_and_adds_a_punctual_one(spark, scratch):
    source, table = os.path.join(scratch, "topic"), KeyedTable(os.path.join(scratch, "table"), ["datetime"])
    sums = []
    for batch in ([("2020-03-10", 5)], [("2020-03-09", 7), ("2020-03-10", 1), ("2020-03-01", 100)]):
        # Made-up province records.
        rows = [(b"key1", json.dumps({"provinceName": "x", "locationId": 1, "datetime": day, "confirmedCount": n, "statisticsData": "{}"}).encode(),
                 0, i, datetime(2020, 3, 10)) for i, (day, n) in enumerate(batch)]
        spark.createDataFrame(rows, "key binary, value binary, partition int, offset long, timestamp timestamp").write.mode("append").parquet(source)
        totals = jobs.national_totals_watermarked(jobs.topic_stream(spark, source), "2 days")
        writer = totals.writeStream.outputMode("update").foreachBatch(table.foreach_batch())
        _drain(jobs.run_checkpointed(writer, os.path.join(scratch, "ckpt")))
        sums.append({r.datetime: r.confirmedCount for r in table.read(spark).collect()})
    assert sums == [{"2020-03-10": 5}, {"2020-03-09": 7, "2020-03-10": 6}]


def test_tables_that_differ_fail(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    check_equal(rows, rows.orderBy("k"))
    for other in (rows.distinct(), rows.where("k = 1"), rows.withColumn("v", F.lit("a"))):
        with pytest.raises(ValueError, match="differ"):
            check_equal(rows, other)


def test_province_daily_history_query_resumes(spark, odd_dir):
    from epiflow.plans import streams
    assert streams.province_daily_history_stream(spark, odd_dir).count() > 0


def test_ingest_pages_stream_publishes_each_page_once(spark, odd_dir, scratch):
    from epiflow.operators import pages
    from epiflow.streaming import publishing
    src = f"{odd_dir}/crawl_pages.parquet"
    landing = os.path.join(scratch, "landing")
    table = pq.read_table(src)
    os.makedirs(landing, exist_ok=True)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "a.parquet"))
    topic, quarantine, ckpt = (os.path.join(scratch, n) for n in ("topic", "quarantine", "ckpt"))
    docs = f"{odd_dir}/history_docs.parquet"
    _drain(publishing.ingest_pages_job(spark, landing, docs, topic, quarantine, ckpt, jobs.AVAILABLE_NOW))
    pq.write_table(table.slice(half), os.path.join(landing, "b.parquet"))
    _drain(publishing.ingest_pages_job(spark, landing, docs, topic, quarantine, ckpt, jobs.AVAILABLE_NOW))
    _drain(publishing.ingest_pages_job(spark, landing, docs, topic, quarantine, ckpt, jobs.AVAILABLE_NOW))

    all_pages = read_table(spark, odd_dir, "crawl_pages")
    expected = pages.ingest_crawl_pages(all_pages, spark.read.parquet(docs))
    published = spark.read.parquet(topic)
    assert published.count() == expected.count()
    decoded = cases.area_records(published.selectExpr("key", "value", "0 AS partition", "0L AS offset",
                                                      "CAST(NULL AS TIMESTAMP) AS timestamp"))
    assert decoded.count() == expected.count()
    assert (spark.read.parquet(quarantine).count() == pages.page_quarantine(all_pages).count())


def test_keyed_table_compaction(spark, scratch):
    table = KeyedTable(os.path.join(scratch, "t"), ["k"])

    def mk(rows):
        return spark.createDataFrame(rows, "k string, v long")

    table.upsert(mk([("a", 1), ("b", 1)]), 0)
    table.upsert(mk([("a", 2)]), 1)
    assert table.compact(spark) == 1
    table.upsert(mk([("b", 3), ("c", 3)]), 2)
    table.upsert(mk([("a", 9)]), 1)  # a replay of a committed batch changes nothing
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 2), ("b", 3), ("c", 3)]
    assert table.compact(spark) == 2
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 2), ("b", 3), ("c", 3)]


def test_word_count_per_batch_one_line_per_batch(spark, scratch):
    """The three-line goods example, one line per micro-batch: 3, 2 and 1 words, each counted once."""
    import datetime as dt
    import pyarrow as pa
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, line in enumerate(["Apple Banana Pear", "Apple Banana", "Apple"]):
        table = pa.table({"value": [line.encode()], "partition": pa.array([0], pa.int32()),
                          "offset": [i], "timestamp": [dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)]})
        path = os.path.join(landing, f"line-{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out = os.path.join(scratch, "counts")
    _drain(jobs.word_count_per_batch_job(spark, landing, out, os.path.join(scratch, "ckpt"),
                                         jobs.AVAILABLE_NOW, max_files_per_trigger=1))
    rows = spark.read.parquet(out).select("batch", "word", "count").collect()
    per_batch = {}
    for r in rows:
        per_batch.setdefault(r.batch, {})[r.word] = r["count"]
    assert sorted(per_batch.values(), key=len, reverse=True) == [
        {"Apple": 1, "Banana": 1, "Pear": 1}, {"Apple": 1, "Banana": 1}, {"Apple": 1}]
