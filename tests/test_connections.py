"""Readers of lines and topics, and upserts into a database through a stand-in connection."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from epiflow.operators.messages import decode_messages
from epiflow.sources.tables import kafka_options, read_lines
from epiflow.streaming.sinks import merge_stream_into_database, upsert_stream_to_database


def test_lines_and_messages(spark, scratch):
    with open(f"{scratch}/lines.txt", "w", encoding="utf-8") as f:
        f.write("口罩 gloves\n\n gowns \n")
    assert [r.value for r in read_lines(spark, f"{scratch}/lines.txt").collect()] == ["口罩 gloves", "", " gowns "]
    topic = spark.createDataFrame([(b"k", "口罩".encode(), 0), (None, None, 1)], "key binary, value binary, offset long")
    assert [tuple(r) for r in decode_messages(topic).collect()] == [("口罩",), (None,)]


def test_topic_options():
    assert kafka_options("a:9092,b:9092", "cases") == {"kafka.bootstrap.servers": "a:9092,b:9092", "subscribe": "cases", "startingOffsets": "latest"}
    assert kafka_options("a:9092", "cases", "earliest", "g")["kafka.group.id"] == "g"


def connection_to(folder):
    """Makes connections of a stand-in database: what each one commits becomes a file of rows."""
    class Connection:
        def __init__(self):
            self.rows = []

        def cursor(self):
            return self

        def executemany(self, statement, rows):
            assert statement.count("?") == 2
            self.rows += rows

        def commit(self):
            with open(os.path.join(folder, f"{time.time_ns()}-{os.getpid()}"), "w") as f:
                json.dump(self.rows, f)

        def close(self):
            self.rows = None

    return Connection


def test_stream_upserts_totals(spark, scratch):
    source, database = f"{scratch}/source", f"{scratch}/database"
    os.makedirs(database)
    schema = "name string, n long"
    table = {}
    for rows in ([("a", 1), ("b", 2), ("a", 3)], [("b", 5), (None, 7)]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(source)
        totals = spark.readStream.schema(schema).parquet(source).groupBy("name").agg(F.sum("n").alias("n"))
        seen = set(os.listdir(database))
        upsert_stream_to_database(totals, connection_to(database), "replace into totals values (?, ?)", ["name"], f"{scratch}/checkpoint",
                                  trigger={"availableNow": True}).awaitTermination()
        written = [row for name in sorted(set(os.listdir(database)) - seen) for row in json.load(open(f"{database}/{name}"))]
        assert len(written) == len({name for name, _ in written})  # a key is written once a batch
        table |= dict(map(tuple, written))
    assert table == {"a": 4, "b": 7, None: 7} and len(written) == 2


MERGE = "MERGE INTO totals USING (SELECT name, n FROM staged WHERE batch_id = ?)"


def staging_connection_to(folder, fails=()):
    """Connections of a stand-in database: a commit becomes a file of statements.  A statement that starts with one of ``fails`` breaks off."""
    class Connection:
        def __init__(self):
            self.done = []

        def cursor(self):
            return self

        def execute(self, statement, values):
            self.executemany(statement, [values])

        def executemany(self, statement, rows):
            assert all(len(row) == statement.count("?") for row in rows)
            if statement.startswith(tuple(fails)):
                raise OSError("stopped for the test")
            self.done.append((statement, rows))

        def commit(self):
            with open(os.path.join(folder, f"{time.time_ns()}-{os.getpid()}"), "w") as f:
                json.dump(self.done, f)

        def close(self):
            self.done = None

    return Connection


def replayed(folder):
    """What the stand-in database holds: the staged rows, the table, and the sizes of all merges."""
    staged, table, merges = [], {}, []
    for name in sorted(os.listdir(folder)):
        for statement, rows in json.load(open(f"{folder}/{name}")):
            for row in rows:
                if statement.startswith("INSERT"):
                    staged.append(row)
                elif statement.startswith("DELETE"):
                    staged = [s for s in staged if s[2:2 + len(row)] != row]
                else:
                    new = [s for s in staged if s[2:3] == row]
                    merges.append(len(new))
                    table |= {name: n for name, n, *_ in new}
    return staged, table, merges


def test_stream_merges_each_batch_at_once(spark, scratch):
    source, database = f"{scratch}/source", f"{scratch}/database"
    os.makedirs(database)
    schema = "name string, n long"

    def run(fails=()):
        totals = spark.readStream.schema(schema).parquet(source).groupBy("name").agg(F.sum("n").alias("n"))
        merge_stream_into_database(totals, staging_connection_to(database, fails), "staged", MERGE, ["name"], f"{scratch}/checkpoint",
                                   trigger={"availableNow": True}).awaitTermination()

    spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], schema).write.mode("append").parquet(source)
    run()
    assert replayed(database) == ([], {"a": 4, "b": 2}, [2])
    spark.createDataFrame([("b", 5), (None, 7)], schema).write.mode("append").parquet(source)
    with pytest.raises(Exception, match="stopped for the test"):
        run(fails=["MERGE"])
    staged, table, merges = replayed(database)
    assert len(staged) == 2 and table == {"a": 4, "b": 2}  # staged, but not seen yet
    run()
    assert replayed(database) == ([], {"a": 4, "b": 7, None: 7}, [2, 2])
