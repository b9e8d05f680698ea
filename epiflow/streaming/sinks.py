"""Idempotent sinks for micro-batches.

Spark's file writers append; they have no upsert.  Two small patterns cover
what the jobs need, both safe under task retries, executor loss and the
replay of a micro-batch after a restart.  Each micro-batch is written to a hidden
folder and then renamed into place, so readers see all of it or nothing:

* ``KeyedTable`` -- a keyed result table kept as a log of micro-batch
  changes (one folder per batch id).  Reading merges the log: for each key
  the row with the greatest ordering value wins (by default the latest
  batch).  A batch whose folder exists is skipped, so a replay leaves the table
  unchanged.  ``compact`` writes the merged
  table as a base, so reads merge only the micro-batches after it.
* ``append_new_messages`` -- appends only messages the target does not hold
  yet, reading back just the target partitions the batch touches.

Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from itertools import islice

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.sources.tables import make_folder, path_exists

BATCH_COLUMN = "batch_id"
# Folder of compacted bases inside a keyed table (hidden from the log's readers).
BASES = "_bases"


def write_once(rows: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Write ``rows`` as folder ``target`` unless it exists; a write that breaks off leaves no trace there.

    Rows first go to a hidden folder beside it.  The rename is atomic on HDFS and
    local disks; object stores need a file system that renames folders as one step.
    """
    spark = rows.sparkSession
    if path_exists(spark, target):
        return
    parent, name = target.rstrip("/").rsplit("/", 1)
    staged = f"{parent}/_writing-{uuid.uuid4().hex}/{name}"
    writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
    writer.parquet(staged)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.rename(path(staged), path(target)):
        raise OSError(f"{staged} could not be renamed to {target}")


def written_at_ms(spark: SparkSession, folder: str) -> int:
    """When a folder's entries last changed, in epoch milliseconds."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).getModificationTime()


class KeyedTable:
    """A result table upserted by key from micro-batches (merge on read).

    With ``complete``, every micro-batch holds the whole table, as a stream in
    complete mode writes it, and reading takes the newest one alone.
    """

    def __init__(self, path: str, keys: list[str], order: list[str] | None = None, complete: bool = False):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order or [])
        self.complete = complete

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Record one micro-batch of rows; at most one row per key is kept from it."""
        target = self.batch_path(batch_id)
        if path_exists(batch.sparkSession, target):
            return
        rows = batch
        if self.order:
            values = [c for c in batch.columns if c not in self.keys]
            picked = F.max_by(F.struct(*values), F.struct(*self.order)).alias("_row")
            rows = batch.groupBy(*self.keys).agg(picked).select(*self.keys, "_row.*")
        write_once(rows, target)

    def foreach_batch(self):
        """A ``foreachBatch`` callback writing into this table."""
        return lambda df, batch_id: self.upsert(df, batch_id)

    def _batches(self, spark: SparkSession, folder: str) -> list[int]:
        """Ids of the micro-batches, or compacted bases, in ``folder``, oldest first; each is there whole."""
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        return sorted(int(name.split("=", 1)[1]) for name in names if name.startswith(f"{BATCH_COLUMN}="))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: per key, the row with the greatest (order, batch id).

        Starts from the newest compacted base, if any, and merges only the
        micro-batches written after it.
        """
        if self.complete and (batches := self._batches(spark, self.path)):
            return spark.read.parquet(self.batch_path(batches[-1]))
        log = spark.read.parquet(self.path)
        bases = self._batches(spark, f"{self.path}/{BASES}")
        if bases:
            upto = bases[-1]
            base = (spark.read.parquet(f"{self.path}/{BASES}/{BATCH_COLUMN}={upto}")
                    .withColumn(BATCH_COLUMN, F.lit(upto).cast(log.schema[BATCH_COLUMN].dataType)))
            log = base.unionByName(log.where(F.col(BATCH_COLUMN) > upto))
        values = [c for c in log.columns if c not in self.keys and c != BATCH_COLUMN]
        rank = F.struct(*[F.col(c) for c in self.order], F.col(BATCH_COLUMN))
        merged = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), rank).alias("_row"))
        return merged.select(*self.keys, "_row.*")

    def compact(self, spark: SparkSession) -> int | None:
        """Write the merged table as a new base; later reads skip the log before it.

        Returns the batch id the base covers (None for an empty table).  Old
        files are left in place; the base lives in a folder readers of the log
        do not list (its name starts with ``_``).
        """
        upto = spark.read.parquet(self.path).agg(F.max(BATCH_COLUMN)).first()[0]
        if upto is None:
            return None
        target = f"{self.path}/{BASES}/{BATCH_COLUMN}={upto}"
        make_folder(spark, f"{self.path}/{BASES}")
        write_once(self.read(spark), target)
        return int(upto)


def check_equal(table: DataFrame, expected: DataFrame) -> None:
    """Fail if two tables of the same columns differ in any row, or in how often it is there."""
    tagged = table.withColumn("_surplus", F.lit(1)).unionByName(expected.withColumn("_surplus", F.lit(-1)))
    if found := tagged.groupBy(*table.columns).agg(F.sum("_surplus").alias("_surplus")).where("_surplus <> 0").first():
        raise ValueError(f"the tables differ: {found.asDict()}")


def append_batch_once(batch: DataFrame, path: str, batch_id: int,
                      partition_by: list[str] | None = None) -> None:
    """Append a micro-batch's rows under their own batch folder, once."""
    write_once(batch, f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}", partition_by)


def append_new_messages(batch: DataFrame, path: str, key: list[str], partition_col: str) -> None:
    """Append the batch's rows whose ``key`` the target table does not hold yet.

    The target is partitioned by ``partition_col``; a message's copies share
    its partition value, so only the partitions present in the batch are read
    back (a short, bounded list of values) for the anti-join, and of these only
    files that reach into the batch's range of the last key column.
    """
    spark = batch.sparkSession
    batch = batch.dropDuplicates(key).persist()
    try:
        fresh = batch
        if path_exists(spark, path):
            values, first, last = batch.agg(F.collect_set(partition_col), F.min(key[-1]), F.max(key[-1])).first()
            existing = (spark.read.schema(batch.schema).parquet(path)
                        .where(F.col(partition_col).isin(values) & F.col(key[-1]).between(first, last)).select(*key))
            fresh = batch.join(existing, key, "left_anti")
        fresh.write.mode("append").partitionBy(partition_col).parquet(path)
    finally:
        batch.unpersist()


def write_console(stream: DataFrame, mode: str = "append", truncate: bool = True, rows: int = 20,
                  checkpoint: str | None = None, trigger: dict | None = None):
    """Print every micro-batch (for inspecting a running job)."""
    writer = (stream.writeStream.format("console").outputMode(mode)
              .option("truncate", str(truncate).lower()).option("numRows", str(rows)))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def upsert_stream(stream: DataFrame, table: str, keys: list[str], checkpoint: str, mode: str = "update",
                  order_by: list[str] | None = None, trigger: dict | None = None):
    """Keep ``table`` upserted by ``keys`` from a stream (one row per key per micro-batch).

    With ``order_by`` a newer row (by those columns) always wins, however late
    it arrives; otherwise the latest micro-batch wins.
    """
    sink = KeyedTable(table, keys, order_by)
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink.foreach_batch()))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


class RowWriter:
    """Row sink template: one connection per partition and epoch, a handler per row.

    ``connect()`` opens a connection-like object (closed with ``close()``);
    ``handle_row(connection, row)`` writes one row.  Use with
    ``stream.writeStream.foreach(RowWriter(connect, handle_row))``.
    """

    def __init__(self, connect, handle_row):
        self.connect = connect
        self.handle_row = handle_row
        self.connection = None

    def open(self, partition_id, epoch_id):
        self.connection = self.connect()
        return True

    def process(self, row):
        self.handle_row(self.connection, row)

    def close(self, error):
        if self.connection is not None:
            self.connection.close()
            self.connection = None


def write_rows(stream: DataFrame, connect, handle_row, checkpoint: str, mode: str = "append",
               trigger: dict | None = None):
    """Write each row of a stream through a user handler (see ``RowWriter``)."""
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreach(RowWriter(connect, handle_row)))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def upsert_partitions(df: DataFrame, connect, statement: str, keys: list[str]) -> None:
    """Replace rows by key in a database table, one connection per partition.

    ``connect()`` returns a DB-API connection; ``statement`` is the database's
    replace/merge statement with one placeholder per column of ``df``.  Rows
    are clustered by key first, so one key is written by one task, and sent in
    batches with ``executemany``.
    """
    columns = df.columns

    def write_partition(rows):
        connection = connect()
        try:
            cursor = connection.cursor()
            batch = []
            for row in rows:
                batch.append(tuple(row[c] for c in columns))
                if len(batch) >= 1000:
                    cursor.executemany(statement, batch)
                    batch = []
            if batch:
                cursor.executemany(statement, batch)
            connection.commit()
        finally:
            connection.close()

    df.repartition(*keys).foreachPartition(write_partition)


def upsert_stream_to_database(stream: DataFrame, connect, statement: str, keys: list[str], checkpoint: str, mode: str = "update",
                              trigger: dict | None = None):
    """Keep a database table upserted by ``keys`` from a stream, as :func:`upsert_partitions` writes it.

    Each micro-batch holds the whole new row of every key it changed, one row per key, as a
    streaming aggregation emits them.  Writing a micro-batch again after a crash therefore leaves the table as it was.
    """
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, batch_id: upsert_partitions(rows, connect, statement, keys)))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def merge_batch(df: DataFrame, batch_id: int, connect, staging: str, merge: str, keys: list[str], placeholder: str = "?") -> None:
    """Bring a micro-batch into a database table with one ``merge`` statement, so readers see all of it or nothing.

    Tasks fill the table ``staging``, which has the columns of ``df`` and the integers
    ``batch_id`` and ``part``.  ``merge`` is the database's own statement; its one
    parameter is the batch id, and it takes the staged rows of that batch.  A task that runs
    again replaces what it staged before, and so does a batch.
    """
    columns = df.columns
    clear = f"DELETE FROM {staging} WHERE batch_id = {placeholder}"
    insert = f"INSERT INTO {staging} ({', '.join([*columns, 'batch_id', 'part'])}) VALUES ({', '.join([placeholder] * (len(columns) + 2))})"

    def in_transaction(work) -> None:
        connection = connect()
        try:
            work(connection.cursor())
            connection.commit()
        finally:
            connection.close()

    def stage(rows):
        part = TaskContext.get().partitionId()

        def fill(cursor):
            cursor.execute(f"{clear} AND part = {placeholder}", (batch_id, part))
            while batch := [(*(row[c] for c in columns), batch_id, part) for row in islice(rows, 1000)]:
                cursor.executemany(insert, batch)

        in_transaction(fill)

    def finish(cursor):
        cursor.execute(merge, (batch_id,))
        cursor.execute(clear, (batch_id,))

    in_transaction(lambda cursor: cursor.execute(clear, (batch_id,)))
    df.repartition(*keys).foreachPartition(stage)
    in_transaction(finish)


def merge_stream_into_database(stream: DataFrame, connect, staging: str, merge: str, keys: list[str], checkpoint: str, mode: str = "update",
                               trigger: dict | None = None, placeholder: str = "?"):
    """Keep a database table up to date from a stream, one merge for each micro-batch (see :func:`merge_batch`)."""
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, batch_id: merge_batch(rows, batch_id, connect, staging, merge, keys, placeholder)))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
