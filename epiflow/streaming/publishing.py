"""Publishing crawled pages as keyed area messages, to a topic or to a table of messages.

Each micro-batch of pages is decoded once and its messages are stored before any is
published.  A batch that starts again, with the same pages, takes the stored
messages, so they never change with what has been fetched meanwhile, and sends only
those that are not out yet.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiflow.functions.json import json_integer
from epiflow.operators import pages
from epiflow.sources.tables import path_exists
from epiflow.streaming import sinks
from epiflow.streaming.jobs import Trigger, start_batches, topic_stream

MESSAGE = ["page_id", "key_id", "seq"]


class Topic(Protocol):
    """Where messages go.  Both sides have ``page_id, key_id, seq, key, value``."""

    def publish(self, messages: DataFrame) -> None:
        """Send the messages; those of one partition and key in the order they have there."""

    def published(self, spark: SparkSession, since_ms: int) -> DataFrame:
        """What the topic took from ``since_ms`` on, with its ``position``, which orders messages of one key."""


class KafkaTopic:
    """A Kafka topic; needs Spark's Kafka connector.  A message's page and turn travel in its headers."""

    def __init__(self, bootstrap_servers: str, topic: str):
        self.bootstrap_servers, self.topic = bootstrap_servers, topic

    def publish(self, messages: DataFrame) -> None:
        header = lambda name: F.struct(F.lit(name).alias("key"), F.col(name).cast("string").cast("binary").alias("value"))
        (messages.select("key", "value", F.array(*map(header, MESSAGE)).alias("headers")).write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap_servers).option("topic", self.topic)
         .option("includeHeaders", "true").save())

    def published(self, spark: SparkSession, since_ms: int) -> DataFrame:
        rows = (spark.read.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers).option("subscribe", self.topic)
                .option("includeHeaders", "true").option("startingTimestamp", str(since_ms))
                .option("startingOffsetsByTimestampStrategy", "latest").load())
        header = lambda name: F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"].cast("string").cast("bigint").alias(name)
        return rows.select(*map(header, MESSAGE), "key", "value", F.struct("partition", "offset").alias("position"))


def check_order(published: DataFrame) -> None:
    """Fail if a consumer would meet a province before its cities, or a message of a key out of turn."""
    if found := pages.misplaced_messages(published).first():
        raise ValueError(f"message {found.seq} of page {found.page_id} and key {found.key_id} was published out of turn")


def ingest_pages_job(spark: SparkSession, source: str | DataFrame, documents: str, topic: str | Topic, quarantine: str,
                     checkpoint: str, trigger: Trigger = Trigger(), max_files_per_trigger: int | None = None,
                     clock_skew_ms: int = 600_000) -> StreamingQuery:
    """Publish newly landed page snapshots as area messages, each once and cities before their province.

    ``documents`` is the table of fetched history documents, ``topic`` a :class:`Topic`
    or the folder of a table of messages; pages that yield none go to
    ``quarantine`` with the reason.  After each micro-batch the published order is checked, and the
    job fails if it is wrong.  To find what a broken-off batch has sent, the topic
    is read from the time the batch was stored, less ``clock_skew_ms``.  A task that
    Spark runs again may send a topic copies of its messages, as Kafka sinks do.
    """
    root = checkpoint.rstrip("/")
    stored = topic.rstrip("/") if isinstance(topic, str) else f"{root}/page_messages"

    def publish(batch: DataFrame, batch_id: int) -> None:
        def stage(rows: Callable[[], DataFrame], folder: str) -> DataFrame:
            target = f"{folder}/{sinks.BATCH_COLUMN}={batch_id}"
            if not path_exists(spark, target):
                sinks.append_batch_once(rows(), folder, batch_id)
            return spark.read.parquet(target)

        begun = path_exists(spark, f"{stored}/{sinks.BATCH_COLUMN}={batch_id}")
        decoded = stage(lambda: pages.decode_pages(batch, count=json_integer), f"{root}/decoded_pages")
        stage(lambda: decoded.where("reason is not null").select("page_id", "reason"), quarantine.rstrip("/"))
        messages = stage(lambda: pages.encode_messages(pages.merge_levels(
            pages.attach_history(pages.decoded_provinces(decoded), spark.read.parquet(documents)))), stored)
        if isinstance(topic, str):
            check_order(messages.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("position")))
            return
        since = sinks.written_at_ms(spark, f"{stored}/{sinks.BATCH_COLUMN}={batch_id}") - clock_skew_ms
        unsent = messages
        if begun:
            sent = topic.published(spark, since).select(*(F.col(c).alias(f"sent_{c}") for c in MESSAGE))
            same = [F.col(c).eqNullSafe(F.col(f"sent_{c}")) for c in MESSAGE]  # a province may lack its id
            unsent = messages.join(sent, same, "left_anti")
        topic.publish(pages.in_publishing_order(unsent))
        check_order(topic.published(spark, since).join(messages.select("page_id").distinct(), "page_id", "left_semi"))

    stream = topic_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return start_batches(stream, "ingest_pages", checkpoint, trigger, "append", publish)
