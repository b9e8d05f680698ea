"""Structured Streaming jobs.

Every job reads a topic as a stream (Kafka in production, landed Parquet
files offline), applies the same DataFrame functions as the batch jobs and
writes through an idempotent sink.  Each query has its own checkpoint, which
holds both the source offsets and the aggregation state, so a stopped job
resumes exactly where its last committed micro-batch ended: no input is lost
and none is counted twice.

Aggregations run in ``update`` mode and upsert only the keys a micro-batch
changed.  The case and ledger totals keep every late row (no watermark), as
the tables they maintain require; their state is one row per result key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from epiflow.functions.time import parse_day
from epiflow.operators import cases, messages, supplies, words
from epiflow.sources.tables import make_folder, read_landed_stream, spread_rows
from epiflow.streaming.sinks import KeyedTable, append_batch_once, append_new_messages


@dataclass(frozen=True)
class Trigger:
    """How often micro-batches run: every ``interval``, or once over what is there."""

    interval: str | None = "5 seconds"
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


AVAILABLE_NOW = Trigger(available_now=True)


def topic_stream(spark: SparkSession, source: str | DataFrame, **options) -> DataFrame:
    """A job's input: a stream as given (such as ``read_topic``'s), or a folder of landed files as one."""
    return source if isinstance(source, DataFrame) else read_landed_stream(spark, source, **options)


def start_batches(df: DataFrame, name: str, checkpoint: str, trigger: Trigger, mode: str, sink) -> StreamingQuery:
    """Give each micro-batch and its id to ``sink``; offsets and state are kept under ``checkpoint``."""
    active = {q.name for q in df.sparkSession.streams.active}
    query_name = name if name not in active else f"{name}-{uuid.uuid4().hex[:8]}"
    writer = (df.writeStream.queryName(query_name).outputMode(mode)
              .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
              .foreachBatch(sink))
    return trigger.apply(writer).start()


def run_checkpointed(writer, checkpoint: str, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` on a checkpoint, resuming from it if present."""
    return trigger.apply(writer.option("checkpointLocation", checkpoint)).start()


# --- case topic -----------------------------------------------------------------

CASE_TABLES = {
    "national_totals": ["datetime"],
    "province_snapshot": ["datetime", "locationId"],
    "national_trend": ["dateId"],
    "imported_cases": ["datetime", "provinceShortName", "pid"],
    "city_drilldown": ["datetime", "locationId", "provinceShortName", "cityName"],
}


def _decoded_schemas(spark: SparkSession):
    """Schemas of the decoded record and history tables (with their batch column)."""
    topic = spark.createDataFrame([], "key binary, value binary, partition int, offset long, "
                                      "timestamp timestamp")
    records = cases.records_of(cases.classify_area_messages(topic))
    history = cases.history_rows(records, keep_arrival=True)
    return (records.schema.add("batch_id", IntegerType()), history.schema.add("batch_id", IntegerType()))


def land_area_records_job(spark: SparkSession, source: str | DataFrame, decoded: str, checkpoint: str,
                          trigger: Trigger = Trigger()) -> StreamingQuery:
    """Decode the case topic once into typed tables under ``decoded``.

    Each micro-batch is classified once (one JSON parse per message) and
    written as ``records`` (typed area records), ``history`` (one row per
    history day of each province record, with its arrival order) and
    ``rejects`` (the quarantine).  Every write is tagged with the batch id and
    skipped when already committed, so a replayed batch adds nothing.
    """
    stream = topic_stream(spark, source)
    root = decoded.rstrip("/")

    def land(batch: DataFrame, batch_id: int) -> None:
        classified = cases.classify_area_messages(spread_rows(batch)).persist()
        try:
            records = cases.records_of(classified)
            append_batch_once(records, f"{root}/records", batch_id)
            append_batch_once(cases.history_rows(records, keep_arrival=True), f"{root}/history", batch_id)
            append_batch_once(cases.rejects_of(classified), f"{root}/rejects", batch_id)
        finally:
            classified.unpersist()

    return start_batches(stream, "land_area_records", checkpoint, trigger, "append", land)


def case_tables_job(spark: SparkSession, source: str | DataFrame, store: str, checkpoint: str,
                    trigger: Trigger = Trigger()) -> list[StreamingQuery]:
    """Consume case messages and keep the five case tables upserted under ``store``.

    Two stages: one query decodes each message once into typed tables under
    ``store/decoded`` (records, history rows, rejects); five streaming
    aggregations read those typed tables -- columnar, with only the columns
    each needs -- and upsert their changed keys.  Each query has its own
    checkpoint.
    """
    root, ckpt = store.rstrip("/"), checkpoint.rstrip("/")
    land = land_area_records_job(spark, source, f"{root}/decoded", ckpt, trigger)
    if trigger.available_now:
        land.awaitTermination()
    record_schema, history_schema = _decoded_schemas(spark)
    for name in ("records", "history"):  # the first micro-batch may still be running
        make_folder(spark, f"{root}/decoded/{name}")
    records = spark.readStream.schema(record_schema).parquet(f"{root}/decoded/records")
    history = spark.readStream.schema(history_schema).parquet(f"{root}/decoded/history")
    streams = {
        "national_totals": cases.national_totals(records),
        "province_snapshot": cases.province_snapshot(records),
        "national_trend": cases.national_trend(history),
        "imported_cases": cases.imported_cases(records),
        "city_drilldown": cases.city_drilldown(records),
    }
    started = [land]
    for name, df in streams.items():
        table = KeyedTable(f"{root}/{name}", CASE_TABLES[name])
        started.append(start_batches(df, name, ckpt, trigger, "update", table.foreach_batch()))
    return started


def read_case_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return KeyedTable(f"{store.rstrip('/')}/{name}", CASE_TABLES[name]).read(spark)


def read_case_rejects(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store.rstrip('/')}/decoded/rejects")


#: Which of two history rows about the same day is newer.
ARRIVAL_ORDER = ["timestamp", "partition", "offset", "pos"]


def province_daily_history_job(spark: SparkSession, source: str | DataFrame | None, table: str, checkpoint: str,
                               trigger: Trigger = Trigger(), store: str | None = None) -> StreamingQuery:
    """Merge each province's latest figures per history day as crawls arrive.

    The stream keeps, per (locationId, dateId), the row of the latest record
    by (timestamp, partition, offset, position); the table merge uses the
    same order, so an older late record never overwrites a newer one.  With
    ``store`` (a case-table store), the typed history rows it has decoded are
    streamed instead of parsing ``source`` again.
    """
    if store:
        _, history_schema = _decoded_schemas(spark)
        rows = spark.readStream.schema(history_schema).parquet(f"{store.rstrip('/')}/decoded/history")
    else:
        records = cases.area_records(topic_stream(spark, source), provinces_only=True)
        rows = cases.history_rows(records, keep_arrival=True, measures=cases.DAILY_MEASURES)
    picked = F.max_by(F.struct(*ARRIVAL_ORDER, *cases.DAILY_MEASURES), F.struct(*ARRIVAL_ORDER)).alias("_row")
    latest = (rows.groupBy("locationId", "dateId").agg(picked)
              .select("locationId", "dateId", "_row.*"))
    sink = KeyedTable(table, ["locationId", "dateId"], order=ARRIVAL_ORDER)
    return start_batches(latest, "province_daily_history", checkpoint, trigger, "update", sink.foreach_batch())


def national_totals_watermarked(case_messages: DataFrame, delay: str = "2 days") -> DataFrame:
    """National totals per crawl day, dropping records later than an event-time watermark.

    Event time is the crawl day itself (as the instant of its midnight on the
    epoch calendar, independent of any time zone); a day's row is final once
    the watermark (latest crawl day seen minus ``delay``) passes it, and
    records for days behind the watermark are dropped.  In update mode a day is
    emitted whenever it changes; in append mode once, when it is final.
    """
    records = cases.area_records(case_messages, provinces_only=True)
    day_start = F.timestamp_seconds(F.unix_date(parse_day("datetime", "yyyy-MM-dd")) * 86400)
    timed = records.withColumn("crawl_day", day_start).where(F.col("crawl_day").isNotNull())
    return (timed.withWatermark("crawl_day", delay)
            .groupBy("crawl_day", "datetime")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in cases.COUNTS])
            .drop("crawl_day"))


def land_case_messages_job(spark: SparkSession, source: str | DataFrame, target: str, checkpoint: str,
                           trigger: Trigger = Trigger()) -> StreamingQuery:
    """Land the case topic once into a table partitioned by local arrival day.

    Copies within a micro-batch are dropped; replays of earlier messages are
    dropped by an anti-join against the target partitions they belong to.
    """
    stream = messages.landed_case_messages(topic_stream(spark, source), dedupe=False)
    return start_batches(stream, "land_case_messages", checkpoint, trigger, "append",
                  lambda df, bid: append_new_messages(df, target, messages.MESSAGE_ID, "arrival_day"))


def _upsert_aggregation(df: DataFrame, name: str, table: str, keys: list[str], checkpoint: str,
                        trigger: Trigger) -> StreamingQuery:
    sink = KeyedTable(table, keys)
    return start_batches(df, name, checkpoint, trigger, "update", sink.foreach_batch())


def hourly_message_volume_job(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str,
                              trigger: Trigger = Trigger()) -> StreamingQuery:
    """Case messages per UTC hour of create time and level, upserted as the stream runs.

    No watermark: a message arriving days late still updates its hour, so the
    state keeps one row per (hour, level) -- three rows per hour of data.
    """
    counts = messages.hourly_message_volume(topic_stream(spark, source))
    return _upsert_aggregation(counts, "hourly_message_volume", table, ["window_start", "level"],
                               checkpoint, trigger)


def supply_hourly_net_flow_job(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str,
                               trigger: Trigger = Trigger()) -> StreamingQuery:
    """Each item's movements and net stock change per UTC hour, upserted as the stream runs."""
    movements = supplies.parse_supply_messages(topic_stream(spark, source))
    return _upsert_aggregation(supplies.supply_hourly_net_flow(movements), "supply_hourly_net_flow", table,
                               ["window_start", "name"], checkpoint, trigger)


def word_count_hourly_job(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str,
                          trigger: Trigger = Trigger()) -> StreamingQuery:
    """Words per UTC hour of line time, upserted as the stream runs."""
    counts = words.word_count_hourly(topic_stream(spark, source))
    return _upsert_aggregation(counts, "word_count_hourly", table, ["window_start", "word"], checkpoint,
                               trigger)


# --- supply topic ----------------------------------------------------------------

def supply_balance_stream(supply_messages: DataFrame) -> DataFrame:
    return supplies.supply_balance(supplies.parse_supply_messages(supply_messages))


MOVEMENT_SCHEMA = ("partition int, offset bigint, timestamp timestamp, name string, kind string, "
                   "count bigint, batch_id int")


def land_movements_job(spark: SparkSession, source: str | DataFrame, movements: str, rejects: str, checkpoint: str,
                       trigger: Trigger = Trigger()) -> StreamingQuery:
    """Decode supply messages once per micro-batch into typed movements and rejects."""
    stream = topic_stream(spark, source)

    def land(batch: DataFrame, batch_id: int) -> None:
        decoded = supplies.decode_supply_messages(spread_rows(batch)).persist()
        try:
            valid = decoded.where(F.col("reason").isNull()).select(
                "partition", "offset", "timestamp", "name", "kind", "count")
            append_batch_once(valid, movements, batch_id)
            append_batch_once(decoded.where(F.col("reason").isNotNull())
                              .select("partition", "offset", "reason", "value"), rejects, batch_id)
        finally:
            decoded.unpersist()

    return start_batches(stream, "land_movements", checkpoint, trigger, "append", land)


def supply_ledger_job(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str,
                      rejects: str | None = None, trigger: Trigger = Trigger()) -> list[StreamingQuery]:
    """Keep the running stock ledger per item upserted in ``table``.

    The ledger is one streaming aggregation of conditional sums; each
    micro-batch upserts the items it changed with their absolute totals, so
    replaying a batch leaves the table as it was.  With a ``rejects`` folder,
    messages are decoded once into typed movements (kept in the table's
    hidden ``_movements`` folder) and the quarantine; the ledger then streams
    from the typed movements.
    """
    ledger = KeyedTable(table, ["name"])
    if rejects is None:
        stream = topic_stream(spark, source)
        return [start_batches(supply_balance_stream(stream), "supply_ledger", checkpoint, trigger, "update",
                       ledger.foreach_batch())]
    movements = f"{table.rstrip('/')}/_movements"
    land = land_movements_job(spark, source, movements, rejects, checkpoint, trigger)
    if trigger.available_now:
        land.awaitTermination()
    make_folder(spark, movements)  # the first micro-batch may still be running
    typed = spark.readStream.schema(MOVEMENT_SCHEMA).parquet(movements)
    return [land, start_batches(supplies.supply_balance(typed), "supply_ledger", checkpoint, trigger, "update",
                         ledger.foreach_batch())]


# --- line topic --------------------------------------------------------------------

def word_count_per_batch_job(spark: SparkSession, source: str | DataFrame, target: str, checkpoint: str,
                             trigger: Trigger = Trigger(),
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count words within each micro-batch separately; each batch's counts carry its id."""
    lines = topic_stream(spark, source, max_files_per_trigger=max_files_per_trigger)

    def count_batch(df: DataFrame, batch_id: int) -> None:
        counts = words.word_count(df).withColumn("batch", F.lit(batch_id).cast("bigint"))
        append_batch_once(counts, target, batch_id)

    return start_batches(lines.select("value"), "word_count_per_batch", checkpoint, trigger, "append", count_batch)


def word_count_running_totals_job(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str,
                                  trigger: Trigger = Trigger()) -> StreamingQuery:
    """Cumulative word counts, the whole table emitted on every trigger (complete mode)."""
    counts = words.word_count(topic_stream(spark, source))
    sink = KeyedTable(table, ["word"], complete=True)
    return start_batches(counts, "word_count_running_totals", checkpoint, trigger, "complete", sink.foreach_batch())


def fold_by_key(stream: DataFrame, keys: list[str], update, output_schema: str, state_schema: str) -> DataFrame:
    """Run a user-defined stateful fold per key over a stream.

    ``update(key, batches, state)`` receives the key, an iterator of pandas
    frames with the key's new rows in this micro-batch, and its
    ``GroupState`` (empty the first time); it yields output frames.  Only keys
    with new rows are called; state lives in the query's checkpoint.
    """
    return stream.groupBy(*keys).applyInPandasWithState(
        update, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout)


def _add_counts(key, batches, state: GroupState):
    """Per-word fold: previous total (0 at first) plus this micro-batch's occurrences."""
    total = state.get[0] if state.exists else 0
    for pdf in batches:
        total += int(pdf["n"].sum())
    state.update((total,))
    yield pd.DataFrame({"word": [key[0]], "count": [total]})


def _count_in_partition(batches):
    """Occurrences per word within one input partition (a stateless map-side combine)."""
    counts = None
    for pdf in batches:
        c = pdf["word"].value_counts(dropna=False)
        counts = c if counts is None else counts.add(c, fill_value=0)
    if counts is not None and len(counts):
        yield pd.DataFrame({"word": counts.index.astype(object), "n": counts.to_numpy().astype("int64")})


def word_count_stateful(lines: DataFrame) -> DataFrame:
    """Cumulative word counts through an explicit per-word state.

    Words are first counted within each input partition (stateless, so a hot
    word reaches its fold as one row per partition, not one per occurrence);
    the per-word fold then adds the micro-batch's count to the stored total
    and emits the words whose totals changed.
    """
    partial = words.words(lines).mapInPandas(_count_in_partition, "word string, n bigint")
    return fold_by_key(partial, ["word"], _add_counts, "word string, count bigint", "count bigint")


def word_count_stateful_job(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str,
                            trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep per-word state across micro-batches and upsert the changed totals."""
    folded = word_count_stateful(topic_stream(spark, source))
    sink = KeyedTable(table, ["word"])
    return start_batches(folded, "word_count_stateful", checkpoint, trigger, "update", sink.foreach_batch())
