"""Topic-level operators: message keys, landing, lateness and volume.

These work on the Kafka record layout (``key, value, partition, offset,
timestamp``) before or beside payload decoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions.time import LOCAL_ZONE, local_day
from epiflow.operators.cases import decode_area_messages

MESSAGE_ID = ["partition", "offset"]


def key_to_int(key: Column | str) -> Column:
    """A 4-byte big-endian signed integer key as BIGINT; null unless exactly 4 bytes."""
    k = F.col(key) if isinstance(key, str) else key
    unsigned = F.conv(F.hex(k), 16, 10).cast("bigint")
    signed = F.when(unsigned >= 2 ** 31, unsigned - 2 ** 32).otherwise(unsigned)
    return F.when(F.octet_length(k) == 4, signed)


def int_to_key(value: Column | str) -> Column:
    """BIGINT to the 4-byte big-endian key of Kafka's integer serialiser."""
    v = F.col(value) if isinstance(value, str) else value
    return F.unhex(F.lpad(F.hex(v.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Keep only the payload, as text (key and topic metadata dropped)."""
    return messages.select(F.col("value").cast("string").alias("value"))


def encode_json(df: DataFrame) -> DataFrame:
    """Each row as one JSON object in ``value``; null fields are omitted."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def publish_json(df: DataFrame, key_col: str) -> DataFrame:
    """Rows as topic messages: ``key`` is ``key_col`` as 4 big-endian bytes, ``value`` the
    row's other fields as JSON (null fields omitted).  Write the result with
    ``format("kafka")`` or to a landed-topic folder."""
    fields = [c for c in df.columns if c != key_col]
    return df.select(int_to_key(key_col).alias("key"),
                     F.to_json(F.struct(*[F.col(c) for c in fields])).cast("binary").alias("value"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per delivered message: rows equal in (partition, offset) are copies."""
    return messages.dropDuplicates(MESSAGE_ID)


def landed_case_messages(messages: DataFrame, zone: str = LOCAL_ZONE, dedupe: bool = True) -> DataFrame:
    """Case messages decoded for downstream jobs, one row per message.

    ``key_id`` is the province id from the key, ``arrival_day`` the local day
    of the create time, which partitions the landed table.  A stream passes
    ``dedupe=False`` and drops copies per micro-batch against the target.
    """
    rows = distinct_messages(messages) if dedupe else messages
    return rows.select(
        "partition", "offset", "timestamp", key_to_int("key").alias("key_id"),
        F.col("value").cast("string").alias("value"), local_day("timestamp", zone).alias("arrival_day"))


def message_lateness(messages: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Each message's lag behind earlier messages of its partition, in milliseconds.

    lag = (largest timestamp among lower offsets) - own timestamp, or 0.  A
    running maximum over a whole topic partition would put the partition in one
    task, so offsets are cut into blocks: block maxima are prefix-maximised over
    the (few) blocks, and each block runs its own small window.  Rows without a
    partition or offset, which no topic has, are left out.
    """
    # Stated before the join, the filter lets both of its sides share one scan.
    known = messages.where(F.col("partition").isNotNull() & F.col("offset").isNotNull())
    distinct = distinct_messages(known.select("partition", "offset", "timestamp"))
    ms = distinct.select("partition", "offset", F.unix_millis("timestamp").alias("ms"),
                         F.floor(F.col("offset") / block_size).alias("block"))
    blocks = ms.groupBy("partition", "block").agg(F.max("ms").alias("block_max"))
    before_block = Window.partitionBy("partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = blocks.select("partition", "block",
                            F.max("block_max").over(before_block).alias("carried_max"))
    before_row = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    within = ms.withColumn("prior_max", F.max("ms").over(before_row))
    joined = within.join(carried, ["partition", "block"], "left")
    prior = F.greatest(F.col("prior_max"), F.col("carried_max"))
    lag = F.greatest(F.coalesce(prior - F.col("ms"), F.lit(0)), F.lit(0))
    return joined.select("partition", "offset", lag.cast("bigint").alias("lag_ms"))


def late_message_report(topics: dict[str, DataFrame], delay_ms: int = 3_600_000,
                        block_size: int = 1 << 20) -> DataFrame:
    """Per topic and partition: messages, how many lag more than ``delay_ms``, and the largest lag.

    Used to choose a watermark delay for the streaming jobs.
    """
    reports = []
    for topic, df in topics.items():
        lags = message_lateness(df, block_size)
        reports.append(lags.groupBy("partition").agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("lag_ms") > delay_ms, True)).alias("late"),
            F.max("lag_ms").alias("max_lag_ms"))
            .select(F.lit(topic).alias("topic"), "partition", "messages", "late", "max_lag_ms"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def message_levels(messages: DataFrame) -> DataFrame:
    """Each case message with its level: ``province``, ``city`` or ``reject``."""
    decoded = decode_area_messages(messages)
    has_history = F.try_variant_get(F.col("record"), "$.statisticsData", "string").isNotNull()
    level = (F.when(F.col("reject_reason").isNotNull(), F.lit("reject"))
             .when(has_history, F.lit("province")).otherwise(F.lit("city")))
    return decoded.select("partition", "offset", "timestamp", level.alias("level"))


def hourly_message_volume(messages: DataFrame) -> DataFrame:
    """Case messages per UTC hour of create time and record level (copies count)."""
    levels = message_levels(messages)
    return (levels.groupBy(F.window("timestamp", "1 hour").alias("w"), "level")
            .agg(F.count(F.lit(1)).alias("messages"))
            .select(F.col("w.start").alias("window_start"), "level", "messages"))
