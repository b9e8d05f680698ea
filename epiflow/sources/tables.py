"""Batch and streaming readers for the landed input tables.

Each input is a Parquet table ``<base>/<name>.parquet``.  Topics are landed
with Kafka's record layout (``key, value, partition, offset, timestamp``), so
the same operators run on a live Kafka subscription (``read_topic``) and on
landed files (``read_landed_stream``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CASE_TOPIC = "case_messages"
SUPPLY_TOPIC = "supply_messages"
LINES_TOPIC = "goods_lines"
PAGES = "crawl_pages"
HISTORY_DOCS = "history_docs"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


#: Session setting: number of partitions to deal rows to before they are parsed.
PARSE_PARTITIONS = "epiflow.parse.partitions"


def read_table(spark: SparkSession, base: str, name: str, spread: bool = True) -> DataFrame:
    """A landed table as a batch DataFrame (Parquet: pushdown and pruning apply).

    With ``spread``, rows are dealt out as :func:`spread_rows` says.
    """
    df = spark.read.parquet(table_path(base, name))
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame) -> DataFrame:
    """Deal rows round-robin to as many partitions as the session sets in ``epiflow.parse.partitions``.

    Parsing payloads is CPU-bound, so a table stored in a few large splits
    gains from it.  Without the setting, rows are parsed where they are read,
    which suits large tables: they arrive in plenty of splits.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A plain text file, one row per line, in column ``value``."""
    return spark.read.text(path)


def read_landed_stream(spark: SparkSession, path: str, schema: StructType | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or glob) of landed Parquet files as an unbounded stream.

    New files are picked up as they arrive; the checkpoint of the consuming
    query records which files were read, so a restart neither loses nor
    repeats input.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
                  group_id: str | None = None) -> dict[str, str]:
    """Options for subscribing to a topic with Spark's Kafka source."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets}
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to a Kafka topic as a stream of ``key, value, partition, offset, timestamp``.

    Offsets are tracked by the consuming query's checkpoint, not by a
    consumer group, so recovery resumes exactly where the last committed
    micro-batch ended.  Needs the Kafka connector on the classpath.
    """
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(bootstrap_servers, topic, starting_offsets).items():
        reader = reader.option(k, v)
    return reader.load().select("key", "value", "partition", "offset", "timestamp")


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """A result table from a database over JDBC; filters on it are pushed to the database."""
    return spark.read.jdbc(url, table, properties=properties or {})


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system; its errors are raised."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, unless they exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
