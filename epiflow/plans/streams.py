"""Streaming jobs run once over everything landed, returning their result tables.

Each function starts the job with an available-now trigger on a fresh folder
under the shared checkpoint root, waits for it to drain the input, and reads
the maintained table back.  Re-running the same job on the same folders later
would pick up only newly landed input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.operators import trends
from epiflow.operators.cases import DAILY_MEASURES, area_records, history_rows
from epiflow.session import scratch_path
from epiflow.sources.tables import CASE_TOPIC, HISTORY_DOCS, LINES_TOPIC, PAGES, SUPPLY_TOPIC, read_landed_stream, read_table, table_path
from epiflow.streaming import crawls, jobs, publishing
from epiflow.streaming.sinks import KeyedTable, check_equal


def table_glob(data_dir: str, name: str) -> str:
    """A glob naming exactly one landed table's files (file streams need a glob or folder)."""
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def _wait(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def case_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the case-table job once; return the five tables' sizes as a summary."""
    work = scratch_path(spark, "case-tables")
    _wait(jobs.case_tables_job(spark, table_glob(data_dir, CASE_TOPIC), f"{work}/store",
                               f"{work}/checkpoints", jobs.AVAILABLE_NOW))
    parts = [jobs.read_case_table(spark, f"{work}/store", name).select(
        F.lit(name).alias("table"), F.lit(1).alias("one")) for name in jobs.CASE_TABLES]
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return summary.groupBy("table").agg(F.count("one").alias("rows"))


def crawl_to_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crawl job once over all pages; return the sums behind the dashboard."""
    work = scratch_path(spark, "crawl-tables")
    _wait(crawls.crawl_to_tables_job(spark, table_glob(data_dir, PAGES), table_path(data_dir, HISTORY_DOCS), f"{work}/store",
                                     f"{work}/checkpoints", jobs.AVAILABLE_NOW))
    return crawls.read_crawl_table(spark, f"{work}/store", "sums")


def ingest_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all pages' area messages to a table of messages; return them with their turn within a page and key."""
    work = scratch_path(spark, "page-messages")
    _wait(publishing.ingest_pages_job(spark, table_glob(data_dir, PAGES), table_path(data_dir, HISTORY_DOCS), f"{work}/messages",
                                      f"{work}/quarantine", f"{work}/checkpoints", jobs.AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/messages").select("page_id", "key_id", "seq", F.col("value").cast("string").alias("value"))


def province_daily_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge history rows from the case stream, stopped half-way and resumed; fail unless the table equals the batch result."""
    work = scratch_path(spark, "daily-history")
    messages = spark.read.parquet(table_path(data_dir, CASE_TOPIC))
    half = F.pmod(F.xxhash64("partition", "offset"), F.lit(2))
    for part in range(2):
        messages.where(half == part).write.mode("append").parquet(f"{work}/topic")
        _wait(jobs.province_daily_history_job(spark, f"{work}/topic", f"{work}/table", f"{work}/checkpoints", jobs.AVAILABLE_NOW))
    records = area_records(read_table(spark, data_dir, CASE_TOPIC), provinces_only=True)
    expected = trends.province_daily_history(history_rows(records, keep_arrival=True, measures=DAILY_MEASURES))
    merged = KeyedTable(f"{work}/table", ["locationId", "dateId"], jobs.ARRIVAL_ORDER).read(spark).select(*expected.columns)
    check_equal(merged, expected)
    return merged


def supply_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ledger job once; return the upserted balance table."""
    work = scratch_path(spark, "supply-ledger")
    _wait(jobs.supply_ledger_job(spark, table_glob(data_dir, SUPPLY_TOPIC), f"{work}/ledger",
                                 f"{work}/checkpoints", rejects=f"{work}/rejects",
                                 trigger=jobs.AVAILABLE_NOW))
    return KeyedTable(f"{work}/ledger", ["name"]).read(spark)


def word_count_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    work = scratch_path(spark, "word-totals")
    _wait(jobs.word_count_running_totals_job(spark, table_glob(data_dir, LINES_TOPIC), f"{work}/table",
                                             f"{work}/checkpoints", jobs.AVAILABLE_NOW))
    return KeyedTable(f"{work}/table", ["word"], complete=True).read(spark)


def word_count_stateful(spark: SparkSession, data_dir: str) -> DataFrame:
    work = scratch_path(spark, "word-state")
    _wait(jobs.word_count_stateful_job(spark, table_glob(data_dir, LINES_TOPIC), f"{work}/table",
                                       f"{work}/checkpoints", jobs.AVAILABLE_NOW))
    return KeyedTable(f"{work}/table", ["word"]).read(spark)


def word_count_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-micro-batch word counts, tagged with the batch id."""
    work = scratch_path(spark, "word-batches")
    _wait(jobs.word_count_per_batch_job(spark, table_glob(data_dir, LINES_TOPIC), f"{work}/counts",
                                        f"{work}/checkpoints", jobs.AVAILABLE_NOW))
    return spark.read.parquet(f"{work}/counts").select("batch", "word", "count")


def national_totals_watermarked(spark: SparkSession, data_dir: str, delay: str = "2 days") -> DataFrame:
    """National totals per crawl day with late records beyond the watermark dropped."""
    work = scratch_path(spark, "totals-watermarked")
    stream = jobs.national_totals_watermarked(
        read_landed_stream(spark, table_glob(data_dir, CASE_TOPIC)), delay)
    table = KeyedTable(f"{work}/table", ["datetime"])
    writer = stream.writeStream.outputMode("update").foreachBatch(table.foreach_batch())
    _wait(jobs.run_checkpointed(writer, f"{work}/checkpoint"))
    return table.read(spark)
