"""Batch jobs over the item-line topic, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from epiflow.operators import words
from epiflow.sources.tables import LINES_TOPIC, read_table


def _lines(spark, data_dir):
    return read_table(spark, data_dir, LINES_TOPIC)


def tokenize_lines(spark, data_dir):
    return words.tokenize_lines(_lines(spark, data_dir))


def word_count_batch(spark, data_dir):
    return words.rank_words(words.word_count(_lines(spark, data_dir)))


def approx_top_words(spark, data_dir, k: int = 20):
    return words.top_words(_lines(spark, data_dir), k)


def word_count_hourly(spark, data_dir):
    return words.word_count_hourly(_lines(spark, data_dir))


def goods_association_rules(spark, data_dir, min_support: float = 0.01, min_confidence: float = 0.3):
    return words.association_rules(_lines(spark, data_dir), min_support, min_confidence)


# --- reference SQL (DuckDB) ---------------------------------------------------------
# Self-contained queries over the landed tables registered as views under their
# own names; the test suite runs them in DuckDB and compares with the jobs above.

WORD_COUNT_BATCH_SQL = """
WITH lines AS (SELECT decode(value) AS line FROM goods_lines),
  words AS (
    SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END) AS word
    FROM lines)
SELECT word, count(*) AS count FROM words GROUP BY word ORDER BY count DESC, word
"""

TOKENIZE_LINES_SQL = """
WITH lines AS (
    SELECT "partition", "offset", decode(value) AS line FROM goods_lines),
  split AS (
    SELECT "partition", "offset",
           CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS words
    FROM lines)
SELECT "partition", "offset", CAST(i - 1 AS INTEGER) AS pos, words[i] AS word
FROM split, range(1, len(words) + 1) AS r(i)
"""
