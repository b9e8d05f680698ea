"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each is a function of (session, documents,
folder of the landed tables) and returns a DataFrame; :func:`run` writes each
step's result as Parquet under the shared checkpoint folder and gives it to the
next.  All steps but the last return documents, with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.common import tokenizer_file, written
from epiflow.llm.line_dedup import drop_repeated_lines
from epiflow.llm.packing import pack_documents
from epiflow.llm.queries import MIX_MOST, MIX_SHARE, MIX_WEIGHTS, TOXIC_FROM, table
from epiflow.llm.simhash import drop_near_duplicates
from epiflow.llm.source_mix import count_words, mix_documents
from epiflow.llm.toxicity import learn_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the model, trained on all labels, finds toxic."""
    model = learn_toxicity(docs, table(spark, folder, "labels"))
    return docs.where(model.score("text") < TOXIC_FROM)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete blocks of lines that an earlier document holds."""
    return drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs, words=3, max_bits=3)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that each source has its share of words."""
    return mix_documents(docs, count_words("text"), MIX_WEIGHTS, MIX_SHARE, MIX_MOST)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 1024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
