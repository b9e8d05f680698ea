"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from epiflow.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs a re-read and never a recomputation of the whole lineage.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the folder ``TOKENIZER_DIR`` names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shipped_file(spark: SparkSession, path: str):
    """A vocabulary file's text as a broadcast variable: a few MB, whatever the input's size."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def once_per_process(key: str, make):
    """``make()``, kept in this Python worker for its later tasks, until another key is asked for.

    Task functions arrive anew with each task, so what they keep in their own
    module is lost; ``sys`` lives as long as the worker.
    """
    import sys

    kept = sys.__dict__.setdefault("_epiflow_kept", {})
    if key not in kept:
        kept.clear()
        kept[key] = make()
    return kept[key]


class Kept(dict):
    """``make(key)`` of recent keys: at most twice ``size`` of them, so a worker's memory stays bounded."""

    def __init__(self, make, size: int = 100_000):
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = self.copy()
            self.clear()
        self[key] = value
        return value
