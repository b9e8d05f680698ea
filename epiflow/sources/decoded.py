"""A store of typed tables decoded from a landed topic, so that several jobs parse it once."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class DecodedStore:
    """Folder of one complete landing; jobs read it only when they are given it."""

    path: str

    @classmethod
    def fresh(cls, store: str) -> DecodedStore:
        return cls(f"{store.rstrip('/')}/decoded-{uuid.uuid4().hex[:12]}")

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """One of its tables; those that streaming jobs wrote also carry a batch id, which is dropped."""
        return spark.read.parquet(f"{self.path.rstrip('/')}/{name}").drop("batch_id")
