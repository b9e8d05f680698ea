"""Publishing pages as messages: against plain Python, over batches, and with stops before, within and after sending."""

import json
import os

import pytest
from pyspark.sql import functions as F

from epiflow.operators.cases import COUNTS
from epiflow.streaming import publishing
from epiflow.streaming.jobs import AVAILABLE_NOW


class FolderTopic:
    """A stand-in topic: each sending is a folder.  It breaks off before, within or after a sending, as ``stops`` says."""

    def __init__(self, folder, stops=()):
        self.folder, self.stops = folder, list(stops)

    def publish(self, messages):
        stop = self.stops.pop(0) if self.stops else None
        if stop == "before":
            raise OSError("stopped for the test")
        sent = messages.where("seq <= 2") if stop == "within" else messages
        sent.write.parquet(f"{self.folder}/sent={len(os.listdir(self.folder)):03d}")
        if stop:
            raise OSError("stopped for the test")

    def published(self, spark, since_ms):
        if not os.listdir(self.folder):
            return spark.createDataFrame([], "page_id long, key_id long, seq long, key binary, value binary, position int")
        return spark.read.parquet(self.folder).withColumn("position", F.struct("sent", "_metadata.file_path", "_metadata.row_index"))


@pytest.mark.parametrize("order, fails", [("ccp", False), ("ccpcp", False), ("pcc", True), ("cpc", True), ("c", True), ("", False)])
def test_a_province_before_its_cities_fails(spark, order, fails):
    # Made-up messages of one page and key: c is a city, p a province.
    rows = [(1, 5, n + 1, b'{"pid":5}' if kind == "c" else b"{}", n) for n, kind in enumerate(order)]
    published = spark.createDataFrame(rows, "page_id long, key_id long, seq long, value binary, position int")
    if order == "pcc":
        published = published.withColumn("seq", F.expr("if(position = 0, 3, position)").cast("long"))
    if fails:
        with pytest.raises(ValueError, match="page 1 and key 5"):
            publishing.check_order(published)
    else:
        publishing.check_order(published.unionByName(published.withColumn("position", F.col("position") + 100)))
