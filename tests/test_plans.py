"""Plan checks: Python only where needed, pruned scans, partial aggregation before shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epiflow.functions.json import parse_json
from epiflow.plans import cases, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_case_totals_scan_reads_only_the_payload(spark, odd_dir):
    plan = _plan(cases.national_totals(spark, odd_dir))
    assert "ReadSchema: struct<value:binary>" in plan


@pytest.mark.parametrize("name", ["dashboard_national_summary", "dashboard_province_map", "dashboard_imported_top10",
                                  "imported_share", "province_city_consistency", "history_staleness"])
def test_records_are_read_once(spark, odd_dir, name):
    assert _plan(getattr(cases, name)(spark, odd_dir)).count("FileScan parquet") == 1


@pytest.mark.parametrize("job, tables", [(cases.late_message_report, 3)])
def test_both_sides_of_a_join_share_one_scan(spark, odd_dir, job, tables):
    df = job(spark, odd_dir)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == tables


def test_latest_per_key_combines_before_the_shuffle(spark, odd_dir):
    plan = _plan(cases.province_snapshot(spark, odd_dir))
    assert "partial_max_by" in plan
    assert plan.index("partial_max_by") > plan.index("Exchange hashpartitioning")


def test_top_k_is_bounded(spark, odd_dir):
    assert "TakeOrderedAndProject" in _plan(words.approx_top_words(spark, odd_dir))


def test_each_text_is_parsed_as_a_list_once(spark):
    """Nested objects are read as a list's first element; looking at its other elements must not parse it again."""
    plan = _plan(spark.createDataFrame([('{"a": {}}',)], "text string").select(parse_json(F.col("text"))))
    assert plan.count("parse_json(concat([") == 1, plan


def test_anomalies_read_only_new_cases_from_history(spark, odd_dir):
    plan = _plan(cases.increment_anomalies(spark, odd_dir))
    assert "confirmedIncr" in plan
    assert "curedCount" not in plan and "deadIncr" not in plan, plan
