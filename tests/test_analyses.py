"""Waves, forecasts, reporting delays, stock ages, association rules and the publishing audit, against plain versions."""

import json
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pytest

from epiflow.operators import cases, words
from epiflow.operators.forecasts import forecast, new_case_forecast
from epiflow.plans import cases as case_jobs
from tests import brute
from tests.helpers import table_rows

TOPIC = "value binary, partition int, offset long, timestamp timestamp"
START = datetime(2022, 3, 1, 12, tzinfo=timezone.utc)


def messages(spark, values):
    """Topic rows made up for a test from ``(value, hours after the start)``; each third one is replayed."""
    rows = [(v if isinstance(v, bytes) else json.dumps(v).encode(), i % 2, i, START + timedelta(hours=h)) for i, (v, h) in enumerate(values)]
    return spark.createDataFrame(rows + rows[::3], TOPIC)


def province(place, days):
    data = [{"dateId": (date(2022, 3, 1) + timedelta(days=d)).strftime("%Y%m%d"), "confirmedIncr": n} for d, n in days]
    return {"locationId": place, "provinceName": "p", "statisticsData": json.dumps({"data": data})}


def test_forecasts(spark, small_dir):
    days = np.arange(60.0)
    assert np.allclose(forecast(np.full(40, 12.0), 14), 12)
    growing = forecast(np.exp(days / 20) * 20, 14)
    assert (np.diff(growing) > 0).all() and growing[0] > 20 * np.exp(56 / 20)
    assert np.isfinite(forecast(np.array([-5.0]), 14)).all() and forecast(np.array([-5.0]), 14).min() >= 0

    rows = case_jobs.new_case_forecast(spark, small_dir).collect()
    known = defaultdict(list)
    first = min(r.dateId for r in rows)
    for (place, day), row in sorted(brute.current_history(brute.records(table_rows(small_dir, "case_messages")), valid_only=True).items()):
        if day < first:
            known[place].append(row["confirmedIncr"])
    scored = [(abs(r.forecast - r.actual), abs(np.mean(known[r.locationId][-7:]) - r.actual)) for r in rows if r.actual is not None]
    ours, plain = map(sum, zip(*scored))
    assert len(rows) == 14 * len(known) and ours <= 1.2 * plain


def test_forecasts_read_nothing_after_the_cutoff(spark):
    past = [(d, 3 * d + d % 4) for d in range(30)]
    one, other = ([(r.locationId, r.dateId, r.forecast) for r in new_case_forecast(
        cases.area_records(messages(spark, [(province(1, past + later), 0), (province(2, later), 1)])), cutoff="20220330").collect()]
        for later in ([(30, 5), (43, 9)], [(31, 10**6)]))
    assert one == other and len(one) == 14


def test_rules_against_all_subsets(spark):
    rng = random.Random(8)
    lines = [" ".join(rng.choices(["a", "b", "c,", "D", "口罩", "e\t"], [9, 7, 4, 3, 2, 1], k=rng.randrange(7))) for _ in range(99)] + ["", "   ", " a  b "]
    table = messages(spark, [(line.encode(), 0) for line in lines])
    baskets = [frozenset(w for w in line.split(" ") if w) for line in lines]
    baskets = [b for b in baskets if b]
    held = Counter(frozenset(c) for b in baskets for k in range(1, len(b) + 1) for c in combinations(b, k))
    expected, n = {}, len(baskets)
    for union, count in held.items():
        for good in union if len(union) > 1 else ():
            confidence = count / held[union - {good}]
            if count / n >= 0.1 and confidence >= 0.3:
                expected[" ".join(sorted(union - {good})), good] = (count / n, confidence, confidence / (held[frozenset([good])] / n))
    found = {(r.antecedent, r.consequent): (r.support, r.confidence, r.lift) for r in words.association_rules(table, 0.1, 0.3).collect()}
    assert found.keys() == expected.keys() and all(np.allclose(found[k], expected[k]) for k in found) and any(" " in a for a, _ in found)
