"""Latest-record views, quality checks and dashboard reads against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from epiflow.plans import cases as plans
from tests import brute
from tests.helpers import assert_same, spark_keyed, table_rows


@pytest.fixture(scope="module")
def raw(odd_dir):
    return table_rows(odd_dir, "case_messages")


@pytest.fixture(scope="module")
def recs(raw):
    return brute.records(raw)


def _prov(recs):
    return [r for r in recs if r["level"] == "province"]


def _cities(recs):
    return [r for r in recs if r["level"] == "city"]


def test_latest_province_snapshot_and_fatality(spark, odd_dir, recs):
    best = brute.latest(_prov(recs), lambda r: (r["locationId"],))
    cols = ["provinceShortName", "datetime", *brute.COUNTS]
    got = spark_keyed(plans.latest_province_snapshot(spark, odd_dir), ["locationId"], cols)
    assert_same(got, {k: tuple(r[c] for c in cols) for k, r in best.items()})
    expected = {k: (r["confirmedCount"], r["deadCount"],
                    r["deadCount"] / r["confirmedCount"] if r["confirmedCount"] else None)
                for k, r in best.items()}
    got = spark_keyed(plans.province_case_fatality(spark, odd_dir), ["locationId"],
                      ["confirmedCount", "deadCount", "cfr"])
    assert_same(got, expected)


def test_province_rank_by_current(spark, odd_dir, recs):
    best = brute.latest([r for r in _prov(recs) if r["datetime"] is not None],
                        lambda r: (r["datetime"], r["locationId"]))
    per_day = defaultdict(list)
    for (day, loc), r in best.items():
        per_day[day].append((loc, r["currentConfirmedCount"]))
    expected = {}
    for day, items in per_day.items():
        for loc, v in items:
            expected[(day, loc)] = (v, 1 + sum(1 for _, w in items if w > v))
    got = spark_keyed(plans.province_rank_by_current(spark, odd_dir), ["datetime", "locationId"],
                      ["currentConfirmedCount", "rank"])
    assert_same(got, expected)


def _city_sums(recs, pred):
    best = brute.latest([r for r in _cities(recs) if pred(r)],
                        lambda r: (r["datetime"], r["pid"], r["cityName"]))
    sums = defaultdict(int)
    for (day, pid, _), r in best.items():
        sums[(day, pid)] += r["confirmedCount"]
    return sums


def test_imported_share_and_consistency(spark, odd_dir, recs):
    best = brute.latest([r for r in _prov(recs) if r["datetime"] is not None],
                        lambda r: (r["datetime"], r["locationId"]))
    imported = _city_sums(recs, lambda r: r["cityName"] is not None and "境外输入" in r["cityName"])
    expected = {}
    for k, r in best.items():
        c = r["confirmedCount"]
        imp = imported.get(k, 0)
        expected[k] = (c, imp, imp / c if c else None)
    got = spark_keyed(plans.imported_share(spark, odd_dir), ["datetime", "locationId"],
                      ["confirmedCount", "imported", "share"])
    assert_same(got, expected)
    named = _city_sums(recs, lambda r: r["cityName"] is not None)
    expected = {k: (r["confirmedCount"], named.get(k, 0), r["confirmedCount"] - named.get(k, 0))
                for k, r in best.items()}
    got = spark_keyed(plans.province_city_consistency(spark, odd_dir), ["datetime", "locationId"],
                      ["province_confirmed", "city_sum", "diff"])
    assert_same(got, expected)


def test_snapshot_history_consistency(spark, odd_dir, recs):
    expected = Counter()
    for r in _prov(recs):
        try:
            doc = json.loads(r["statisticsData"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
            continue
        day = r["datetime"].replace("-", "") if r["datetime"] is not None else None
        same = [e for e in doc["data"] if isinstance(e, dict) and brute.text_of(e.get("dateId")) == day]
        hist = brute.count(same[-1].get("confirmedCount")) if same else None
        if hist is None or hist != r["confirmedCount"]:
            expected[(r["partition"], r["offset"], r["locationId"], r["datetime"], r["confirmedCount"],
                      hist, hist is not None)] += 1
    got = Counter(tuple(x) for x in plans.snapshot_history_consistency(spark, odd_dir).collect())
    assert got == expected


def test_history_restatements(spark, odd_dir, recs):
    values = defaultdict(set)
    for h in brute.history(recs):
        values[(h["locationId"], h["dateId"])].add(h["confirmedCount"])
    expected = {k: (len(v), min(v), max(v)) for k, v in values.items() if len(v) > 1}
    got = spark_keyed(plans.history_restatements(spark, odd_dir), ["locationId", "dateId"],
                      ["versions", "min_confirmed", "max_confirmed"])
    assert_same(got, expected)
    assert expected


def test_crawl_coverage_gaps(spark, odd_dir, recs):
    days = defaultdict(set)
    for r in _prov(recs):
        d = brute.valid_day(r["datetime"], "%Y-%m-%d")
        if d is not None:
            days[r["locationId"]].add(d)
    expected = {}
    for loc, ds in days.items():
        d = min(ds)
        while d < max(ds):
            if d not in ds:
                expected[(loc, d.isoformat())] = ()
            d += dt.timedelta(days=1)
    got = spark_keyed(plans.crawl_coverage_gaps(spark, odd_dir), ["locationId", "missing_day"], [])
    assert_same(got, expected)


def test_city_daily_changes(spark, odd_dir, recs):
    cities = [r for r in _cities(recs)
              if r["pid"] is not None and r["cityName"] is not None and r["datetime"] is not None]
    best = brute.latest(cities, lambda r: (r["pid"], r["cityName"], r["datetime"]))
    series = defaultdict(list)
    for (pid, name, day), r in best.items():
        series[(pid, name)].append((day, r["confirmedCount"]))
    expected = {}
    for (pid, name), pts in series.items():
        pts.sort()
        for i, (day, c) in enumerate(pts):
            expected[(pid, name, day)] = (c, c - pts[i - 1][1] if i else None)
    got = spark_keyed(plans.city_daily_changes(spark, odd_dir), ["pid", "cityName", "datetime"],
                      ["confirmedCount", "change"])
    assert_same(got, expected)


def test_approx_distinct_cities_per_day(spark, odd_dir, recs):
    exact = defaultdict(set)
    for r in _cities(recs):
        exact[r["datetime"]].add((r["pid"], r["cityName"]))
    got = spark_keyed(plans.approx_distinct_cities_per_day(spark, odd_dir), ["datetime"], ["cities"])
    assert set(got) == {(d,) for d in exact}
    for (day,), (est,) in got.items():
        assert abs(est - len(exact[day])) <= 0.05 * len(exact[day])


def test_message_schema_drift(spark, odd_dir, raw):
    expected = Counter()
    for r in raw:
        _, obj, reason = brute.load(r["value"])
        if not reason:
            expected.update(set(obj))
    got = spark_keyed(plans.message_schema_drift(spark, odd_dir), ["field"], ["records", "in_schema"])
    schema = {"provinceName", "provinceShortName", "cityName", *brute.COUNTS, "locationId", "pid",
              "cities", "statisticsData", "datetime"}
    assert_same(got, {(f,): (n, f in schema) for f, n in expected.items()})
    assert any(not v[1] for v in got.values())


def test_dashboard_reads(spark, odd_dir, recs):
    prov = _prov(recs)
    day = max(r["datetime"] for r in prov if r["datetime"] is not None)
    totals = [sum(r[c] for r in prov if r["datetime"] == day) for c in brute.COUNTS]
    got = spark_keyed(plans.dashboard_national_summary(spark, odd_dir), ["datetime"], brute.COUNTS)
    assert_same(got, {(day,): tuple(totals)})
    assert plans.dashboard_national_summary(spark, odd_dir, "1999-01-01").count() == 0

    best = brute.latest([r for r in prov if r["datetime"] == day], lambda r: (r["locationId"],))
    got = spark_keyed(plans.dashboard_province_map(spark, odd_dir), ["locationId"], ["name", "value"])
    assert_same(got, {k: (r["provinceShortName"], r["confirmedCount"]) for k, r in best.items()})

    trend = plans.dashboard_trend_series(spark, odd_dir).collect()
    assert [r.dateId for r in trend] == sorted(r.dateId for r in trend)


def test_dashboard_imported_top10(spark, odd_dir, recs):
    from decimal import ROUND_HALF_UP, Decimal
    prov = _prov(recs)
    for day in [None, "2022-01-20"]:
        d = day or max(r["datetime"] for r in prov if r["datetime"] is not None)
        groups = defaultdict(int)
        for r in _cities(recs):
            if r["datetime"] == d and r["cityName"] is not None and "境外输入" in r["cityName"]:
                groups[(r["provinceShortName"], r["pid"])] += r["confirmedCount"]
        top = sorted(groups.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:10]
        total = sum(v for _, v in top)
        expected = {k: (v, float((Decimal(100 * v) / Decimal(total)).quantize(Decimal("0.01"), ROUND_HALF_UP))
                        if total else None) for k, v in top}
        got = spark_keyed(plans.dashboard_imported_top10(spark, odd_dir, day), ["name", "pid"],
                          ["value", "percent"])
        assert_same(got, expected)


def test_land_and_hourly_volume(spark, odd_dir, raw):
    msgs = {(r["partition"], r["offset"]): r for r in raw}
    got = plans.land_case_messages(spark, odd_dir).collect()
    assert len(got) == len(msgs)
    for row in got[:500]:
        r = msgs[(row.partition, row.offset)]
        k = r["key"]
        assert row.key_id == (int.from_bytes(k, "big", signed=True) if k is not None and len(k) == 4 else None)
        assert row.arrival_day == brute.local_day(int(r["timestamp"].timestamp() * 1000))
    expected = Counter()
    for r in raw:
        _, obj, reason = brute.load(r["value"])
        level = "reject" if reason else ("province" if obj.get("statisticsData") is not None else "city")
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        expected[(hour.timestamp(), level)] += 1
    got = {(r.window_start.timestamp(), r.level): r.messages
           for r in plans.hourly_message_volume(spark, odd_dir).collect()}
    assert got == dict(expected)


def test_late_message_report(spark, odd_dir):
    expected = {}
    for topic in ["case_messages", "supply_messages", "goods_lines"]:
        msgs = {}
        for r in table_rows(odd_dir, topic):
            msgs[(r["partition"], r["offset"])] = int(r["timestamp"].timestamp() * 1000)
        by_part = defaultdict(list)
        for (p, o), ts in msgs.items():
            by_part[p].append((o, ts))
        for p, items in by_part.items():
            items.sort()
            running, late, max_lag = None, 0, 0
            for _, ts in items:
                lag = max(running - ts, 0) if running is not None else 0
                late += lag > 3_600_000
                max_lag = max(max_lag, lag)
                running = ts if running is None else max(running, ts)
            expected[(topic, p)] = (len(items), late, max_lag)
    got = spark_keyed(plans.late_message_report(spark, odd_dir), ["topic", "partition"],
                      ["messages", "late", "max_lag_ms"])
    assert_same(got, expected)


def test_province_recovery_rate(spark, odd_dir, recs):
    best = brute.latest(_prov(recs), lambda r: (r["locationId"],))
    expected = {k: (r["datetime"], r["confirmedCount"], r["curedCount"],
                    r["curedCount"] / r["confirmedCount"] if r["confirmedCount"] else None)
                for k, r in best.items()}
    got = spark_keyed(plans.province_recovery_rate(spark, odd_dir), ["locationId"],
                      ["datetime", "confirmedCount", "curedCount", "recovery"])
    assert_same(got, expected)


def test_history_staleness(spark, odd_dir, recs):
    best = brute.latest([r for r in _prov(recs) if r["datetime"] is not None],
                        lambda r: (r["datetime"], r["locationId"]))
    expected = {}
    for k, r in best.items():
        try:
            doc = json.loads(r["statisticsData"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
            continue
        days = [brute.valid_day(brute.text_of(e.get("dateId")) if isinstance(e, dict) else None, "%Y%m%d")
                for e in doc["data"]]
        days = [d for d in days if d is not None]
        newest = max(days) if days else None
        crawl = brute.valid_day(r["datetime"], "%Y-%m-%d")
        expected[k] = (newest.strftime("%Y%m%d") if newest else None,
                       (crawl - newest).days if newest and crawl else None)
    got = spark_keyed(plans.history_staleness(spark, odd_dir), ["datetime", "locationId"],
                      ["newest_day", "lag_days"])
    assert_same(got, expected)


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_lateness_blocks_carry_across(spark, odd_dir, block_size):
    """Small offset blocks force the carried-in maximum across many blocks."""
    from epiflow.operators import messages
    from epiflow.sources.tables import read_table
    rows = table_rows(odd_dir, "supply_messages")
    msgs = {(r["partition"], r["offset"]): int(r["timestamp"].timestamp() * 1000) for r in rows}
    expected = {}
    running = {}
    for (p, o) in sorted(msgs):
        ts = msgs[(p, o)]
        prior = running.get(p)
        expected[(p, o)] = (max(prior - ts, 0) if prior is not None else 0,)
        running[p] = ts if prior is None else max(prior, ts)
    got = spark_keyed(messages.message_lateness(read_table(spark, odd_dir, "supply_messages"), block_size),
                      ["partition", "offset"], ["lag_ms"])
    assert_same(got, expected)
    assert any(v[0] > 0 for v in expected.values())
