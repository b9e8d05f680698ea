"""Plain-Python statements of what the jobs compute, for checking them.

Row-at-a-time and single-process on purpose: each function is a direct,
obviously-correct reading of the rules, used only on small test inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

COUNTS = ["currentConfirmedCount", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]
INCREMENTS = ["confirmedIncr", "currentConfirmedIncr", "suspectedCountIncr", "curedIncr", "deadIncr"]
KINDS = {"采购": ("cg", 1), "下拨": ("xb", 1), "捐赠": ("jz", 1), "消耗": ("xh", -1), "需求": ("xq", -1)}
UTC8 = dt.timezone(dt.timedelta(hours=8))


def load(value: bytes | None):
    """(text, parsed object or None, reject reason or None)."""
    try:
        text = value.decode("utf-8")
    except (UnicodeDecodeError, AttributeError):
        return None, None, "not_json"
    try:
        obj = json.loads(text)
    except ValueError:
        return text, None, "not_json"
    if not isinstance(obj, dict):
        return text, None, "not_object"
    return text, obj, None


def integer(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, str) and re.fullmatch(r"[0-9]+", x):
        return int(x)
    return None


def count(x):
    v = integer(x)
    return 0 if v is None else v


def text_of(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def records(rows):
    """Typed area records: dicts with partition, offset, ts (epoch ms), level and fields."""
    out = []
    for r in rows:
        _, obj, reason = load(r["value"])
        if reason:
            continue
        rec = {"partition": r["partition"], "offset": r["offset"],
               "ts": int(r["timestamp"].timestamp() * 1000)}
        for f in ["provinceName", "provinceShortName", "cityName", "statisticsData", "datetime"]:
            rec[f] = text_of(obj.get(f))
        for f in ["locationId", "pid", *COUNTS]:
            rec[f] = count(obj.get(f))
        rec["level"] = "province" if rec["statisticsData"] is not None else "city"
        out.append(rec)
    return out


def history(recs):
    out = []
    for rec in recs:
        if rec["level"] != "province":
            continue
        try:
            doc = json.loads(rec["statisticsData"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
            continue
        for pos, e in enumerate(doc["data"]):
            e = e if isinstance(e, dict) else {}
            row = {"partition": rec["partition"], "offset": rec["offset"], "ts": rec["ts"], "pos": pos,
                   "dateId": text_of(e.get("dateId")), "provinceShortName": rec["provinceShortName"],
                   "locationId": rec["locationId"]}
            for m in [*COUNTS, *INCREMENTS]:
                row[m] = count(e.get(m))
            out.append(row)
    return out


def order_key(r):
    return (r["ts"], r["partition"], r["offset"])


def latest(rows, key, extra_order=()):
    best = {}
    for r in rows:
        k = key(r)
        o = (*order_key(r), *[r[x] for x in extra_order])
        if k not in best or o > best[k][0]:
            best[k] = (o, r)
    return {k: v[1] for k, v in best.items()}


def current_history(recs, valid_only=False):
    rows = history(recs)
    if valid_only:
        rows = [r for r in rows if valid_day(r["dateId"], "%Y%m%d")]
    return latest(rows, lambda r: (r["locationId"], r["dateId"]), extra_order=("pos",))


def valid_day(s, fmt):
    if s is None:
        return None
    shape = r"[0-9]{8}" if fmt == "%Y%m%d" else r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if not re.fullmatch(shape, s):
        return None
    try:
        return dt.datetime.strptime(s, fmt).date()
    except ValueError:
        return None


def local_day(ms: int) -> str:
    return dt.datetime.fromtimestamp(ms / 1000, UTC8).strftime("%Y-%m-%d")


def split_words(line: str) -> list[str]:
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    if trimmed == "":
        return []
    return trimmed.split(" ")


def movements(rows):
    out = []
    for r in rows:
        _, obj, reason = load(r["value"])
        if reason:
            continue
        name, kind, c = obj.get("name"), obj.get("from"), integer(obj.get("count"))
        if not isinstance(name, str) or kind not in KINDS or c is None:
            continue
        out.append({"partition": r["partition"], "offset": r["offset"],
                    "ts": int(r["timestamp"].timestamp() * 1000), "name": name, "kind": kind, "count": c})
    return out


def supply_reason(value):
    _, obj, reason = load(value)
    if reason:
        return "not_json"
    if not isinstance(obj.get("name"), str):
        return "no_name"
    if obj.get("from") not in KINDS:
        return "bad_kind"
    if integer(obj.get("count")) is None:
        return "bad_count"
    return None


def balance(moves):
    out = defaultdict(lambda: {"cg": 0, "xb": 0, "jz": 0, "xh": 0, "xq": 0, "kc": 0})
    for m in moves:
        col, sign = KINDS[m["kind"]]
        out[m["name"]][col] += sign * m["count"]
        out[m["name"]]["kc"] += sign * m["count"]
    return dict(out)
