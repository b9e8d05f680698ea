"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import pyarrow.parquet as pq


def table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def keyed(rows, key_cols, value_cols):
    out = {}
    for r in rows:
        k = tuple(r[c] for c in key_cols)
        assert k not in out, f"key {k} twice"
        out[k] = tuple(r[c] for c in value_cols)
    return out


def spark_keyed(df, key_cols, value_cols):
    return keyed([r.asDict() for r in df.collect()], key_cols, value_cols)


def assert_same(actual: dict, expected: dict, rel=1e-9):
    missing = set(expected) - set(actual)
    extra = set(actual) - set(expected)
    assert not missing, f"missing keys: {sorted(map(str, missing))[:5]}"
    assert not extra, f"unexpected keys: {sorted(map(str, extra))[:5]}"
    for k, exp in expected.items():
        got = actual[k]
        for g, e in zip(got, exp):
            if isinstance(e, float) or isinstance(g, float):
                if e is None or g is None:
                    assert g is None and e is None, (k, got, exp)
                else:
                    assert math.isclose(g, e, rel_tol=rel, abs_tol=1e-9), (k, got, exp)
            else:
                assert g == e, (k, got, exp)


def multiset(rows, cols):
    from collections import Counter
    return Counter(tuple(r[c] for c in cols) for r in rows)
