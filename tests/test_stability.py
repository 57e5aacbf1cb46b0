"""Stability indexes against a plain-Python version."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tablewright.operators.stability import stability

ROWS = [(1, 5, 1), (1, 5, 1), (1, 7, 1), (2, 7, 1), (2, 9, 1), (3, 5, 1), (3, None, 1), (3, 5, 1)]


def test_stability(spark):
    rows = spark.createDataFrame(ROWS, "month int, age int, work int")
    got = {(r.month, r.column): (r.rows, r.psi) for r in stability(rows, "month", ["age", "work"]).collect()}

    values = {a for _, a, _ in ROWS if a is not None}
    shares = {}
    for month in (1, 2, 3):
        seen = Counter(a for m, a, _ in ROWS if m == month and a is not None)
        shares[month] = {v: (seen[v] + 1) / (seen.total() + len(values)) for v in values}
        psi = sum((shares[month][v] - q) * math.log(shares[month][v] / q) for v, q in shares[1].items())
        assert got[month, "age"] == (seen.total(), pytest.approx(psi))
        assert got[month, "work"][1] == 0
    assert got[1, "age"][1] == 0


def test_no_rows(spark):
    assert stability(spark.createDataFrame([], "month int, age int"), "month", ["age"]).count() == 0
