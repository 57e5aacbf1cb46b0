"""User segments against plain k-means and hand-made measures."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest

from tablewright.operators.behaviour import user_actions
from tablewright.operators.segments import MEASURES, user_measures, user_segments
from tablewright.sources.tables import read_table

LOG = "action_id string, user_id string, action string, amount int, city string, action_time timestamp"


def scaled(rows: list) -> np.ndarray:
    points = np.array([[r[m] for m in MEASURES] for r in rows], dtype=float)
    deviation = points.std(axis=0)
    return (points - points.mean(axis=0)) / np.where(deviation > 1e-9, deviation, np.inf)


def cost_of_random_starts(points: np.ndarray, k: int, starts: int) -> float:
    """The lowest sum of squared distances of plain k-means runs."""
    rng, best = np.random.default_rng(1), math.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(100):
            label = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            moved = np.array([points[label == i].mean(axis=0) if (label == i).any() else centres[i] for i in range(k)])
            if np.allclose(moved, centres):
                break
            centres = moved
        best = min(best, ((points - centres[label]) ** 2).sum())
    return best


def test_measures_of_odd_actions(spark):
    day = [datetime(2024, 1, d, 12) for d in (1, 2, 9)]
    rows = [
        ("a", "u1", "apply", 10, None, day[0]), ("a", "u1", "apply", 10, None, day[0]), ("b", " u1 ", "repay", -5, None, day[1]),
        ("c", "u2", "view", None, None, day[2]), ("d", None, "view", 1, None, day[2]), ("e", "  ", "view", 1, None, day[2]),
    ]
    found = {r.user_id: r[1:] for r in user_measures(user_actions(spark.createDataFrame(rows, LOG))).collect()}
    assert found == {"u1": (7, pytest.approx(math.log(3)), pytest.approx(math.log(11))), "u2": (0, pytest.approx(math.log(2)), 0)}


def test_segments_are_as_tight_as_plain_k_means(spark, sf_small):
    rows = user_segments(user_actions(read_table(spark, sf_small, "user_actions")), k=5).collect()
    points, label = scaled(rows), np.array([r.segment for r in rows])
    assert len({r.user_id for r in rows}) == len(rows) and set(label) == set(range(5))
    centres = np.array([points[label == i].mean(axis=0) for i in range(5)])
    far = np.sqrt(((points[:, None] - centres) ** 2).sum(axis=2))
    assert (far[np.arange(len(rows)), label] <= 1.01 * far.min(axis=1) + 1e-9).all()
    assert ((points - centres[label]) ** 2).sum() <= 1.1 * cost_of_random_starts(points, 5, 10)


def test_segments_of_few_and_of_no_users(spark):
    time = datetime(2024, 1, 1)
    log = spark.createDataFrame([(str(i), f"u{i}", "view", 1, None, time) for i in range(4)], LOG)
    assert len({r.segment for r in user_segments(user_actions(log), k=3).collect()}) == 1
    none = user_segments(user_actions(log.limit(0)))
    assert none.count() == 0 and none.columns == ["user_id", *MEASURES, "segment"]
