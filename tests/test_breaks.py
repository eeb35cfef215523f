"""Segments of lead-time series against all possible cuts, and planted changes."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from conftest import history_rows

from leadtime.plans import breaks


def _every_cut(x: np.ndarray) -> list[int]:
    """The cheapest cut, by trying all of them."""
    n = len(x)
    price = 3 * np.mean(np.diff(x) ** 2) / 2 * np.log(n)
    found = []
    for k in range(n // 4):
        for cut in itertools.combinations(range(4, n - 3), k):
            edges = [0, *cut, n]
            if all(b - a >= 4 for a, b in itertools.pairwise(edges)):
                cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(edges)) + price * k
                found.append((cost, k, edges[:-1]))
    least = min(cost for cost, *_ in found)
    return min((k, cut) for cost, k, cut in found if cost <= least + 1e-9)[1]


def test_cut_equals_all_cuts():
    rng = np.random.default_rng(5)
    series = [rng.normal(size=n) * 0.2 + (np.arange(n) >= n // 2) * jump for n in (8, 9, 12, 17) for jump in (0, 0.5, 2) for _ in range(6)]
    series += [np.ones(12), np.r_[np.ones(4), np.zeros(4), np.ones(4)], np.log(rng.integers(1, 3, 16)), np.tile([0.0, 1.0], 8)]
    for x in series:
        assert breaks.cheapest_cut(x) == _every_cut(x)


def test_planted_changes_are_found(spark):
    # Made-up routes: one slows down from 10 to 20 days after 12 weeks, one is steady but noisy, one has too few weeks.
    rng = random.Random(1)
    rows = []
    for week in range(24):
        received = dt.datetime(2025, 1, 8, 12) + dt.timedelta(weeks=week)
        leads = {"slower": (10 if week < 12 else 20) + rng.choice([0, 1]), "steady": rng.randint(8, 13), "short": 5}
        for source, lead in leads.items():
            if source != "short" or week < 7:
                rows += [(received.isoformat(), (received - dt.timedelta(days=lead)).isoformat(), "1", "W", source, "A", "x", 1)] * 2
    found = breaks.lead_time_breaks(history_rows(spark, rows)).orderBy("PlacementFromId", "segment").collect()
    assert [(r["PlacementFromId"], r["segment"], r["weeks"], r["n"]) for r in found] == [
        ("slower", 1, 12, 24), ("slower", 2, 12, 24), ("steady", 1, 24, 48)]
    first, second, _ = found
    assert (first["first_week"], first["last_week"]) == (dt.datetime(2025, 1, 6), dt.datetime(2025, 3, 24))
    assert first["change"] is None and second["change"] == pytest.approx(second["level"] / first["level"] - 1)
    assert second["change"] > 0.8
    assert breaks.lead_time_breaks(history_rows(spark, [])).count() == 0
