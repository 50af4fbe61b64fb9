"""Resistance trends: known slopes, the maximum itself, and cases that have none."""

from __future__ import annotations

import math

import numpy as np

from labcube.plans import trends


def test_two_years_give_the_odds_ratio_of_a_two_by_two_table():
    slope, error = trends.fit(np.array([[10, 0, 20]]), np.array([[40, 0, 50]]))
    # With two years the odds of each are met exactly; they lie two years apart.
    assert math.isclose(slope[0], math.log((20 / 30) / (10 / 30)) / 2, rel_tol=1e-12)
    assert math.isclose(error[0], math.sqrt(1 / 10 + 1 / 30 + 1 / 20 + 1 / 30) / 2, rel_tol=1e-12)


def test_slopes_are_maxima_of_the_likelihood():
    rng = np.random.default_rng(3)
    tested = rng.integers(0, 30, (300, 6)) * rng.integers(0, 2, (300, 6)) * rng.choice([1, 1000], (300, 1))
    resistant = rng.binomial(tested, rng.random((300, 6)) ** 3)
    slope, error = trends.fit(resistant, tested)
    good = ~np.isnan(slope)
    assert 100 < good.sum() < 300 and (good == ~np.isnan(error)).all()
    for r, n, b in zip(resistant[good], tested[good], slope[good]):
        # At the maximum, fitted and observed isolates agree in number and in mean year.
        low, high = -400.0, 400.0
        for _ in range(200):
            a = (low + high) / 2
            p = 0.5 * (1 + np.tanh((a + b * np.arange(6)) / 2))
            low, high = (a, high) if (n * p).sum() < r.sum() else (low, a)
        assert abs(((r - n * p) * np.arange(6)).sum()) < 1e-6 * n.sum()


def test_no_trend_without_a_finite_maximum():
    cases = {
        "one year": ([0, 3, 0], [0, 5, 0]), "all resistant": ([2, 3, 1], [2, 3, 1]), "none resistant": ([0, 0, 0], [2, 3, 1]),
        "separated": ([0, 0, 4], [3, 2, 4]), "mixed boundary year": ([0, 2, 4], [3, 5, 4]), "falling": ([3, 2, 0], [3, 5, 4]),
        "nothing": ([0, 0, 0], [0, 0, 0])}
    resistant, tested = (np.array(x) for x in zip(*cases.values()))
    assert np.isnan(trends.fit(resistant, tested)).all()
    assert abs(trends.fit(np.array([[0, 1, 0]]), np.array([[1, 1, 1]]))[0][0]) < 1e-12
