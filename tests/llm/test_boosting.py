"""Tests for monotonic boosting and isotonic regression."""

from __future__ import annotations

import numpy as np

from starload.llm.boosting import fit_classifier, fit_isotonic_regression


def test_isotonic_regression_pools_adjacent_violators():
    margins, probabilities = fit_isotonic_regression(
        np.array([1, 2, 3, 4, 4, 6.0]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert (margins.tolist(), probabilities.tolist()) == ([1, 3.25, 6], [0, 0.5, 1])


def test_scores_are_calibrated_and_monotonic():
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 3))
    true_probs = features[:, 0] * features[:, 1]
    classifier = fit_classifier(
        features[:10_000], (rng.random(12_000) < true_probs)[:10_000], trees=30, depth=3
    )
    scores = classifier.predict(features[10_000:])
    assert np.abs(scores - true_probs[10_000:]).mean() < 0.03
    assert all(
        (classifier.predict(features[10_000:] + delta) >= scores).all()
        for delta in 0.1 * np.eye(3)
    )
