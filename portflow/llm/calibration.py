"""Isotonic calibration of scores from counts per score bin."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """Non-decreasing map from a raw score to the share of positives near it."""

    scores: np.ndarray
    shares: np.ndarray

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return np.interp(raw, self.scores, self.shares)


def isotonic(centres: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> Calibration:
    """Pool neighbouring bins until the share of positives never falls. Empty
    bins are left out; without any row the share is 0.5 everywhere. One positive
    and one negative spread over all rows keep shares off 0 and 1."""
    blocks: list[list[float]] = []
    rows = totals.sum()
    for centre, good, total in zip(centres, positives, totals):
        if not total:
            continue
        blocks.append([good + total / rows, total * (1 + 2 / rows), centre * total, total])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    if not blocks:
        return Calibration(np.zeros(1), np.full(1, 0.5))
    good, total, weighted, count = np.array(blocks).T
    return Calibration(weighted / count, good / total)
