"""Positions in arrays that hold rows of different lengths one after another."""

from __future__ import annotations

import numpy as np


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges with these starts and sizes, range by range."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
