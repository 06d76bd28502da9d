"""Helpers for series that a task holds as NumPy arrays."""

from __future__ import annotations

import numpy as np


def without_breaks(values: np.ndarray) -> np.ndarray:
    """The series with each non-finite value replaced by the line between its finite neighbours."""
    fine = np.isfinite(values)
    if fine.all():
        return values
    at = np.arange(len(values))
    return np.where(fine, values, np.interp(at, at[fine], values[fine]))
