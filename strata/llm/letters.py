"""Texts of a batch as one array of code points, for work on all their characters at once."""

from __future__ import annotations

from functools import cache

import numpy as np


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of ``texts`` with a 0 after each text, and the places of these zeros."""
    points = np.frombuffer("".join(t.replace("\0", " ") + "\0" for t in texts).encode("utf-32-le"), np.uint32)
    return points, np.flatnonzero(points == 0)


@cache
def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
