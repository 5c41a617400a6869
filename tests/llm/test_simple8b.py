"""Exact round trips of the word-aligned code."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm import simple8b


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 1025, 9000])
def test_numbers_of_any_width_come_back(size):
    random = np.random.default_rng(size)
    for values in (random.integers(0, 2, size), random.integers(0, 49408, size), 2 ** (random.random(size) * 63.99)):
        values = values.astype(np.uint64)
        assert (simple8b.decode(*simple8b.encode(values), size) == values).all()
