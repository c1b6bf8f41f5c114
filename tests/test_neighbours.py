"""Neighbour lists found block by block equal those of all product pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cartrank.operators import neighbours

SCHEMA = "customer_id string, product_id string, interaction_strength double"


@pytest.mark.parametrize("chunk", [40, 1_000_000])
def test_sums_of_two_blocks_serve_both(monkeypatch, chunk):
    monkeypatch.setattr(neighbours, "CHUNK", chunk)
    draw = np.random.default_rng(5)
    pairs = np.unique(draw.integers(0, 40, (600, 2)), axis=0)
    strength = draw.choice([1.0, 3.0, 6.0], len(pairs))
    left, right = ([pairs[side, 0], pairs[side, 1], strength[side]] for side in (pairs[:, 0] % 2 == n for n in (0, 1)))

    def rows(found):
        return sorted(zip(*(np.concatenate(column).tolist() for column in zip(*found))))

    apart = neighbours.partners(left, right, 3, True) + neighbours.partners(right, left, 3, True)
    assert rows(neighbours.partners(left, right, 3, True, both=True)) == rows(apart)
