"""Links among rows that meet under a key connect whatever pairs of near rows do."""

import numpy as np
import pytest

from snapfold.llm import crowds


@pytest.mark.parametrize("small", [0, 10, 64])
def test_links_connect_all_near_rows_of_a_group(monkeypatch, small):
    monkeypatch.setattr(crowds, "SMALL", small)
    draw = np.random.default_rng(0)
    for _ in range(100):
        keys = np.sort(draw.integers(0, 6, draw.integers(0, 60)))
        values = draw.integers(0, 30, len(keys))
        label = np.arange(len(keys))
        for a, b in zip(*crowds._link(keys, np.arange(len(keys)), values, lambda v: lambda x, y: np.abs(v[x] - v[y]) <= 2)):
            assert keys[a] == keys[b] and abs(values[a] - values[b]) <= 2
            label[label == label[a]] = label[b]
        near = (keys[:, None] == keys) & (np.abs(values[:, None] - values) <= 2)
        assert (label[:, None] == label)[near].all()
