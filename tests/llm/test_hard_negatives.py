"""Hard negatives against a plain search of all pairs."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapfold.llm import hard_negatives as hn


def test_neighbours_on_the_curve_differ_by_one_step():
    for bits, dims in ((3, 2), (2, 3), (1, 4), (4, 1)):
        grid = np.stack(np.meshgrid(*[range(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
        keys = [k.tobytes() for k in hn.curve_keys(grid, bits)]
        assert len(set(keys)) == len(grid)
        walk = grid[sorted(range(len(grid)), key=keys.__getitem__)]
        assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def plain(rows, asks, positives=5, negatives=3):
    held = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, own, label in held:
        if asks(i):
            scores = sorted((-sum(a * b for a, b in zip(own, v)), k, other == label) for k, v, other in held if k != i and len(v) == len(own))
            for p, positive, _ in [s for s in scores if s[2]][:positives]:
                fit = [s for s in scores if not s[2] and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
                out.extend((i, positive, n + 1, k, -p, -s) for n, (s, k, _) in enumerate(fit))
    return sorted(out)


@pytest.mark.parametrize("steps", [[-1.0, 0.5, 0.25], None])
def test_same_negatives_as_in_a_search_of_all_pairs(spark, monkeypatch, steps):
    monkeypatch.setattr(hn, "BLOCK_BITS", 3)
    monkeypatch.setattr(hn, "PACK_BITS", 1)
    monkeypatch.setattr(hn, "ZONES", 4)
    draw = random.Random(4)
    spread = lambda centre: [draw.choice(steps) if steps else draw.gauss(centre, 0.2) for _ in range(4)]
    rows = [(i, spread(draw.choice([-1, 1])), draw.randrange(3)) for i in range(150)]
    rows += [(200, None, 1), (210, [], 1), (220, [1.0, None, 0.0, 0.0], 1), (230, [math.nan] * 4, 1), (240, [math.inf] * 4, 1), (250, [1.0] * 4, None), (260, [1.0], 1), (261, [0.8], 1), (262, [0.7], 0)]
    vectors = spark.createDataFrame([(*r, "other") for r in rows], "vec_id long, embedding array<float>, label int, row string").repartition(3)
    found = hn.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = plain(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 50


def test_each_window_has_its_own_best():
    rows = pa.table({"id": [1, 2, 3], "label": [0, 1, 1], "numbers": pa.array([[9, 0], [8, 1], [-9, 0]], pa.list_(pa.int64()))})
    wants = pa.table({"id": [1], "label": [0], "numbers": pa.array([[9, 0]], pa.list_(pa.int64())), "low": [[0, -100]], "high": [[100, -1]]})
    assert [x.tolist() for x in hn.best_in_windows(wants, rows, False, 1)] == [[0, 0], [0, 1], [2, 3], [72, -81]]


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), F.lit(True)).count() == 0
