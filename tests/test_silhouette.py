"""Silhouette over several blocks of points, and how few times a point is sent."""

import numpy as np
import pytest

from mercata.operators import segments


def test_blocks_give_the_mean_over_all_pairs(spark):
    rng = np.random.default_rng(3)
    x, labels = rng.normal(size=(120, 3)), rng.integers(0, 4, 120)
    x[7], labels[9] = x[8], 4  # two equal points, and a segment of one
    points = spark.createDataFrame([(f"c{i}", int(s), v.tolist()) for i, (v, s) in enumerate(zip(x, labels))], "id string, seg int, x array<double>")
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    values = []
    for i, own in enumerate(labels):
        inside = (labels == own) & (np.arange(120) != i)
        a, b = d[i, inside].mean() if inside.any() else 0.0, min(d[i, labels == s].mean() for s in set(labels) - {own})
        values.append((b - a) / max(a, b) if inside.any() else 0.0)
    assert segments.silhouette(points, "id", "seg", block_rows=50) == pytest.approx(np.mean(values), abs=1e-9)


def test_a_large_block_needs_little_room():
    import tracemalloc

    import pandas as pd

    side = pd.DataFrame({"_id": [str(i) for i in range(3000)], "_seg": "a", "x": list(np.ones((3000, 10)))})
    tracemalloc.start()
    sums = segments._pair_sums(pd.concat([side.assign(_side=0), side.assign(_side=1)]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sums) == 3000 and set(sums["_n"]) == {2999}
    assert most < 100e6
