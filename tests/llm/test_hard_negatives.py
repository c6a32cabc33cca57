"""Hard negatives against all scores, worked out in plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from opsfold.llm import hard_negatives as h

SCHEMA = "vec_id long, embedding array<float>, label int, score string, dims string"


def expected(rows, every, count=5):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
             if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        near = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in whole.items() if i != anchor and len(v) == len(vector)}
        order = sorted(near, key=lambda i: (-near[i], i))
        for positive in [i for i in order if whole[i][0] == label][:count]:
            p = near[positive]
            fit = [i for i in order if whole[i][0] != label and 80 * p <= 100 * near[i] <= 100 * p]
            out += [(anchor, positive, rank, i, p, near[i]) for rank, i in enumerate(fit[:count], 1)]
    return sorted(out)


def made(count, size, seed):
    draw = random.Random(seed)
    rows = [(i, [float(draw.gauss(0, 1)) for _ in range(size)], draw.randrange(3), "x", "y") for i in range(count)]
    return [(i, [float(F32(x)) for x in v], *rest) for i, v, *rest in rows]


def F32(x):
    import numpy as np

    return np.float32(x)


@pytest.mark.parametrize("block", [1 << 22, 200])
def test_equal_to_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(h, "BLOCK_NUMBERS", block)
    monkeypatch.setattr(h, "ANCHOR_NUMBERS", block)
    rows = made(300, 6, 1)
    rows += [(1000 + i, rows[0][1], i % 4, "x", "y") for i in range(40)]  # one vector that many rows share
    rows += [(2000, None, 1, "x", "y"), (2010, [1.0, None], 1, "x", "y"), (2020, [math.inf] * 6, 1, None, "y"), (2030, [0.0] * 6, 1, "x", None)]
    rows += [(2040, [1.0] * 6, None, "x", "y"), (None, [1.0] * 6, 1, "x", "y"), (2050, [], 1, "x", "y"), (2060, [1.0, 2.0], 1, "x", "y"), (2061, [1.0, 2.0], 1, "x", "y"), (2062, [1.0, 1.9], 2, "x", "y")]
    got = h.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    want = expected(rows, 10)
    assert len(want) > 300
    assert sorted(map(tuple, got.collect())) == want


def test_stops_before_all_rows_are_read():
    import numpy as np

    vectors = np.zeros((10_000, 2), dtype=np.int64)
    vectors[:, 0] = np.arange(10_000)
    block = h.SortedBlock(np.arange(10_000), np.zeros(10_000), vectors)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            if isinstance(rows, np.ndarray):
                read.append(len(rows))
            return np.asarray(super().__getitem__(rows))

    block.vectors = block.vectors.view(Counted)
    ((_, ids, scores),) = block.found(np.array([2, 0]), np.ones(10_000, dtype=bool), [(0, 1 << 62)], 3)
    assert ids.tolist() == [9999, 9998, 9997] and scores.tolist() == [19998, 19996, 19994]
    assert sum(read) < 200


def test_scores_beyond_exact_floats(spark):
    rows = [(0, [3e6, 1.0], 1, "x", "y"), (1, [3e6, 3.0], 1, "x", "y"), (2, [3e6, 2.0], 2, "x", "y"), (3, [3e6, 4.0], 2, "x", "y"), (4, [3e30, 4.0], 2, "x", "y")]
    got = h.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [t for t in expected(rows[:4], 10)]
    assert [r.negative_id for r in got] == [2]


def test_empty_table(spark):
    assert h.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
