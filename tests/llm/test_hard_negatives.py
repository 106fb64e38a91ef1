"""Hard negatives against scores of every pair, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, embedding array<float>, label int, score bigint, block int, anchor_id bigint"
NAN = float("nan")


def plain(rows, is_anchor, positives=5, negatives=3):
    known = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    out = set()
    for i in filter(is_anchor, known):
        score = {j: sum(a * b for a, b in zip(known[i][1], v)) for j, (_, v) in known.items()}
        order = sorted(score, key=lambda j: (-score[j], j))
        for p in [j for j in order if known[j][0] == known[i][0] and j != i][:positives]:
            fit = [j for j in order if known[j][0] != known[i][0] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            out |= {(i, p, rank, j, score[p], score[j]) for rank, j in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("width", [64, 70])
def test_negatives_match_every_pair(spark, monkeypatch, width):
    monkeypatch.setattr(mining, "_BLOCK", 90)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(4, width))
    rows = [(i, (centres[i % 4] + rng.normal(size=width)).tolist(), int(rng.integers(0, 4))) for i in range(400)]
    rows += [(400 + i, rows[0][1], i % 2) for i in range(40)]
    rows += [(500, None, 1), (501, [1.0] * width, None), (502, [NAN] * width, 1), (503, [None] + [1.0] * (width - 1), 1),
             (504, [float("inf")] * width, 1), (505, [0.0] * width, 2), (506, [], 1), (507, [1.0, 2.0], 3), (None, [1.0], 1)]
    rows = [r + (0, 0, 0) for r in rows]
    df = spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(5)
    got = mining.hard_negatives(df, F.col("vec_id") % 7 == 0)
    want = plain(rows, lambda i: i % 7 == 0)
    assert len(want) > 100 and got.count() == len(want) and set(map(tuple, got.collect())) == want


def test_intervals_hold_every_score():
    rng = np.random.default_rng(1)
    import pandas as pd
    vectors = rng.integers(-300, 300, (200, 128))
    packed = mining._packed_rows(pd.DataFrame({"vec_id": range(200), "label": 0, "vector": list(vectors)}), 128).iloc[0]
    rows = mining._Rows(np.arange(200), np.zeros(200), vectors, np.frombuffer(packed["codes"], np.uint64).reshape(6, 200, 2),
                        np.frombuffer(packed["alignments"]).reshape(6, 200), np.frombuffer(packed["leftovers"]))
    low, high = mining._estimates(vectors[:50].astype(np.int32), rows)
    exact = vectors[:50] @ vectors.T
    assert (low <= exact).all() and (exact <= high).all()
    assert (high - low).mean() < 0.5 * np.abs(np.diag(exact[:, :50])).mean()


def test_tables_without_vectors(spark):
    none = spark.createDataFrame([(1, None, 1, 0, 0, 0)], SCHEMA)
    assert mining.hard_negatives(none, F.lit(True)).count() == 0
    with pytest.raises(ValueError):
        mining.hard_negatives(spark.createDataFrame([(1, [1e30], 1, 0, 0, 0)], SCHEMA), F.lit(True))
