"""Hard negatives against all inner products."""

import math

import numpy as np
from pyspark.sql import functions as F

from strata.llm import hard_negatives
from strata.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, id int"


def _expected(rows, every, positives, negatives):
    usable = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()

    def score(a, b):
        return sum(x * y for x, y in zip(a, b))

    for a, (label, vector) in usable.items():
        if a % every:
            continue
        ranked = sorted((-score(vector, v), i, other) for i, (other, v) in usable.items() if i != a)
        for p, i, _ in [r for r in ranked if r[2] == label][:positives]:
            fit = [r for r in ranked if r[2] != label and 30 * -p <= 100 * -r[0] <= 90 * -p][:negatives]
            out |= {(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fit, 1)}
    return out


def _rows(n, dims, seed):
    """Made up: clustered vectors of different lengths, copies, ties, and rows that take no part."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, dims))
    vectors = centres[draw.integers(0, 6, n)] + 0.4 * draw.normal(size=(n, dims))
    vectors *= draw.choice([0.1, 0.3, 1], n)[:, None]
    rows = [(i, int(draw.integers(0, 4)), v.astype("float32").tolist(), 0) for i, v in enumerate(vectors)]
    rows[10:60] = [(i, rows[i][1], rows[10][2], 0) for i in range(10, 60)]
    odd = [(None, [1.0] * dims), (1, None), (1, [None] * dims), (1, [math.nan] * dims), (1, [math.inf] * dims), (2, []), (2, [1.0]), (3, [0.0] * dims)]
    return rows + [(20 * (n + i), label, v, 0) for i, (label, v) in enumerate(odd)]


def test_negatives_equal_a_search_through_all_vectors(spark, monkeypatch):
    for dims, seed in ((3, 1), (16, 2)):
        rows = _rows(1500, dims, seed)
        monkeypatch.setattr(hard_negatives, "ANCHORS_HELD", 30)
        found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("id") % 20 == 0).collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == _expected(rows, 20, 5, 10)


def test_no_vectors_give_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 20 == 0).count() == 0


def test_sorted_coordinates_leave_out_most_vectors():
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(4000, 4))
    bucket = hard_negatives.Bucket(np.arange(4000), np.zeros(4000), vectors)
    anchor = vectors[0]
    length, focus = float(np.linalg.norm(anchor)), np.arange(4)
    scores = vectors @ anchor
    least = np.sort(scores)[-20]
    near = bucket.candidates(anchor, length, focus, least)
    assert set(np.flatnonzero(scores >= least)) <= set(near.tolist())
    assert len(near) < 2000
