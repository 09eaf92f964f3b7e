"""Hard-negative mining by maximum inner-product search.

For some rows, the anchors, the vectors with the largest inner products are wanted: those of the anchor's label
as positives, then those of other labels whose scores lie in a window below each positive's.  The search
prunes by coordinates.  Vectors are stored by length and handled in buckets of similar length.  A
bucket keeps a sorted list of every coordinate.  The score that a vector must reach bounds its angle to the
anchor, and with it the values that it can have in the anchor's largest (focus) coordinates.  Only vectors in
the feasible range of all of these lists are multiplied out.

All anchors are searched for in all vectors, in blocks of ``ANCHORS_HELD``, so what is broadcast has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize

ANCHORS_HELD = 16_384  # anchors searched for at a time
_BUCKET = 4096  # vectors
_FOCUS = 4  # coordinates of an anchor whose lists are intersected
_SLACK = 1e-9  # for rounding of angles; scores themselves are exact


def quantise(vectors: DataFrame, scale: int, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``(id, label, vector, length)`` of the usable rows, ordered by length in storage.

    Components are ``floor(scale * x)``; shorter vectors end in zeros.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = usable.groupBy(F.col(id_col).alias("id")).agg(F.min(F.struct(F.col(label_col).alias("label"), whole.alias("vector"))).alias("row"))
    rows = materialize(rows.select("id", "row.*"), "vectors")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    by_length = rows.select("id", "label", padded.alias("vector"), length.alias("length"))
    return materialize(by_length.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length")), "vectors-by-length")


class Bucket:
    """Vectors of similar length with a sorted list of each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self._longest, self._shortest = lengths.max(), lengths.min()
        self._directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self._order = np.argsort(self._directions, axis=0)
        self._sorted = np.take_along_axis(self._directions, self._order, axis=0).T.copy()

    def candidates(self, anchor: np.ndarray, length: float, focus: np.ndarray, least: float) -> np.ndarray:
        """Positions of the vectors whose inner product with ``anchor`` may reach ``least``; none that does is missing."""
        reach = length * (self._longest if least > 0 else self._shortest)
        cosine = least / reach - _SLACK if reach else -1.0 if least <= 0 else 2.0
        if cosine > 1:
            return np.empty(0, dtype=np.int64)
        if cosine <= -1:
            return np.arange(len(self.ids))
        off_axis, off_anchor = np.arccos(np.clip(anchor[focus] / length, -1, 1)), np.arccos(cosine)
        low = np.cos(np.minimum(off_axis + off_anchor, np.pi)) - _SLACK
        high = np.cos(np.maximum(off_axis - off_anchor, 0)) + _SLACK
        ranges = [
            (np.searchsorted(self._sorted[f], a), np.searchsorted(self._sorted[f], b, side="right")) for f, a, b in zip(focus, low, high)
        ]
        first = min(range(len(focus)), key=lambda i: ranges[i][1] - ranges[i][0])
        found = self._order[slice(*ranges[first]), focus[first]]
        for i, f in enumerate(focus):
            if i != first and ranges[i][1] - ranges[i][0] < len(self.ids):
                values = self._directions[found, f]
                found = found[(values >= low[i]) & (values <= high[i])]
        return found


class Best:
    """The best ``most`` rows seen, by falling score, then rising id."""

    def __init__(self, most: int, least: float = -np.inf):
        self._most, self.least = most, least
        self.scores, self.ids = np.empty(0), np.empty(0, dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        useful = scores >= self.least
        if not useful.any():
            return
        scores, ids = np.concatenate([self.scores, scores[useful]]), np.concatenate([self.ids, ids[useful]])
        kept = np.lexsort((ids, -scores))[: self._most]
        self.scores, self.ids = scores[kept], ids[kept]
        if len(kept) == self._most:
            self.least = self.scores[-1]


@dataclass
class Anchor:
    """A query vector with the score limits of what it looks for: per wanted list a key and ``(least, most)``."""

    id: int
    label: int
    vector: np.ndarray
    wanted: list[tuple[int, float, float]]


def _search(vectors: DataFrame, anchors: list[Anchor], most: int, same_label: bool) -> DataFrame:
    """``(anchor_id, list_key, id, score)``: for each list of each anchor, the best ``most`` rows within its limits.

    Every task returns its own best rows; the best of all are taken afterwards.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        lengths = [float(np.linalg.norm(a.vector)) for a in held]
        focuses = [np.argsort(-np.abs(a.vector))[:_FOCUS] for a in held]
        found = [[Best(most, least) for _, least, _ in a.wanted] for a in held]
        for batch in batches:
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            matrix = batch.column("vector").flatten().to_numpy().reshape(len(ids), -1)
            for start in range(0, len(ids), _BUCKET):
                part = slice(start, start + _BUCKET)
                bucket = Bucket(ids[part], labels[part], matrix[part])
                for anchor, length, focus, lists in zip(held, lengths, focuses, found):
                    if not lists:
                        continue
                    near = bucket.candidates(anchor.vector, length, focus, min(best.least for best in lists))
                    near = near[(bucket.labels[near] == anchor.label) == same_label]
                    near = near[bucket.ids[near] != anchor.id]
                    scores = bucket.vectors[near] @ anchor.vector
                    for best, (_, _, highest) in zip(lists, anchor.wanted):
                        below = scores <= highest
                        best.add(scores[below], bucket.ids[near[below]])
        rows = [
            (anchor.id, key, i, int(score))
            for anchor, lists in zip(held, found)
            for best, (key, _, _) in zip(lists, anchor.wanted)
            for i, score in zip(best.ids.tolist(), best.scores.tolist())
        ]
        columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor_id", "list_key", "id", "score"])

    found = vectors.select("id", "label", "vector").mapInArrow(run, "anchor_id bigint, list_key bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "list_key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _negatives_of(block: DataFrame, vectors: DataFrame, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """Hard negatives of one block of anchors."""
    rows = block.select("id", "label", "vector").toArrow()
    matrix = np.array(rows["vector"].to_pylist(), dtype=np.float64)
    anchors = [
        Anchor(i, label, vector, [(i, -np.inf, np.inf)])
        for i, label, vector in zip(rows["id"].to_pylist(), rows["label"].to_pylist(), matrix)
    ]
    nearest = materialize(_search(vectors, anchors, positives, same_label=True), "positives").withColumnRenamed("id", "positive_id")
    limits: dict[int, list[tuple[int, float, float]]] = {}
    least, most = window
    for r in nearest.collect():
        # A negative score has no window: its lower limit lies above its upper one.
        if r.score >= 0:
            limits.setdefault(r.anchor_id, []).append((r.positive_id, -(-least * r.score // 100), most * r.score // 100))
    anchors = [replace(a, wanted=limits[a.id]) for a in anchors if a.id in limits]
    found = _search(vectors, anchors, negatives, same_label=False).withColumnRenamed("list_key", "positive_id")
    scores = nearest.select("anchor_id", "positive_id", F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per negative: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Anchors are the rows whose ``id`` meets ``is_anchor``.  Scores are inner products of the components
    ``floor(scale * x)``; higher ones come first, ties by smaller id.  An anchor's positives are its best ``positives`` other
    rows of the same label.  For each of them the best ``negatives`` rows of other labels are returned whose scores are
    ``window`` percent of the positive's; there may be fewer or none.

    Ids and labels are integers.  Rows with a null id, label, vector or component, or an infinite one, take no part, and vectors
    shorter than the longest end in zeros.  Of rows that repeat an id, the one with the smallest label and vector counts.  An empty
    table gives an empty result; other columns are ignored.
    """
    stored = quantise(vectors, scale, id_col, label_col, vector_col)
    anchors = stored.where(is_anchor)
    blocks = -(-anchors.count() // ANCHORS_HELD) or 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    parts = [
        materialize(_negatives_of(anchors.where(block == i), stored, positives, negatives, window), "hard-negatives") for i in range(blocks)
    ]
    return reduce(DataFrame.unionAll, parts)
