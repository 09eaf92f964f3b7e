"""Mixing documents to target domain weights with soft memberships.

A naive Bayes classifier, trained on documents whose domain is known, gives every document
its share in each domain.  A nonnegative rate per document, the expected number of its
copies, is then fitted so that the expected tokens per domain meet the targets: a
least-squares problem solved by projected gradient steps.  The gradient has one number per domain; each step is one
distributed sum, and every task derives its rates from the list of steps, so no state is kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize

TRAINING_DOCUMENTS = 10_000
MODEL_WORDS = 30_000
_BLOCK = 64  # words that share one posterior


@dataclass(frozen=True)
class Mixture:
    """A domain classifier and the gradient steps fitted so far."""

    domains: tuple[str, ...]
    words: dict[bytes, int]
    evidence: np.ndarray  # log-likelihood per word and domain; row 0: unknown words
    prior: np.ndarray
    least_rate: float = 0.0
    steps: tuple[tuple[float, ...], ...] = ()

    def membership(self, text: bytes | None) -> tuple[int, np.ndarray]:
        """Tokens (words) of a text, and its share in each domain: the mean posterior of its blocks of words."""
        words = (text or b"").lower().split()
        if not words:
            return 0, self.prior
        numbers = np.fromiter(map(self.words.get, words, repeat(0)), np.int32, len(words))
        starts = np.arange(0, len(words), _BLOCK)
        logits = np.add.reduceat(self.evidence[numbers], starts, axis=0) + np.log(self.prior)
        posterior = np.exp(logits - logits.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        return len(words), np.average(posterior, axis=0, weights=np.diff(np.append(starts, len(words))))

    def rates(self, shares: np.ndarray) -> np.ndarray:
        """Rates of documents (rows of ``shares``) after all steps, from 1 each."""
        rates = np.ones(len(shares))
        for step in self.steps:
            rates = np.maximum(self.least_rate, rates + shares @ np.array(step))
        return rates


def _draw(text: bytes | None) -> float:
    """A fixed number in [0, 1) per text that rounds its rate up or down."""
    return (xxhash.xxh64_intdigest(text or b"", seed=7) >> 11) / (1 << 53)


def learn_domains(labelled: DataFrame, domains: Sequence[str], least_rate: float = 0.0) -> Mixture:
    """Train on a table ``id``, ``text``, ``domain``; at most ``TRAINING_DOCUMENTS`` rows, chosen by a hash of the id.

    Rows of other domains and null domains are not used.
    """
    known = labelled.where(F.col("domain").isin(*domains))
    chosen = known.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
    sample = known.join(F.broadcast(chosen), "id", "left_semi").select("domain", F.col("text").cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[bytes]] = {d: Counter() for d in domains}
        for batch in batches:
            for domain, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[domain].update((text.as_py() or b"").lower().split())
        rows = [(d, w, n) for d, words in counts.items() for w, n in words.items() if n > 1]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, [pa.string(), pa.binary(), pa.int64()])), ["domain", "word", "n"])

    counted = sample.mapInArrow(run, "domain string, word binary, n bigint")
    wide = counted.groupBy("word").agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col("domain") == d, F.col("n")).otherwise(0)) for d in domains])
    rows = wide.orderBy(F.desc("n"), "word").limit(MODEL_WORDS).collect()
    counts = np.array([row[2:] for row in rows], dtype=float).reshape(-1, len(domains)) + 0.5
    totals = counts.sum(axis=0)
    evidence = np.vstack([np.zeros(len(domains)), np.log(counts / totals)]) if rows else np.zeros((1, len(domains)))
    return Mixture(tuple(domains), {bytes(row.word): i for i, row in enumerate(rows, 1)}, evidence, totals / totals.sum() if rows else np.full(len(domains), 1 / len(domains)), least_rate)


def memberships(docs: DataFrame, model: Mixture, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``tokens``, ``shares`` (one per domain) and the rounding ``draw`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [shared.value.membership(text) for text in texts]
            columns = [pa.array([t for t, _ in found], pa.int64()), pa.array([s for _, s in found], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(map(_draw, texts), pa.float64())], ["id", "tokens", "shares", "draw"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"id {id_type}, tokens bigint, shares array<double>, draw double")


def _sums(members: DataFrame, model: Mixture, missing: np.ndarray | None = None) -> np.ndarray:
    """Expected tokens per domain at the current rates; with ``missing``, the tokens that each domain lacks,
    the curvature over the documents that are free to move."""
    size = len(model.domains)
    model = replace(model, words={}, evidence=model.evidence[:1])  # the rates need no words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size if missing is None else (size, size))
        for batch in batches:
            if batch.num_rows:
                length = batch.column(0).to_numpy(zero_copy_only=False).astype(float)
                shares = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                rates = model.rates(shares)
                if missing is None:
                    total += (length * rates) @ shares
                else:
                    # A document at the least rate is held there only if its gradient points below.
                    free = (rates > model.least_rate) | (shares @ missing > 0)
                    total += (shares[free] * length[free, None]).T @ shares[free]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["part", "value"])

    rows = members.select("tokens", "shares").mapInArrow(run, "part bigint, value double").groupBy("part").agg(F.sum("value")).collect()
    values = np.zeros(size if missing is None else size * size)
    for part, value in rows:
        values[part] = value
    return values if missing is None else values.reshape(size, size)


def fit_rates(members: DataFrame, model: Mixture, targets: Mapping[str, float], total: float | None = None, most_steps: int = 40) -> Mixture:
    """Fit the rates to the target weights of the domains.

    ``total`` is the number of tokens wanted; by default the smallest at which no domain has to shrink.
    Stops when every domain is within a millionth of the total or steps no longer help, as
    when the least rate keeps the targets out of reach; the rates are then the closest found.
    """
    weights = np.array([targets[d] for d in model.domains], dtype=float)
    weights /= weights.sum()
    tokens = _sums(members, model)
    if not tokens.any():
        return model
    total = total or float(np.max(np.divide(tokens, weights, out=np.zeros_like(tokens), where=weights > 0)))
    missing, step, scale = weights * total - tokens, None, 1.0
    for _ in range(most_steps):
        if np.abs(missing).max() <= 1e-6 * total:
            break
        if step is None:
            # A gradient step, scaled by the curvature so that it would be exact without the bound.
            curve = _sums(members, model, missing)
            step = np.linalg.lstsq(curve + 1e-9 * np.trace(curve) * np.eye(len(curve)), missing, rcond=None)[0]
        trial = replace(model, steps=(*model.steps, tuple((scale * step).tolist())))
        left = weights * total - _sums(members, trial)
        if np.linalg.norm(left) < 0.99 * np.linalg.norm(missing):
            model, missing, step, scale = trial, left, None, min(1.0, 2 * scale)
        elif scale > 0.1:
            scale /= 2
        else:
            break
    return model


def mixing_rates(
    docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], total: float | None = None, least_rate: float = 0.0,
    id_col: str = "doc_id", text_col: str = "text",
) -> tuple[DataFrame, Mixture]:
    """Per row: id, ``tokens``, ``shares``, ``rate`` and ``copies``, the rate rounded up or down at random; and the fitted model.

    Null and empty texts have no tokens and the classifier's prior as shares.
    """
    model = learn_domains(labelled, sorted(targets), least_rate)
    members = materialize(memberships(docs, model, id_col, text_col), "memberships")
    model = fit_rates(members, model, targets, total)

    fitted = replace(model, words={}, evidence=model.evidence[:1])  # the rates need no words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(model.domains))
            rates = fitted.rates(shares)
            copies = np.floor(rates + batch.column(3).to_numpy()).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(rates), pa.array(copies)], [id_col, "tokens", "shares", "rate", "copies"])

    id_type = members.schema["id"].dataType.simpleString()
    return members.mapInArrow(run, f"{id_col} {id_type}, tokens bigint, shares array<double>, rate double, copies bigint"), model


def apply_rates(docs: DataFrame, model: Mixture, text_col: str = "text") -> DataFrame:
    """``docs`` with every row repeated as often as its rate says."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).cast(pa.binary()).to_pylist()
            if texts:
                shares = np.array([shared.value.membership(text)[1] for text in texts])
                copies = np.floor(shared.value.rates(shares) + np.array(list(map(_draw, texts)))).astype(np.int64)
                # In parts, as many copies of long texts would not fit one batch.
                order = np.repeat(np.arange(len(texts)), copies)
                for start in range(0, len(order), len(texts)):
                    yield batch.take(pa.array(order[start : start + len(texts)]))

    return docs.mapInArrow(run, docs.schema)
