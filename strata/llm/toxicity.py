"""Toxicity scores from a lexicon learned on labelled documents.

Texts are first restored: disguised words are decoded by a noisy channel
(``deobfuscate``), so that a lexicon of plain word forms suffices.  The lexicon is
learned greedily.  Word forms (whole words, beginnings and ends) are picked one after another by how many
toxic documents they explain that no earlier form did, less those clean documents
that also use them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.deobfuscate import Restorer, trigram_costs
from strata.session import materialize

FOLDS = 5
TRAINING_DOCUMENTS = 20_000
_EDGES = ".,;:!?\"'()[]{}<>|*#%&$-_=~"
_CACHED_WORDS = 400_000
_NOTHING: frozenset[str] = frozenset()


def held_out(id_col: Column) -> Column:
    """True for the fifth of all ids whose labels are never learned from."""
    return F.crc32(id_col.cast("string").cast("binary")) % FOLDS == 0


def word_forms(word: str) -> list[str]:
    """The word, and its beginnings (``^``) and ends (``$``) of four to seven characters."""
    if len(word) < 3:
        return []
    parts = range(4, min(8, len(word)))
    return [word, *("^" + word[:n] for n in parts), *(word[-n:] + "$" for n in parts)]


class FormLookup(dict):
    """Per white-space-free word: those of its restored forms that ``wanted`` holds (all if None)."""

    def __init__(self, restorer: Restorer, wanted: Iterable[str] | None = None):
        self.restorer, self.wanted = restorer, None if wanted is None else frozenset(wanted)

    def __missing__(self, word: str) -> frozenset[str]:
        forms = {f for part in self.restorer.word(word).split() for f in word_forms(part.strip(_EDGES))}
        found = frozenset(forms if self.wanted is None else forms & self.wanted) or _NOTHING
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = found
        return found

    def of(self, text: str) -> set[str]:
        """Forms of the whole restored text."""
        text = text.lower()
        found: set[str] = set().union(*set(map(self.__getitem__, text.split())))
        for reading in self.restorer.spaced(text):
            found.update(*map(self.__getitem__, reading.split()))
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """Weights: the share of documents with a form that are toxic; ``rest``: the share without any."""

    costs: np.ndarray
    weights: dict[str, float]
    rest: float

    def scorer(self) -> FormLookup:
        return FormLookup(Restorer(self.costs), self.weights)

    def score(self, found: Iterable[str]) -> float:
        clean = 1.0 - self.rest
        for form in found:
            clean *= 1.0 - self.weights[form]
        return 1.0 - clean


def _shingle_minima(text: str) -> list[int]:
    """Three min-hashes of the four-word shingles: near copies share one almost surely."""
    words = text.lower().split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    return [min(xxhash.xxh64_intdigest(s, seed) >> 1 for s in shingles) for seed in (1, 2, 3)]


def _distinct(rows: Iterable[tuple[int, list[int]]]) -> list[int]:
    """Ids without those that are near copies of an earlier one."""
    seen: set[int] = set()
    chosen = []
    for number, minima in rows:
        if seen.isdisjoint(minima):
            chosen.append(number)
        seen.update(minima)
    return chosen


def choose_forms(toxic: dict[str, set[int]], clean: dict[str, int], documents: int) -> dict[str, float]:
    """Greedy cover: forms with their weights.

    ``toxic``: form to the toxic documents that use it, of ``documents`` in all; ``clean``: form to
    the number of clean ones.  Three rounds: each new round looks for further forms as if nothing were explained,
    leaving out forms that share documents with a chosen one only because they are part of the same words.
    """
    least = max(3, documents // 200)
    weights: dict[str, float] = {}
    for _ in range(3):
        explained: set[int] = set()
        # Ties go to the longest form, the most specific one.
        queue = [(5 * clean.get(f, 0) - len(d), -len(f), f) for f, d in toxic.items() if not _overlaps(f, weights)]
        heapify(queue)
        while queue:
            rank, length, form = heappop(queue)
            gain = len(toxic[form] - explained) - 5 * clean.get(form, 0)
            if gain < least:
                continue
            if -gain > rank:
                heappush(queue, (-gain, length, form))
                continue
            explained |= toxic[form]
            n = len(toxic[form])
            weights[form] = n / (n + clean.get(form, 0) + 1)
    return weights


def _overlaps(form: str, chosen: Iterable[str]) -> bool:
    plain = form.strip("^$")
    return any(plain in c or c.strip("^$") in plain for c in chosen)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training_documents: int = TRAINING_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Learn from at most ``training_documents`` labelled documents, chosen by a hash of their id.

    Labels of the held-out fold and null labels are not used.  The character model counts all texts.
    Without any toxic example every text scores 0.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    costs = trigram_costs(texts.select(F.col("text").cast("binary").alias("text")))
    usable = labels.where(~held_out(F.col(id_col)) & F.col(label_col).isNotNull())
    usable = usable.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(training_documents)
    sample = materialize(texts.join(F.broadcast(chosen), "id").repartition(32, "id"), "labelled-texts")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms = FormLookup(Restorer(costs))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            arrays = [batch.column(0), pa.array(map(_shingle_minima, texts), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array([list(forms.of(t)) for t in texts], pa.list_(pa.string()))], ["id", "minima", "forms"])

    toxic = sample.where("toxic").select("id", "text")
    toxic = materialize(toxic.mapInArrow(describe, f"id {id_type}, minima array<bigint>, forms array<string>"), "toxic-forms")
    distinct = _distinct(toxic.select("id", "minima").orderBy("id").collect())
    if not distinct:
        return ToxicityModel(costs, {}, 0.0)
    once = F.broadcast(spark.createDataFrame([(i,) for i in distinct], f"id {id_type}"))
    used = toxic.join(once, "id", "left_semi").select("id", F.explode("forms").alias("form"))
    least = max(3, len(distinct) // 200)
    candidates = [r.form for r in used.groupBy("form").count().where(F.col("count") >= least).collect()]
    wanted = spark.sparkContext.broadcast((costs, candidates))

    def count_clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms, counts = FormLookup(Restorer(wanted.value[0]), wanted.value[1]), defaultdict(int)
        for batch in batches:
            for text in batch.column(0):
                for form in forms.of(text.as_py()):
                    counts[form] += 1
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["form", "n"])

    clean_rows = sample.where("not toxic").select("text").mapInArrow(count_clean, "form string, n bigint")
    clean = {form: n for form, n in clean_rows.groupBy("form").agg(F.sum("n")).collect()}
    documents: dict[str, set[int]] = defaultdict(set)
    kept = {f for f in candidates if clean.get(f, 0) == 0 or clean[f] * 5 < len(distinct)}
    numbers = {number: i for i, number in enumerate(distinct)}
    pairs = used.join(F.broadcast(spark.createDataFrame([(f,) for f in kept], "form string")), "form", "left_semi")
    for form, ids in pairs.groupBy("form").agg(F.collect_list("id")).collect():
        documents[form] = {numbers[i] for i in ids}
    weights = choose_forms(documents, clean, len(distinct))
    missed = len(distinct) - len(set().union(*(documents[f] for f in weights)))
    return ToxicityModel(costs, weights, missed / (missed + sample.count() + 1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` per input row, from the whole text alone; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms = shared.value.scorer()
        for batch in batches:
            scores = [shared.value.score(forms.of(text.as_py() or "")) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms = shared.value.scorer()
        for batch in batches:
            kept = [shared.value.score(forms.of(text.as_py() or "")) < threshold for text in batch.column(place)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
