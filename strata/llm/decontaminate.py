"""Benchmark decontamination by latent semantic retrieval.

Benchmark items are searched for in all documents in three steps.  A randomised SVD of TF-IDF
passages gives every word of the items a latent vector.  Each item's vector is compared with those of
overlapping word windows of its own length in all documents, and windows with a fair cosine become candidates,
as do all copies word for word.  A candidate counts if its longest common subsequence
with the item is nearly the whole item, or, for paraphrases, most of it with the
item's answer (its last sentence) in place.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.license_scan import split_words
from strata.session import materialize

LATENT = 96  # dimensions
PASSAGE = 32  # words in a passage that the SVD is fitted on
_SLICE = 1 << 15  # words compared at a time
_BLOCK = 64  # words in which rare words are counted
_RARE_WORDS = 4  # of an item, that a match must hold
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")


@dataclass(frozen=True)
class Thresholds:
    """``cosine`` makes a candidate; then ``verbatim`` is the share of an item's words that must follow in
    order, or ``paraphrase`` together with the share ``answer`` of its answer's words."""

    cosine: float = 0.6
    verbatim: float = 0.8
    paraphrase: float = 0.6
    answer: float = 0.75


def answer_words(text: str, words: Sequence[bytes]) -> int:
    """How many words at the end of an item are its answer: the last sentence, at most half of
    the item, or its last quarter if there is no such sentence."""
    sentences = [n for s in _SENTENCE.split(text) if (n := len(split_words(s.encode())))]
    if len(sentences) > 1 and 3 <= sentences[-1] <= len(words) // 2:
        return sentences[-1]
    return max(1, -(-len(words) // 4))


class Pattern:
    """Bit-parallel longest common subsequence against one sequence of word numbers."""

    def __init__(self, words: Sequence[int]):
        self.length = len(words)
        self.places: dict[int, int] = {}
        for i, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << i
        self.words = frozenset(self.places)

    def most(self, words: Sequence[int]) -> float:
        """At least ``share``, from the distinct words alone and quicker to tell."""
        return (self.length - len(self.words) + len(self.words.intersection(words))) / self.length

    def share(self, words: Sequence[int]) -> float:
        """Length of the longest common subsequence as a share of the pattern."""
        full = rows = (1 << self.length) - 1
        for word in words:
            if hit := rows & self.places.get(word, 0):
                rows = (rows + hit | rows - hit) & full
        return (self.length - rows.bit_count()) / self.length


class PassageSearch:
    """Finds a set of benchmark items in texts."""

    def __init__(self, items: Sequence[tuple[int, str]], thresholds: Thresholds = Thresholds()):
        self.thresholds = thresholds
        self.numbers: dict[bytes, int] = {}
        self.items: list[tuple[int, list[int], int]] = []  # id, words, words of the answer
        for item, text in items:
            words = split_words((text or "").encode())
            if words:
                numbers = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
                self.items.append((item, numbers, answer_words(text, words)))
        self.weights = np.zeros(len(self.numbers) + 1)
        self.vectors = np.zeros((len(self.numbers) + 1, LATENT), np.float32)

    def word_numbers(self, text: bytes | None) -> np.ndarray:
        """Numbers of a text's words; 0 for words that no item uses."""
        words = split_words(text)
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))

    def set_vectors(self, basis: np.ndarray) -> None:
        """Latent vectors of words from an orthonormal basis of the word space."""
        self.vectors = (basis * self.weights[:, None]).astype(np.float32)
        self.patterns = [(Pattern(words), Pattern(words[-answer:])) for _, words, answer in self.items]
        queries = np.array([self.vectors[words].sum(axis=0) for _, words, _ in self.items]).reshape(-1, LATENT)
        queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
        # Each item is compared with windows of its own length, at a stride of one, two or four words.
        self.queries = queries
        lengths = np.array([len(words) for _, words, _ in self.items], dtype=int)
        strides = np.where(lengths < 8, 1, np.where(lengths < 16, 2, 4))
        spans = -(-lengths // strides) * strides
        self.windows = [(*pair, np.flatnonzero((strides == pair[0]) & (spans == pair[1]))) for pair in sorted(set(zip(strides.tolist(), spans.tolist())))]
        self.longest = int(spans.max(initial=0))
        self._index_rare_words(lengths)
        # Copies word for word are found by each item's rarest word, whatever the cosine.
        self.rarest: dict[int, list[tuple[int, int, bytes]]] = {}
        for item, (_, words, _) in enumerate(self.items):
            place = int(np.argmax(self.weights[words]))
            self.rarest.setdefault(words[place], []).append((item, place, np.array(words, np.int32).tobytes()))
        self.is_rarest = np.zeros(len(self.weights), bool)
        self.is_rarest[list(self.rarest)] = True

    def _copies(self, numbers: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(place, item)`` of each copy word for word."""
        places = np.flatnonzero(self.is_rarest[numbers])
        text = numbers.tobytes()
        for at, word in zip(places.tolist(), numbers[places].tolist()):
            for item, place, words in self.rarest[word]:
                if at >= place and text.startswith(words, 4 * (at - place)):
                    yield at - place, item

    def _index_rare_words(self, lengths: np.ndarray) -> None:
        """For each word the items that need it.

        A match holds the share ``paraphrase`` of an item's words.  Of its rarest words, as many as may be missing and a few more,
        a match therefore holds at least these few (``needed``), which rules out nearly all other places.
        """
        held = np.ceil(self.thresholds.paraphrase * lengths - 1e-9).astype(int)
        self.needed = np.clip(held, 1, _RARE_WORDS)
        uses = set()
        for item, (_, words, _) in enumerate(self.items):
            rarest = sorted(words, key=self.weights.__getitem__, reverse=True)
            uses.update((word, item) for word in rarest[: lengths[item] - held[item] + self.needed[item]])
        words, self.users = np.array(sorted(uses), dtype=int).reshape(-1, 2).T
        self.first_user = np.searchsorted(words, np.arange(len(self.weights) + 1))

    def _places_with_rare_words(self, numbers: np.ndarray) -> np.ndarray:
        """For each block of words and each item, whether a match can start in the block."""
        blocks = -(-len(numbers) // _BLOCK)
        first, uses = self.first_user[numbers], self.first_user[numbers + 1] - self.first_user[numbers]
        at = np.repeat(np.arange(len(numbers)) // _BLOCK, uses)
        user = self.users[np.arange(uses.sum()) + np.repeat(first - np.cumsum(uses) + uses, uses)]
        counts = np.bincount(at * len(self.items) + user, minlength=blocks * len(self.items)).reshape(blocks, -1)
        before = np.concatenate((np.zeros((1, len(self.items)), int), counts.cumsum(axis=0)))
        possible = np.zeros((blocks, len(self.items)), bool)
        block = np.arange(blocks)
        for _, span, items in self.windows:
            # The words that are compared reach half a window beyond it on both sides.
            start, end = np.maximum(block - -(-span // (2 * _BLOCK)), 0), np.minimum(block + 1 + -(-3 * span // (2 * _BLOCK)), blocks)
            possible[:, items] = before[np.ix_(end, items)] - before[np.ix_(start, items)] >= self.needed[items]
        return possible

    def _may_match(self, words: list[int], item: int, block: int, span: int) -> bool:
        """Whether enough of an item's words stand around a block, in any order."""
        around = words[max(0, block - span // 2) : block + _BLOCK + span + span // 2]
        return self.patterns[item][0].most(around) >= self.thresholds.paraphrase

    def _candidates(self, numbers: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """``(place, words, item, cosine)`` of each window that is close to an item or a copy of it."""
        for place, item in self._copies(numbers):
            yield place, len(self.items[item][1]), item, 1.0
        possible, words = self._places_with_rare_words(numbers), numbers.tolist()
        padded = np.zeros(len(possible) * _BLOCK + self.longest, np.int32)
        padded[: len(numbers)] = numbers
        for stride, span, items in self.windows:
            pairs = [
                pair for pair in zip(*(axis.tolist() for axis in np.nonzero(possible[:, items])))
                if self._may_match(words, items[pair[1]], pair[0] * _BLOCK, span)
            ]
            blocks, chosen = np.array(pairs, dtype=int).reshape(-1, 2).T
            for some in range(0, len(blocks), 256):
                block, item = blocks[some : some + 256], items[chosen[some : some + 256]]
                around = padded[block[:, None] * _BLOCK + np.arange(_BLOCK + span)]
                sums = self.vectors[around].reshape(len(block), -1, stride, LATENT).sum(axis=2)
                running = np.concatenate((np.zeros((len(block), 1, LATENT), np.float32), sums), axis=1).cumsum(axis=1)
                total = running[:, span // stride : -1] - running[:, : -1 - span // stride]
                norms = np.sqrt(np.einsum("bpl,bpl->bp", total, total)) + 1e-2
                cosines = np.einsum("bpl,bl->bp", total, self.queries[item]) / norms
                pairs, steps = np.nonzero(cosines >= self.thresholds.cosine)
                places = block[pairs] * _BLOCK + steps * stride
                yield from zip(places.tolist(), repeat(span), item[pairs].tolist(), cosines[pairs, steps].tolist())

    def find(self, every: Sequence[np.ndarray]) -> Iterator[tuple[int, int, float, float, float]]:
        """``(text number, item id, cosine, common share, answer share)`` for each item found in each text, given by its word numbers."""
        if not self.items:
            return
        ends = list(accumulate(map(len, every)))
        words = np.concatenate(every) if every else np.zeros(0, np.int32)
        size = max(_SLICE, 4 * self.longest)
        done: set[tuple[int, int]] = set()
        for base in range(0, len(words), size):
            before = max(0, base - self.longest)
            part = words[before : base + size + 3 * self.longest]
            around = part.tolist()
            for place, window, item, cosine in self._candidates(part):
                place += before
                if not base <= place < base + size:
                    continue
                # A window may reach into the next text; each text is checked for itself.
                first = bisect_right(ends, place)
                last = bisect_right(ends, min(place + window, len(words)) - 1)
                for text in range(first, last + 1):
                    if (text, item) in done or not len(every[text]):
                        continue
                    start = ends[text] - len(every[text])
                    near = around[max(start, place - window // 2) - before : min(ends[text], place + window + window // 2) - before]
                    whole, answer = self.patterns[item]
                    most = whole.most(near)
                    if most < self.thresholds.paraphrase or most < self.thresholds.verbatim and answer.most(near) < self.thresholds.answer:
                        continue
                    common = whole.share(near)
                    if common < self.thresholds.paraphrase:
                        continue
                    answered = answer.share(near)
                    if common >= self.thresholds.verbatim or answered >= self.thresholds.answer:
                        done.add((text, item))
                        yield text, self.items[item][0], cosine, common, answered


def _numbered(texts: DataFrame, search: PassageSearch) -> DataFrame:
    """``id`` and ``numbers`` of every text: its word numbers, filled up with 0 to whole passages."""
    shared = texts.sparkSession.sparkContext.broadcast(search)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                numbers = shared.value.word_numbers(text.as_py())
                found.append(numbers.tobytes() + bytes(4 * (-len(numbers) % PASSAGE)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "numbers"])

    id_type = texts.schema["id"].dataType.simpleString()
    return materialize(texts.select("id", "text").mapInArrow(run, f"id {id_type}, numbers binary"), "word-numbers")


def _inverse_frequencies(numbered: DataFrame, words: int) -> np.ndarray:
    """log(documents / documents with the word), counted over all texts; 0 for words that no item uses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, here = np.zeros(words, np.int64), np.zeros(words, bool)
        for batch in batches:
            for numbers in batch.column(0):
                here[:] = False
                here[np.frombuffer(numbers.as_py(), np.int32)] = True
                counts += here
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(words)), pa.array(counts)], ["word", "n"])

    counts = np.zeros(words)
    for word, n in numbered.select("numbers").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    weights = np.log((numbered.count() + 1) / (counts + 1))
    weights[0] = 0
    return weights


def _sum_row(total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["part"])


def _add_product(out: np.ndarray, rows: np.ndarray, scaled: np.ndarray) -> None:
    """Add to each word's row of ``out`` the sums of ``scaled`` over the passages (``rows``) that the word is in."""
    for start in range(0, len(rows), 256):
        part = rows[start : start + 256]
        passages, places = np.nonzero(part)
        if not len(passages):
            continue
        words = part[passages, places]
        starts = np.flatnonzero(np.diff(passages, prepend=-1))
        sums = np.zeros((len(part), scaled.shape[1]), scaled.dtype)
        sums[passages[starts]] = np.add.reduceat(scaled[words], starts)
        # Short integers are sorted without comparisons.
        order = np.argsort(words.astype(np.uint16) if len(out) <= 1 << 16 else words, kind="stable")
        words = words[order]
        starts = np.flatnonzero(np.diff(words, prepend=-1))
        out[words[starts]] += np.add.reduceat(sums[passages[order]], starts)


def _latent_basis(numbered: DataFrame, search: PassageSearch, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix by randomised subspace iteration.

    Fitted on all passages of all texts and on the items, which weigh as much in all.
    Every task multiplies its own passages; only sums of the size of the basis meet.
    """
    context = numbered.sparkSession.sparkContext
    weights = search.weights[:, None].astype(np.float32)
    shape = (len(weights), LATENT)
    if len(weights) < LATENT:  # fewer words than dimensions: the whole space
        return np.eye(*shape)
    longest = max(len(words) for _, words, _ in search.items)
    items = np.zeros((len(search.items), longest), np.int32)
    for row, (_, words, _) in zip(items, search.items):
        row[: len(words)] = words
    count = numbered.agg(F.sum(F.octet_length("numbers") / (4 * PASSAGE))).first()[0] or 0
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=shape))[0]
    for _ in range(rounds):
        scaled = (basis * weights).astype(np.float32)
        sent = context.broadcast(scaled)

        def multiply(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                rows = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32).reshape(-1, PASSAGE)
                _add_product(total, rows, sent.value)
            yield _sum_row(total)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for part in batch.column(0):
                    total += np.frombuffer(part.as_py(), np.float32).reshape(shape)
            yield _sum_row(total)

        total = np.zeros(shape)
        _add_product(total, items, scaled)
        total *= max(1.0, count / len(items))
        parts = numbered.select("numbers").mapInArrow(multiply, "part binary").repartition(8).mapInArrow(add, "part binary")
        for row in parts.collect():
            total += np.frombuffer(row.part, np.float32).reshape(shape)
        basis = np.linalg.qr(total * weights)[0]
    return basis


def build_search(
    docs: DataFrame, benchmark: DataFrame, thresholds: Thresholds = Thresholds(), id_col: str = "doc_id", text_col: str = "text", items_at_once: int = 500
) -> Iterator[tuple[PassageSearch, DataFrame]]:
    """Searches that together cover all items, at most ``items_at_once`` each, with the numbered words of all texts.

    ``benchmark`` has ``item_id`` and ``text``; items without words are skipped.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = benchmark.select("item_id", "text").toLocalIterator()
    while True:
        block = [(r.item_id, r.text or "") for r in islice(rows, items_at_once)]
        if not block:
            return
        search = PassageSearch(block, thresholds)
        if search.items:
            numbered = _numbered(texts, search)
            search.weights = _inverse_frequencies(numbered, len(search.weights))
            search.set_vectors(_latent_basis(numbered, search))
            yield search, numbered


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    ``cosine`` of the window found, ``common``: share of the item's words in order, ``answer``: the same for
    its answer.  Null and empty texts have no matches; an empty benchmark gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"{id_col} {id_type}, item_id {item_type}, cosine double, common double, answer double"
    found = docs.sparkSession.createDataFrame([], schema)
    for search, numbered in build_search(docs, benchmark, id_col=id_col, text_col=text_col):
        shared = docs.sparkSession.sparkContext.broadcast(search)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(shared.value.find([np.frombuffer(numbers.as_py(), np.int32) for numbers in batch.column(1)]))
                ids = batch.column(0).take(pa.array([h[0] for h in hits], pa.int64()))
                columns = [pa.array([h[i] for h in hits], pa.int64() if i == 1 else pa.float64()) for i in range(1, 5)]
                yield pa.RecordBatch.from_arrays([ids, *columns], [id_col, "item_id", "cosine", "common", "answer"])

        found = found.unionByName(numbered.mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item."""
    place = docs.columns.index(text_col)
    kept = docs
    for search, _ in build_search(docs, benchmark, id_col=id_col, text_col=text_col):
        shared = docs.sparkSession.sparkContext.broadcast(search)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                texts = batch.column(place).cast(pa.binary())
                clean[[hit[0] for hit in shared.value.find([shared.value.word_numbers(text.as_py()) for text in texts])]] = False
                yield batch.filter(pa.array(clean))

        kept = kept.mapInArrow(run, docs.schema)
    return kept
