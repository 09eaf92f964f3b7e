"""Packs tokenised documents into training sequences of a fixed capacity.

Documents are cut into pieces no longer than a sequence.  Which pieces share a
sequence depends only on how many there are of each length, so the plan is made from that histogram,
whose size is the capacity whatever the corpus holds.  The longest pieces come first.  An index of the
sums of one, two and three available lengths tells which combination fills the gap behind a piece
exactly, and the combination is used as often as the counts allow.  Where none does, the longest
piece that fits goes in and the rest of the gap is looked up again.  The pieces then find their
places by their rank among those of equal length.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.token_counts import load_tokenizer
from strata.session import materialize

# How the vocabulary's tokenizer splits texts before it merges bytes.
_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LATIN = r"\t\n\r -~\u00a0-\u024f\u2010-\u2027\u20ac"


class TokenIds:
    """Token ids of whole texts, as ``tokenizers`` gives them without added special tokens.

    Texts in Latin script are encoded by ``tiktoken`` from the same vocabulary, several times as fast; the rest, whose
    characters the libraries may class differently, and texts with special tokens go to ``tokenizers`` itself.
    Broadcast it: a worker loads the libraries on first use and keeps them between tasks.
    """

    def __init__(self, tokenizer_json: str, ranks: bytes):
        self._sources = tokenizer_json, ranks

    def __reduce__(self):
        return TokenIds, self._sources

    @cached_property
    def _tokenizer(self):
        return load_tokenizer(self._sources[0])

    @cached_property
    def _needs_tokenizer(self):
        special = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        return re.compile("|".join([f"[^{_LATIN}]", *special])).search

    @cached_property
    def _encode_latin(self):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self._sources[1].splitlines())}
        return tiktoken.Encoding("latin", pat_str=_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy

    def encode(self, text: str) -> np.ndarray:
        if self._needs_tokenizer(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return self._encode_latin(text).astype("<u4", copy=False)


class LengthIndex:
    """How many pieces of each length are left, and which sums of up to three lengths they can form."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        self._pairs = np.zeros(2 * capacity + 1, dtype=np.int64)
        self._triples = np.zeros(3 * capacity + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n
            self._pairs[length : length + capacity + 1] += self.left > 0
            self._triples[length : length + len(self._pairs)] += self._pairs

    def take(self, pieces: Counter[int], times: int) -> None:
        """Use up a combination of lengths ``times`` times."""
        for length, n in pieces.items():
            self.left[length] -= n * times
            if not self.left[length]:
                self._triples[length : length + len(self._pairs)] -= self._pairs
                self._pairs[length : length + len(self.left)] -= self.left > 0
                self._pairs[2 * length] -= 1

    def enough(self, pieces: Counter[int]) -> bool:
        return all(self.left[length] >= n for length, n in pieces.items())

    def _two(self, gap: int, used: Counter[int]) -> tuple[int, ...]:
        if gap > 1 and self._pairs[gap]:
            shorter = np.arange(1, gap // 2 + 1)
            for short in shorter[(self.left[shorter] > 0) & (self.left[gap - shorter] > 0)].tolist():
                if self.enough(used + Counter((gap - short, short))):
                    return gap - short, short
        return ()

    def complement(self, gap: int, used: Counter[int]) -> tuple[int, ...]:
        """Up to three lengths that fill ``gap`` exactly beside those ``used``, long ones first; empty if none do."""
        if self.left[gap] > used[gap]:
            return (gap,)
        if found := self._two(gap, used):
            return found
        if gap > 2 and self._triples[gap]:
            longest = np.arange(gap - 2, 0, -1)
            for length in longest[(self.left[longest] > 0) & (self._pairs[gap - longest] > 0)].tolist():
                with_it = used + Counter((length,))
                if self.enough(with_it) and (found := self._two(gap - length, with_it)):
                    return (length, *found)
        return ()

    def longest_fitting(self, gap: int, used: Counter[int]) -> int:
        """The longest piece left that fits into ``gap``, 0 if none does."""
        for length in np.flatnonzero(self.left[1 : gap + 1])[::-1].tolist():
            if self.left[length + 1] > used[length + 1]:
                return length + 1
        return 0


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as ``(lengths of their pieces, how many such sequences)``, given the number of pieces of each length."""
    index, plan = LengthIndex(counts, capacity), []
    for longest in range(capacity, 0, -1):
        while index.left[longest]:
            pieces, gap = [longest], capacity - longest
            used = Counter(pieces)
            while gap:
                more = index.complement(gap, used) or (index.longest_fitting(gap, used),)
                if not more[0]:
                    break
                pieces += more
                used.update(more)
                gap -= sum(more)
            times = min(int(index.left[length]) // n for length, n in used.items())
            index.take(used, times)
            plan.append((tuple(pieces), times))
    return plan


class Places:
    """Where the pieces of each length go: runs of ranks that share a slot in consecutive sequences."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        runs: dict[int, list[tuple[int, int, int, int]]] = {}
        placed: Counter[int] = Counter()
        sequence = 0
        for pieces, times in plan:
            offset = 0
            for slot, length in enumerate(pieces):
                runs.setdefault(length, []).append((placed[length], sequence, offset, slot))
                placed[length] += times
                offset += length
            sequence += times
        self.sequences = sequence
        self._runs = {length: np.array(found, dtype=np.int64).T for length, found in runs.items()}

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Rows ``sequence_id``, ``offset`` and ``slot`` of pieces given by length and rank."""
        found = np.empty((3, len(lengths)), dtype=np.int64)
        for length in np.unique(lengths).tolist():
            here = lengths == length
            first, sequence, offset, slot = self._runs[length]
            run = np.searchsorted(first, ranks[here], side="right") - 1
            found[:, here] = sequence[run] + ranks[here] - first[run], offset[run], slot[run]
        return found


def cut_pieces(docs: DataFrame, tokens: TokenIds, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces of every document, numbered by length within the task that cut them (``task``, ``rank``)."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = Counter(), TaskContext.get().partitionId()
        for batch in batches:
            source, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(shared.value.encode(text.as_py() or ""), np.uint32(end_id))
                total = len(ids)
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = stop - capacity if piece else 0
                    length = stop - start
                    source.append(i)
                    rows.append((piece, start, length, zlib.crc32(ids[start:stop]), task, seen[length]))
                    seen[length] += 1
            columns = np.array(rows, dtype=np.int64).reshape(-1, 6).T
            ids_of = batch.column(0).take(pa.array(source, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids_of, *map(pa.array, columns)], ["id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, piece bigint, start bigint, length bigint, ids_crc32 bigint, task bigint, rank bigint"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, ranks_file: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``id_col``, ``piece`` (from 0), ``start`` (tokens of its document before it), ``length``,
    ``ids_crc32`` (of its token ids as little-endian 32-bit integers), ``sequence_id``, ``offset`` (tokens before
    it in the sequence) and ``slot`` (pieces before it in the sequence).

    ``tokenizer_file`` is a byte-level vocabulary as a ``tokenizers`` JSON file, ``ranks_file`` the same vocabulary for ``tiktoken``.
    A document is its text's tokens and ``end_id``.  One longer than ``capacity`` is cut into full pieces
    behind a first one that takes the remainder.  A null or empty text is ``end_id`` alone.  Rows that
    repeat an id are packed each by itself, an empty table gives an empty result, and other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as vocabulary, open(ranks_file, "rb") as ranks:
        tokens = TokenIds(vocabulary.read(), ranks.read())
    pieces = materialize(cut_pieces(docs, tokens, capacity, end_id, id_col, text_col), "pieces")
    # Ranks count within a task; each task's pieces of a length come after those of the tasks before it.
    tally = materialize(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = tally.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    histogram = {r.length: r.n for r in tally.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(Places(plan_sequences(histogram, capacity)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.value.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            columns = [*batch.columns[:5], *map(pa.array, found)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "slot"])

    ranked = pieces.join(first, ["task", "length"]).select(
        "id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", (F.col("rank") + F.col("first")).alias("rank")
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint, slot bigint"
    return ranked.mapInArrow(run, schema).withColumnRenamed("id", id_col)
