"""Token counts by a two-tier lookup of pre-token lengths.

Tokenizers of this kind drop white space and encode every white-space-separated piece by
itself, so a text's token count is the sum over its pieces.  The lengths of the
corpus' most frequent pieces are broadcast as one compact table; the rest are
encoded once per Python worker and cached.  Pieces are never shuffled; only each
partition's most frequent ones travel, to build the table.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize

FREQUENT_PIECES = 50_000
CACHE_BYTES = 80 << 20  # of encoded pieces that a worker keeps
_OVERHEAD = 120  # bytes of a cached piece besides its text


def load_tokenizer(tokenizer_json: str):
    """A tokenizer of the ``tokenizers`` library that uses one thread, as Spark runs a task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json)


class PieceLengths(dict):
    """Token count per piece (UTF-8 bytes without white space), encoded on first use."""

    def __init__(self, tokenizer_json: str, frequent: dict[bytes, int] | None = None, most_bytes: int = CACHE_BYTES):
        super().__init__(frequent or {})
        self._frequent, self._most, self._held = frequent or {}, most_bytes, 0
        self._encode = load_tokenizer(tokenizer_json).encode

    def __missing__(self, piece: bytes) -> int:
        text = piece.decode()
        if len(text) > 1 and text[:-1].lower().isalpha() and text[-1] in ".,;:!?":
            # The vocabulary's split rule ends a run of lower-cased letters before punctuation.
            stem = text[:-1].encode()
            length = self[stem.lower()] + self[piece[-1:]]
        elif text.isalpha() and (folded := piece.lower()) != piece:
            length = self[folded]
        else:
            length = len(self._encode(text, add_special_tokens=False))
        self._held += len(piece) + _OVERHEAD
        if self._held > self._most:
            self.clear()
            self.update(self._frequent)
            self._held = len(piece) + _OVERHEAD
        self[piece] = length
        return length


class _Table:
    """What is broadcast: a worker builds its cache on first use and keeps it between tasks."""

    def __init__(self, tokenizer_json: str, frequent: dict[bytes, int]):
        self._parts = (tokenizer_json, frequent)
        self._lengths: PieceLengths | None = None

    def lengths(self) -> PieceLengths:
        if self._lengths is None:
            self._lengths = PieceLengths(*self._parts)
        return self._lengths


def frequent_pieces(texts: DataFrame, most: int = FREQUENT_PIECES) -> list[bytes]:
    """The most frequent pieces of a column ``text`` of UTF-8 bytes, at most ``most``.

    Every text is counted.  Each partition sends its ``most`` most frequent pieces, so the counts
    of rarer ones are lower bounds; they only decide which lengths are known beforehand.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update((text.as_py() or b"").split())
            if len(seen) > 8 * most:
                seen = Counter(dict(seen.most_common(4 * most)))
        top = [(piece, n) for piece, n in seen.most_common(most) if n > 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"]
        )

    counted = materialize(texts.select("text").mapInArrow(run, "piece binary, n bigint").groupBy("piece").agg(F.sum("n").alias("n")), "pieces")
    # How many pieces have each order of magnitude of counts, in steps of about a tenth.
    magnitude = F.floor(F.log2("n") * 8)
    sizes = counted.groupBy(magnitude.alias("magnitude")).count().orderBy(F.desc("magnitude")).collect()
    fitting = [r.magnitude for r, total in zip(sizes, accumulate(r["count"] for r in sizes)) if total <= most]
    return [bytes(r.piece) for r in counted.where(magnitude >= fitting[-1]).select("piece").collect()] if fitting else []


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that lower-cases, drops white space and
    splits letters from punctuation.  Counts equal the library's for the whole text
    without added special tokens.  A null text counts as empty; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    lengths = PieceLengths(tokenizer_json)
    frequent = {piece: lengths[piece] for piece in frequent_pieces(texts)}
    shared = docs.sparkSession.sparkContext.broadcast(_Table(tokenizer_json, frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.lengths()
        for batch in batches:
            sizes, tokens = [], []
            for text in batch.column(1):
                value = text.as_py()
                sizes.append(len(value))
                tokens.append(sum(map(known.__getitem__, value.split())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    counted = texts.mapInArrow(run, f"id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

