"""Near-duplicate detection by SimHash fingerprints.

Each text becomes a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in few bits are linked, and linked texts form a component.

Links are found through segment popcounts.  A fingerprint is embedded as the number
of set bits in each of its 2-bit segments.  The Manhattan distance of two such count
vectors never exceeds the fingerprints' bit distance, so a range join on the
count grid finds every link: within distance ``d``, at most ``d`` groups of grid
coordinates can differ, so some choice of the remaining groups is equal on both sides and serves as
the join key.  Candidates must pass the Manhattan bound, then the exact bit distance.
Fingerprints are made distinct first, which keeps copies out of the join and bounds the links
of a fingerprint by the number of bit patterns around it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.session import materialize

HASH_SEED = 42
BITS = 64
_LOW_BITS = 0x5555555555555555  # the lower bit of each 2-bit segment
_LANES = np.uint64(0x0101010101010101)
_CHUNK = 255 * 257  # shingles at a time; 255 sums fit a byte


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set, lowest bit first."""
    padded = np.zeros(-(-len(hashes) // 255) * 255, dtype=np.uint64)
    padded[: len(hashes)] = hashes
    rows = padded.reshape(-1, 255)
    counts = np.empty((8, 8), dtype=np.int64)
    for shift in range(8):
        # Eight bits are counted at once, each in its own byte of the sums.
        sums = ((rows >> np.uint64(shift)) & _LANES).sum(axis=1, dtype=np.uint64)
        counts[:, shift] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(-1)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text, unsigned.

    A-Z are lower-cased and words are split at ASCII white space.  Shingles count as
    often as they occur; a text with fewer words is one shingle, one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, _CHUNK):
        part = words[start : start + _CHUNK + shingle_words - 1]
        if total == 1:
            shingles: Iterator[bytes] = iter([b" ".join(part)])
        else:
            shingles = map(b" ".join, zip(*[part[i:] for i in range(shingle_words)]))
        counts += _set_bits(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64))
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` per row; the fingerprint is a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_signed(fingerprint(text.as_py(), shingle_words)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, "id bigint, fingerprint bigint")


def _segment_counts(value: Column) -> Column:
    """Set bits per 2-bit segment in unary (00, 01 or 11), so that the Manhattan distance is a bit distance."""
    low, high = value.bitwiseAND(F.lit(_LOW_BITS)), F.shiftrightunsigned(value, 1).bitwiseAND(F.lit(_LOW_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _grid_keys(max_distance: int) -> list[int]:
    """Masks that keep all but ``max_distance`` of the groups of grid coordinates."""
    groups = max(2 * max_distance, max_distance + 1)
    masks = [0] * groups
    for segment in range(BITS // 2):
        masks[segment * groups // (BITS // 2)] |= 3 << 2 * segment
    return [_signed(sum(kept)) for kept in combinations(masks, groups - max_distance)]


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct fingerprints that differ in 1 to ``max_distance`` bits."""
    counts = _segment_counts(F.col("fingerprint"))
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("counts").bitwiseAND(F.lit(mask)).alias("cell")) for i, mask in enumerate(_grid_keys(max_distance))])
    cells = distinct.select("fingerprint", counts.alias("counts")).select("fingerprint", "counts", F.explode(keys).alias("key"))
    cells = cells.select("fingerprint", "counts", "key.part", "key.cell")
    left, right = cells.alias("l"), cells.alias("r")
    near = (F.col("l.part") == F.col("r.part")) & (F.col("l.cell") == F.col("r.cell"))
    near &= F.col("l.fingerprint") < F.col("r.fingerprint")
    near &= F.bit_count(F.col("l.counts").bitwiseXOR(F.col("r.counts"))) <= max_distance
    near &= F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= max_distance
    return left.join(right, near).select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b")).distinct()


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id reachable over links of at most ``max_distance``
    differing bits, the row's own included.  Null and empty texts have fingerprint 0 and
    are linked like any other.  Ids are integers; a null id is never a component's id unless all are null.
    An empty table gives an empty result; other input columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    groups = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    links = materialize(fingerprint_links(groups, max_distance), "fingerprint-links")
    joined = connected_components(links)
    roots = groups.join(joined, groups.fingerprint == joined.node, "left").select(
        groups.fingerprint, "first_id", F.coalesce("component", groups.fingerprint).alias("root")
    )
    # Only fingerprints with links need the minimum over their component.
    linked = joined.select(F.col("node").alias("fingerprint"), F.col("component").alias("root"))
    linked = linked.unionByName(joined.select(F.col("component").alias("fingerprint"), F.col("component").alias("root")).distinct())
    least = linked.join(groups, "fingerprint").groupBy("root").agg(F.min("first_id").alias("least_id"))
    named = roots.join(least, "root", "left").select("fingerprint", F.coalesce("least_id", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_component(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the first in the table's order.

    Rows are told apart by their place, so rows that share an id or have none are each kept or dropped for their own text.
    An empty table gives an empty result; other columns are carried along, whatever their names.
    """
    row = f"_row_{uuid.uuid4().hex}"
    stored = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    found = near_duplicate_components(stored, shingle_words, max_distance, row, text_col)
    return stored.join(found.where(F.col(row) == F.col("component_id")), row, "left_semi").select(docs.columns)
