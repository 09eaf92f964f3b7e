"""Exact and near duplicates and curve shards against direct computations on small rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm import components, exact_dedup, hilbert, simhash

# Made-up texts: case variants, an empty and a null text, white space only, a repeated id, near copies.
LONG = " ".join(f"word{i}" for i in range(300))
ROWS = [
    (1, "Same Text"), (2, "same text"), (9, "SAME TEXT"), (3, ""), (4, None), (5, " \t\n"), (6, "É"), (7, "é"),
    (8, LONG), (10, LONG + " tail"), (11, "alone here"), (11, "alone here"),
]
SCHEMA = "doc_id bigint, text string"


def test_exact_duplicates(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumn("digest", F.lit("clash")).withColumn("row", F.lit(1))
    for support in (0.2, 0.9):  # with and without a frequent text
        found = exact_dedup.mark_exact_duplicates(docs, support=support).collect()
        assert len(found) == len(ROWS)
        by_id = {r.doc_id: r for r in found}
        assert {by_id[i].keep_id for i in (1, 2, 9)} == {9} and by_id[1].group_size == 3
        assert by_id[3].keep_id == by_id[4].keep_id == 4 and by_id[6].keep_id == 6
        assert by_id[9].text_sha256 == hashlib.sha256(b"same text").hexdigest()
        assert sum(r.kept for r in found) == len({r.text_sha256 for r in found})
    assert exact_dedup.mark_exact_duplicates(docs.limit(0)).count() == 0


def _bit_distance_components(prints):
    names = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    names[a] = min(names[a], names[b])
    return names


def test_near_duplicates_match_all_pairs(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = simhash.near_duplicate_components(docs).collect()
    prints = {i: simhash.fingerprint(None if t is None else t.encode(), 3) for i, t in ROWS}
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == _bit_distance_components(prints)
    kept = [r.doc_id for r in simhash.keep_one_per_component(docs).collect()]
    component = {r.doc_id: r.component_id for r in found}
    assert sorted(component[i] for i in kept) == sorted(set(component.values()))
    assert simhash.near_duplicate_components(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    rows = [(1, "one text of its own", 1), (1, "quite another text here", 2), (1, "quite another text here", 3), (None, "a third one entirely", 4), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _keep int").withColumn("component_id", F.lit(7))
    kept = simhash.keep_one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted(r._keep for r in kept.collect()) in ([1, 2, 4, 5], [1, 3, 4, 5])


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_of_scattered_fingerprints(spark, distance):
    centre = 0x0123456789ABCDEF
    values = {centre}
    for i in range(0, 60, 7):  # made-up fingerprints at one to six bits from the centre
        values |= {centre ^ ((1 << n) - 1) << i for n in range(1, 5)} | {centre ^ (1 << i | 1 << (i * 5 + 3) % 64)}
    signed = {simhash._signed(v) for v in values}
    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), distance)
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
    assert {(r.a, r.b) for r in found.collect()} == near


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 140)]
    found = components.connected_components(spark.createDataFrame(chain + star, "a bigint, b bigint"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_curve_neighbours_touch():
    cells = {hilbert.hilbert_index((x, y, z), 3): (x, y, z) for x in range(8) for y in range(8) for z in range(8)}
    assert sorted(cells) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(cells[i], cells[i + 1])) == 1 for i in range(511))


def test_shards_are_even_and_gapless(spark):
    # Made up: a hot source, null dimensions, repeated rows and a column that clashes with the result's.
    rows = [("hot" if i % 3 else None, i % 7 or None, i // 2) for i in range(101)]
    docs = spark.createDataFrame(rows, "source string, size int, slot bigint").repartition(5)
    found = hilbert.shard_by_curve(docs, ["source", "size"], 8).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == 101 and sorted(slots) == list(range(8))
    assert {len(s) for s in slots.values()} == {12, 13}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert hilbert.shard_by_curve(docs.limit(0), ["source", "size"], 8).count() == 0
