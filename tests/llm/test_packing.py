"""Packing: exact pieces, gapless sequences and how many are needed."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm.packing import pack_documents, plan_sequences

VOCABULARY = [os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}") for kind in ("json", "tiktoken")]


def _fewest(lengths, capacity):
    """The fewest sequences for a handful of pieces, by trying all ways."""
    lengths, best = sorted(lengths, reverse=True), [len(lengths)]

    def place(i, gaps):
        if len(gaps) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(gaps)
            return
        for gap in {g for g in gaps if g >= lengths[i]}:
            rest = list(gaps)
            rest.remove(gap)
            place(i + 1, [*rest, gap - lengths[i]])
        place(i + 1, [*gaps, capacity - lengths[i]])

    place(0, [])
    return best[0]


def test_plans_use_every_piece_and_few_sequences():
    draw, spare = random.Random(3), 0
    for _ in range(300):
        capacity = draw.randint(2, 20)
        lengths = [draw.randint(1, capacity) for _ in range(draw.randint(1, 9))]
        plan = plan_sequences(Counter(lengths), capacity)
        assert all(sum(pieces) <= capacity for pieces, _ in plan)
        assert sum((Counter({k: n * times for k, n in Counter(pieces).items()}) for pieces, times in plan), Counter()) == Counter(lengths)
        spare += sum(times for _, times in plan) - _fewest(lengths, capacity)
    assert spare <= 6


@pytest.mark.parametrize("lengths", [np.random.default_rng(1).integers(1, 600, 50_000), np.full(9_999, 1), np.random.default_rng(2).zipf(1.3, 50_000) % 1024 + 1])
def test_large_plans_leave_almost_no_gaps(lengths):
    counts = dict(Counter(lengths.tolist()))
    sequences = sum(times for _, times in plan_sequences(counts, 1024))
    assert sequences <= -(-int(lengths.sum()) // 1024) + 2


def test_pieces_hold_the_tokens_of_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY[0])
    # Made up: special strings, runs of white space of many kinds, contractions, a text without spaces, repeated rows.
    draw = random.Random(5)
    odd = ["a", "b's", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "<|endoftext|>", "12", "!?", "é", "中文", "'ll", "\r\n"]
    texts = [None, "", "x" * 30_000, "a  <|endoftext|> b", "word " * 700, *("".join(draw.choices(odd, k=draw.randint(1, 60))) for _ in range(400))]
    # Each character of Latin script and of general punctuation, among letters and spaces.
    texts += [f"a{c}b {c} {c}{c}1{c}" for c in map(chr, [*range(1, 592), *range(0x2000, 0x2070)])]
    rows = [(i, t, 5, 6) for i, t in enumerate(texts)] + [(4, texts[4], 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, length int, id int").repartition(4)
    pieces = pack_documents(docs, *VOCABULARY, capacity=50).collect()

    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.slot, p.offset, p.length))
        documents[p.doc_id].append(p)
    for places in sequences.values():
        end = 0
        for slot, (at, offset, length) in enumerate(sorted(places)):
            assert (at, offset) == (slot, end)
            end += length
        assert end <= 50
    assert len(documents) == len(texts)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        starts = [0, *range((len(ids) - 1) % 50 + 1, len(ids), 50)]
        cut = [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
        found = sorted((p.piece, p.start, p.length, p.ids_crc32) for p in documents[i])
        assert found == sorted(cut * (2 if i == 4 else 1)), text


def test_no_documents_give_no_sequences(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id int, text string"), *VOCABULARY).count() == 0
