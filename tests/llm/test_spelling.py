"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

from strata.llm.spelling import LETTERS, group_spelling_variants


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(texts, min_length, min_count, ratio):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    n = Counter(w for t in texts for w in re.findall(f"[{LETTERS}]+", (t or "").translate(lower)) if len(w) >= min_length)
    n = {w: k for w, k in n.items() if k >= min_count}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


def test_variants_equal_a_comparison_of_all_words(spark):
    # Made up: few letters, so that words repeat letters and have many neighbours; counts of several magnitudes.
    draw = random.Random(7)
    words = ["".join(draw.choices("aabé", k=draw.randint(1, 6))) for _ in range(300)]
    texts = [" ".join([w] * draw.choice([1, 1, 2, 5, 40, 300])) + draw.choice([".", "'", "—", "1"]) for w in words]
    texts += [None, "", "ÀÉ×aab Ààb", "x" * 50_000, "aaa-aaa" * 3, texts[0]]
    long = "".join(draw.choices("ab", k=66))
    texts += [long, long[1:], long[:-1], long[2:], long[:30] + "c" + long[31:], long[:33] + long[34:], long + "b", f"x{long}", long, "ab" * 500, "ab" * 499 + "b"]
    docs = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "doc_id int, text string, word string").repartition(5)
    for min_length, min_count, ratio in ((1, 1, 2), (3, 2, 10)):
        found = [tuple(r) for r in group_spelling_variants(docs, min_length=min_length, min_count=min_count, ratio=ratio).collect()]
        assert len(found) == len(set(found))
        assert set(found) == _expected(texts, min_length, min_count, ratio)


def test_no_documents_give_no_words(spark):
    assert group_spelling_variants(spark.createDataFrame([], "doc_id int, text string")).count() == 0
