"""Toxicity, decontamination and mixing: held-out accuracy, planted passages and met targets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import decontaminate, mixing, toxicity


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def test_toxicity_on_held_out_and_disguised_words(spark):
    # Made-up corpus: two invented insults mark toxic texts.
    draw = random.Random(3)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(6)) for _ in range(300)] + ["grumbol", "snarfik"]
    rows = []
    for i in range(600):
        text = draw.choices(words[:300], k=40)
        if i % 5 == 0:
            text[draw.randrange(40)] = draw.choice(["grumbol", "snarfik"])
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    rows += [(1000, "so grumb0l here", None), (1001, "a g r u m b o l", None), (1002, "snaaarfik!", None), (1003, None, None), (1004, "", None)]
    rows += [(1005, " ".join(" ".join([*words[:40], "grumbol", *words[40:80]]).replace(" ", "")), None), (1006, "sn" + "a" * 90 + "rfik", None)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.learn_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    held_out = [r.doc_id for r in table.where(toxicity.held_out(F.col("doc_id")) & (F.col("doc_id") < 600)).collect()]
    assert len(held_out) > 80
    assert sum((scores[i] >= 0.5) == (i % 5 == 0) for i in held_out) >= 0.98 * len(held_out)
    assert min(scores[i] for i in (1000, 1001, 1002, 1005, 1006)) >= 0.5 and max(scores[1003], scores[1004]) < 0.5
    assert toxicity.drop_toxic(table, model).count() == sum(s < 0.5 for s in scores.values())
    without = toxicity.learn_toxicity(table.limit(0).drop("toxic"), table.limit(0).select("doc_id", "toxic"))
    assert {r.score for r in toxicity.score_toxicity(table, without).collect()} == {0.0}


def test_planted_benchmark_items_are_found(spark, data_root, docs):
    benchmark = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    items = benchmark.collect()
    # Made up: items verbatim in other case, and paraphrased by leaving out every seventh word.
    planted = [(-1 - i, "Before it. " + r.text.upper() + " After it.") for i, r in enumerate(items)]
    planted += [(-1001 - i, " ".join(w for n, w in enumerate(r.text.split()) if n % 7 != 3)) for i, r in enumerate(items)]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame([*planted, (-5000, None), (-5001, "")], "doc_id bigint, text string"))
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_contamination(table, benchmark).collect()}
    expected = {(base - i, r.item_id) for i, r in enumerate(items) for base in (-1, -1001) if r.text.isascii() or base == -1001}
    assert not expected - found
    kept = {r.doc_id for r in decontaminate.drop_contaminated(table, benchmark).select("doc_id").collect()}
    assert kept == {r.doc_id for r in table.select("doc_id").collect()} - {d for d, _ in found}
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_of_any_length_are_found(spark):
    # Made up: items of 1 to 300 invented words, copied whole or with a third of the words replaced, their ends kept.
    draw = random.Random(5)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(6)) for _ in range(3000)]
    items = [(n, " ".join(draw.choices(words, k=n))) for n in (1, 2, 3, 5, 7, 11, 19, 23, 45, 46, 91, 300)]
    rows = []
    for n, text in items:
        changed = [w if i % 3 or i >= n * 0.7 else draw.choice(words) for i, w in enumerate(text.split())]
        around = [" ".join(draw.choices(words, k=draw.randrange(40, 90))) for _ in range(4)]
        rows += [(n, f"{around[0]} {text} {around[1]}"), (-n, f"{around[2]} {' '.join(changed)} {around[3]}")]
    found = decontaminate.find_contamination(spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    found = {(r.doc_id, r.item_id) for r in found.collect()}
    assert {(n, n) for n, _ in items} | {(-n, n) for n, _ in items if n > 10} <= found


def test_every_item_of_a_long_benchmark_is_searched_for(spark):
    # Made up: more items than are searched for at a time, each copied into one document.
    draw = random.Random(8)
    items = [(i, " ".join("".join(draw.choice("aeioulnrst") for _ in range(6)) for _ in range(12))) for i in range(1100)]
    docs = spark.createDataFrame([(i, f"before it {text} after it") for i, text in items], "doc_id int, text string")
    found = decontaminate.find_contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i, _ in items}


def test_latent_vectors_are_fitted_on_every_passage(spark):
    # Made up: 120 words stand in the item; each text is shorter than a passage, or ends in a short one.
    words = [f"w{i}" for i in range(120)]
    search = decontaminate.PassageSearch([(1, " ".join(words))])
    draw = random.Random(1)
    texts = [draw.choices(words, k=draw.choice((5, 20, 40, 70))) for _ in range(4500)]
    table = spark.createDataFrame([(" ".join(t).encode(),) for t in texts], "text binary").withColumn("id", F.lit(0))
    search.weights = np.ones(121)
    search.weights[0] = 0
    basis = decontaminate._latent_basis(decontaminate._numbered(table, search), search, rounds=1)
    passages = [t[i : i + 32] for t in texts for i in range(0, len(t), 32)]
    matrix = np.zeros((len(passages) + 1, 121))
    for row, passage in zip(matrix, [*passages, words]):
        np.add.at(row, [search.numbers[w.encode()] for w in passage], 1)
    matrix[-1] *= len(passages) ** 0.5
    start = np.linalg.qr(np.random.default_rng(0).normal(size=(121, decontaminate.LATENT)))[0] * search.weights[:, None]
    expected = np.linalg.qr(matrix.T @ (matrix @ start))[0]
    assert np.abs(basis @ basis.T - expected @ expected.T).max() < 0.01


def test_rates_meet_the_targets(spark, docs):
    targets = {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}
    table = docs.unionByName(spark.createDataFrame([(None, None, None, None, None)] * 2, docs.schema))
    labelled = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("domain"))
    found, model = mixing.mixing_rates(table, labelled, targets)
    rows = found.collect()
    assert len(rows) == docs.count() + 2 and min(r.rate for r in rows) >= 0
    tokens = [sum(r.rate * r.tokens * r["shares"][k] for r in rows) for k in range(4)]
    assert [t / sum(tokens) for t in tokens] == pytest.approx([targets[d] for d in model.domains], abs=1e-4)
    assert mixing.apply_rates(table, model).count() == sum(r.copies for r in rows)
    domain = {r.doc_id: r.lang for r in docs.collect()}
    right = sum(model.domains[max(range(4), key=r["shares"].__getitem__)] == domain[r.doc_id] for r in rows if r.doc_id is not None)
    assert right >= 0.98 * len(domain)
    empty, _ = mixing.mixing_rates(table.limit(0), labelled.limit(0), targets)
    assert empty.count() == 0


def test_rates_meet_the_targets_without_dropping_documents(docs):
    targets = {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}
    labelled = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("domain"))
    found, model = mixing.mixing_rates(docs, labelled, targets, least_rate=1.0)
    rows = found.collect()
    assert min(r.copies for r in rows) == 1 and max(r.copies for r in rows) > 1
    tokens = [sum(r.rate * r.tokens * r["shares"][k] for r in rows) for k in range(4)]
    assert [t / sum(tokens) for t in tokens] == pytest.approx([targets[d] for d in model.domains], abs=0.01)
