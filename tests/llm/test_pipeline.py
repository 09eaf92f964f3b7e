"""Every stage of the corpus pipeline on documents with nulls, repeated rows and clashing column names."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard int, _row string, score double"
COPY = " ".join(f"copied{i}" for i in range(60))
ITEM = " ".join(f"question{i}" for i in range(30))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up documents: two invented insults mark toxic texts, one benchmark item stands in two documents.
    draw, path = random.Random(4), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(draw.choice("aeioulnrst") for _ in range(6)) for _ in range(300)]
    rows, labels = [], []
    for i in range(300):
        text = draw.choices(words, k=40)
        if i % 5 == 0:
            text[draw.randrange(40)] = draw.choice(["grumbol", "snarfik"])
        rows.append((i, " ".join(text), draw.choice(["en", "de", "fr", "es", None]), "web", 1, 1, "x", 0.5))
        labels.append((i, 0, int(i % 5 == 0)))
    rows += [(i, COPY, "en", None, None, None, None, None) for i in (1000, 1001, 1001)]
    rows += [(i, f"{words[i % 7]} before {ITEM} after {words[i % 11]}", "en", "web", 1, 1, "x", 0.5) for i in (1010, 1011)]
    rows += [(1020, None, None, None, None, None, None, None), (1021, "", "en", "web", 0, 1, "x", 0.5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_each_stage_drops_what_it_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages, everything = dict(corpus_pipeline.STAGES), _ids(docs)
    toxic = {i for i in range(0, 300, 5)}

    clean = stages["toxicity"](spark, docs, folder)
    assert clean.columns == docs.columns
    assert _ids(clean) == [i for i in everything if i not in toxic]

    single = stages["near_duplicates"](spark, docs, folder)
    assert single.columns == docs.columns
    # Of three copies, and of the null and the empty text, one stays.
    kept = _ids(single)
    assert len(set(kept) & {1000, 1001}) == 1 and len(set(kept) & {1020, 1021}) == 1
    assert [i for i in kept if i < 1000] == list(range(300))

    unseen = stages["decontamination"](spark, docs, folder)
    assert unseen.columns == docs.columns
    assert _ids(unseen) == [i for i in everything if i not in (1010, 1011)]

    mixed = stages["mixing"](spark, docs, folder)
    assert mixed.columns == docs.columns
    assert set(_ids(mixed)) == set(everything) and mixed.count() >= len(everything)

    sharded = stages["sharding"](spark, docs.drop("shard"), folder)
    assert _ids(sharded) == everything


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_takes_an_empty_table(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("shard").limit(0)
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, folder).count() == 0
