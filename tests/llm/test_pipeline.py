import random

import corpus_pipeline
from pitchreview.session import fresh_folder
from tests.llm.made import SCHEMA, documents, words


def test_stages_take_effect(spark):
    rng = random.Random(20)
    line = " ".join(words(rng, 12))
    texts = {k: f"{' '.join(words(rng, 90))}\n{line}" for k in [*range(40), 60]}
    texts |= {50: texts[3], 51: "too short", 52: None, 53: " ".join(["again and again it says the same"] * 30)}
    folder = fresh_folder(spark, "tables")
    # Few documents of each source hold the line, so that it isn't taken for a menu.
    docs = documents(spark, texts, [f"s{k % 9}" for k in range(len(texts))])
    docs.write.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns
        docs = spark.createDataFrame(docs.collect(), before.schema)
        ids = {r.doc_id for r in docs.collect()}
        if name == "quality rules":
            assert ids == {*range(40), 50, 60}
        if name == "near-copy removal":
            assert ids == {*range(40), 60} and sum(line in r.text for r in docs.collect()) == 1
    batches = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in batches} <= {*range(40), 60} and all(r.batch and r.n_tokens <= r.padded_length for r in batches)


def test_one_of_each_group_of_near_copies_stays_whatever_the_ids(spark):
    rng = random.Random(21)
    a, b, c, d, e = (" ".join(words(rng, 80)) for _ in range(5))
    rows = [(None, a), (1, a), (2, a), (None, b), (3, b), (4, c), (4, c), (4, c), (5, d), (6, d), (6, e), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA).repartition(3)
    left = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted((r.text or "", r.doc_id) for r in left) == sorted(
        [(a, None), (b, None), (c, 4), (d, 5), (e, 6), ("", None)], key=lambda x: x[0])


def test_near_copies_go_from_a_table_with_maps(spark):
    docs = documents(spark, {1: "a b c d e", 2: "a b c d e", 3: "v w x y z"}).selectExpr("*", "map('id', doc_id) AS tags")
    docs = docs.unionByName(docs)
    left = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id, r.tags["id"]) for r in left) == [(1, 1), (3, 3)]


def test_empty_tables_pass_through(spark):
    folder = fresh_folder(spark, "tables")
    documents(spark, {1: "x"}).limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
