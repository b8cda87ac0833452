"""The stages that turn documents into training tokens, on made-up texts with missing and repeated ids."""

import random

import corpus_pipeline

LAYOUT = "doc_id long, lang string, source string, text string"


def texts(count, seed=5):
    rng = random.Random(seed)
    words = ["the", "cat", "and", "dog", "with", "this", "house", "river", "under", "seven", "old", "trees", "walked", "slowly", "home"]
    return [" ".join(rng.choice(words) + rng.choice(["", "", "s", "ing"]) for _ in range(60)) for _ in range(count)]


def test_toxic_documents_go(spark, tmp_path):
    """Insults made up for the test mark the toxic texts."""
    rows = [(i, "en", "a", t + (" grumpfon grumpfil grumpfan" if i % 2 else "")) for i, t in enumerate(texts(300))]
    labels = [(i, i % 2) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([*rows, (None, "en", "a", rows[0][3]), (None, "en", "a", None)], LAYOUT)
    kept = [r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()]
    assert kept.count(None) == 2 and len(kept) >= 145 and sum(i % 2 for i in kept if i is not None) <= 8


def test_rows_without_language_go_one_by_one(spark):
    first, second, *_ = texts(2)
    docs = spark.createDataFrame([(1, "en", "a", first), (1, "en", "a", None), (None, "en", "a", second), (None, None, None, "")], LAYOUT)
    kept = corpus_pipeline.drop_without_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted([first, second])


def test_one_row_of_each_group_of_copies_stays(spark):
    own = texts(5)
    docs = [(1, "en", "a", own[0]), (1, "en", "a", own[0]), (None, "en", "a", own[1]), (None, "en", "b", own[1]), (2, "en", "a", own[1])]
    docs = spark.createDataFrame([*docs, *((i, "en", "a", t) for i, t in enumerate(own[2:]))], LAYOUT)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["text"] for r in kept.collect()) == sorted(own)


def test_benchmark_passages_go_and_the_rest_becomes_tokens(spark, tmp_path):
    own = texts(3)
    spark.createDataFrame([("x", own[0])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, "en", "a", own[0]), (1, "en", "a", own[1]), (1, "en", "a", own[2]), (2, None, None, None)], LAYOUT)
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert [r["doc_id"] for r in kept.orderBy("doc_id").collect()] == [1, 1, 2]
    assert corpus_pipeline.tokenize(spark, kept, "").count() == 3
