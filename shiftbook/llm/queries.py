"""The operators applied to the tables of a folder; each function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm import bpe, decontaminate, html_text, jaccard_join, language, language_model, neighbours, simhash, token_counts, token_store, toxicity
from shiftbook.llm.pieces import tokenizer_json
from shiftbook.session import new_run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    return bpe.round_trip_digests(table(spark, folder, "documents"), tokenizer_json())


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a random-access store and read them back."""
    path = new_run_folder(spark, "token-store")
    token_store.write_tokens(table(spark, folder, "documents"), tokenizer_json(), path, end_id=2)
    return token_store.read_documents(spark, path)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 512 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_json())


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and which items."""
    return decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return neighbours.search(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels, by key, is never learnt from."""
    docs, held_out = table(spark, folder, "documents"), F.coalesce(toxicity.fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = toxicity.fit(docs, table(spark, folder, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model learnt from nine tenths of them, chosen by key."""
    return language_model.score_texts(table(spark, folder, "documents"), toxicity.fold(F.col("doc_id"), 10) != 0)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page from its text, markup, address and host."""
    model = language.train_text_model(table(spark, folder, "documents"))
    pages = table(spark, folder, "pages")
    return language.detect(pages, model, ["page_id", "url"], **language.page_evidence(F.col("url"), F.col("html")))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without menus, adverts, comments and other surroundings."""
    pages = table(spark, folder, "pages")
    texts = html_text.main_text(pages.select("page_id", "url", "html"), html_text.fit(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles of every document and the group of similar documents it belongs to."""
    return jaccard_join.similar_documents(table(spark, folder, "documents"))
