"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder): the documents that the stage before
kept, and the folder that holds the other tables. All but the last return the
columns of the documents they got. A document without text has no language
and leaves at the second stage. Rows are judged one by one, also those that
share a doc_id or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm import bpe, decontaminate, language, simhash, toxicity
from shiftbook.llm.pieces import tokenizer_json
from shiftbook.llm.queries import table
from shiftbook.session import materialize, new_run_folder


ROW = "_corpus_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row, written first: a task that runs again must meet the same numbers."""
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())
    return materialize(rows, new_run_folder(docs.sparkSession, "numbered"), "docs")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered ``rows`` less those whose number is in ``dropped``, and without the numbers.

    The numbers are written first, so Spark knows their size and moves the texts only when there are too many to broadcast.
    """
    numbers = materialize(dropped.select(ROW), new_run_folder(rows.sparkSession, "dropped"), "numbers")
    return rows.join(numbers, ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model learnt from the labelled ones takes for toxic."""
    model = toxicity.fit(docs, table(spark, folder, "labels"), F.lit(True))
    return docs.filter(toxicity.toxicity_score(model, F.col("text")) < toxicity.THRESHOLD)


def drop_without_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled documents know; the source stands in for the host."""
    rows, nothing = numbered(docs), F.lit(None).cast("string")
    found = language.detect(
        rows,
        language.train_text_model(docs),
        [ROW],
        text=F.col("text"),
        declared=F.lower("lang"),
        suffix=nothing,
        host=F.col("source"),
        domain=nothing,
    )
    silent = F.col("text_language").isNull()
    return without(rows, found.filter(silent | (F.col("language") == language.UNKNOWN)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first row of each group of near-duplicates."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows, ROW)
    return without(rows, groups.filter(F.col(ROW) != F.col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    marked = decontaminate.with_hits(docs, table(spark, folder, "benchmark"), hits="_benchmark_hits")
    return marked.filter(~decontaminate.is_contaminated("_benchmark_hits")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    return bpe.encode(docs, tokenizer_json(), ["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents of ``folder``; each stage's result is written and read again."""
    docs, work = table(spark, folder, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), work, f"stage={number}")
    return docs
