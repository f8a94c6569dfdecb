"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before it kept; its result
is written as Parquet in the shared folder and read again.  All but the last return the columns of
``documents``, with ``n_chars`` brought up to date where a text has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm import packing, pii, quality_rules, simhash, substrings
from billwise.session import job_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_text(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the fixed limits or a rule learned from the labelled ones."""
    rules = quality_rules.train_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_rules.keep_good(docs.select(*COLUMNS), rules)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group."""
    return simhash.drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages of 50 words and more that an earlier document has; empty texts stay as rows."""
    return _with_text(substrings.remove_repeats(docs.select(*COLUMNS)))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return _with_text(docs.withColumn("text", pii.mask_personal_data(F.col("text"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into sequences of several lengths."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the sequences."""
    out = job_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
