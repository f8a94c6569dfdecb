"""The text operators with production settings, each over its whole table in a folder.

A job takes the session and the folder that holds ``documents.parquet``, ``labels.parquet`` and
``embeddings.parquet``.  Digests stand for long results, so that two runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm import bpe, language, neighbours, packing, phrases, pii, quality_model, quality_rules, simhash, substrings, token_matrix, toxicity

RANKS = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def bucket(doc_id: str, parts: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of five permitted lengths."""
    return packing.pack_documents(table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every text, and what they decode to."""
    docs = table(spark, folder, "documents")
    coded = docs.select("doc_id", bpe.round_trip(spark, F.col("text"), ranks_path()).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("coded.text", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every text."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = pii.find_personal_data(table(spark, folder, "documents"))
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed("plain"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    vectors = table(spark, folder, "embeddings")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    return found.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether fixed limits and learned rules keep it."""
    docs = table(spark, folder, "documents")
    rules = quality_rules.train_rules(docs, table(spark, folder, "labels"))
    return quality_rules.judge(docs, rules).select(
        "doc_id", *(f"verdict.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))


def _scores(spark: SparkSession, folder: str, model, label: str, parts: int, held: int) -> DataFrame:
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    learned = model.train(docs, labels.where(bucket("doc_id", parts) != held), label)
    return (docs.select("doc_id", (bucket("doc_id", parts) == held).alias("held_out"), model.score(learned, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is held out."""
    return _scores(spark, folder, toxicity, "toxic", 4, 2)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the labels is held out."""
    return _scores(spark, folder, quality_model, "quality", 5, 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those that state one; a third is held out."""
    docs, fold = table(spark, folder, "documents"), bucket("doc_id", 3)
    model = language.train(docs.where(fold != 1))
    found = docs.select("doc_id", (fold == 1).alias("held_out"), language.predict(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def phrase_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-word windows of earlier ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    left = substrings.remove_repeats(docs).select("doc_id", "n_removed", words.alias("kept"))
    n_kept = F.when(F.col("kept") == "", 0).otherwise(F.length("kept") - F.length(F.replace("kept", F.lit(" "), F.lit(""))) + 1)
    return left.select("doc_id", (n_kept + F.col("n_removed")).cast("long").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest document id of its group."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of a token matrix."""
    return token_matrix.token_matrix(table(spark, folder, "documents"), ranks_path())
