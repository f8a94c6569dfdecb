"""The rows that a classifier learns from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents.

    The labels are chosen by a hash of the id, so the choice is the same each time.  As there are at
    most ``rows`` of them they are broadcast, and no text is shuffled.  Null labels are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("doc_id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
