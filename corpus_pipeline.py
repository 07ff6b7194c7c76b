"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote and returns the columns of
``documents``; the last returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.exact_dedup import drop_exact_copies
from starload.llm.mixing import mixed_documents
from starload.llm.packing import pack_documents
from starload.llm.queries import vocabulary_file
from starload.llm.shingle_join import drop_near_duplicates
from starload.llm.toxicity import THRESHOLD, score_toxicity
from starload.session import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents scored below the threshold, by a network trained on the labelled ones."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return score_toxicity(rows, labels).where(F.col("_score") < THRESHOLD).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or thinned so that their sources meet their target weights."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens as pieces of fixed-length sequences."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written to the shared work folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
