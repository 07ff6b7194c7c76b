"""The corpus jobs over a folder of tables: each reads whole tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .context_tree import score_texts
from .exact_dedup import exact_copies
from .filter_audit import audit_filters
from .fingerprints import neighbour_report
from .mixing import with_copies
from .packing import pack_documents
from .personal_data import personal_data
from .periodic_runs import collapse_runs
from .repeated_passages import drop_repeated_passages
from .shingle_join import near_duplicates
from .simhash import similar_fingerprints
from .site_lines import drop_site_lines
from .toxicity import THRESHOLD, score_toxicity


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def vocabulary_file() -> str:
    """The tokenizer file that packing uses, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Copy groups of all documents: which one stays, and how many are equal."""
    return exact_copies(_documents(spark, tables))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as pieces of 2048-token training sequences."""
    return pack_documents(_documents(spark, tables), vocabulary_file())


def site_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """All pages as text without the lines that recur across their site."""
    return drop_site_lines(spark.read.parquet(f"{tables}/pages.parquet"))


def personal_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data(_documents(spark, tables))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Merkle fingerprints of all documents, compared with an edited text and the next document."""
    return neighbour_report(_documents(spark, tables))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _documents(spark, tables).select("doc_id", "text", "source")
    mixed = with_copies(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (mixed["size"] * mixed["copies"]).alias("taken"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in passages that occur elsewhere, and a digest of the rest."""
    cleaned = drop_repeated_passages(_documents(spark, tables))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """How probable each text is to a byte model and to word counts, learned from six of seven documents."""
    seventh = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return score_texts(_documents(spark, tables), F.coalesce(seventh, F.lit(False)))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return near_duplicates(_documents(spark, tables), shingle=4, percent=85)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic each text is, learned from the labels of three of four documents."""
    docs = _documents(spark, tables).select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = score_toxicity(docs, labels.where(~held_out))
    predicted = (F.col("_score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("_score").alias("score"), predicted)


def word_runs(docs: DataFrame) -> DataFrame:
    """How often documents repeat words periodically, the strongest such run, and digests of all runs and of what is left."""
    found = collapse_runs(docs)
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    strongest = F.col("strongest")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[strongest[name].alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def similar_hashes(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that few different bits link."""
    return similar_fingerprints(_documents(spark, tables))


def filter_orders(spark: SparkSession, tables: str) -> DataFrame:
    """What five filters remove from each source of the documents, in every order."""
    return audit_filters(_documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))
