"""One query per operator over stored tables: ``documents``, ``pages``, ``labels``, ``benchmark``.

Each takes ``(spark, root)``, where ``root`` holds the tables as ``<name>.parquet``, covers the
whole table and returns a digest of the operator's result with one row per document or page.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names, which
every executor must be able to open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import credentials, decontamination, language, mixing, near_duplicates, packing, quality, repeated_lines, token_counts, token_files, web_archive
from .shipping import share_package
from .tokens import tokenizer_path

TOKENIZER = "word_bpe_49k.json"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    share_package(spark)
    return read_table(spark, root, "documents")


def held_out() -> Column:
    """Whether a document is kept apart from learning: a quarter of all, by a hash of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, from a model that has learned from the labels of the others."""
    docs = _documents(spark, root)
    model = language.learn_languages(docs.filter(~held_out()))
    return language.identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What removing lines that documents repeat leaves of each document."""
    kept = repeated_lines.drop_repeated_lines(_documents(spark, root))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back, repeated payloads as revisits."""
    share_package(spark)
    records = web_archive.archive_and_read(read_table(spark, root, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs chosen on the labels."""
    return quality.judge_quality(_documents(spark, root), read_table(spark, root, "labels"))


def duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents and the one document of each that stays."""
    return near_duplicates.near_duplicates(_documents(spark, root))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, and which exceed 2,048 tokens."""
    return token_counts.token_counts(_documents(spark, root), tokenizer_path(TOKENIZER))


def token_archive(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to token files and read back, with a checksum of their ids."""
    return token_files.token_digests(_documents(spark, root), tokenizer_path(TOKENIZER))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes."""
    plan = mixing.plan_mixture(_documents(spark, root))
    taken = F.aggregate("placements", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "placements")


def found_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in all documents: counts of the sure kinds, a digest of them, and all spans."""
    found = credentials.find_credentials(_documents(spark, root))
    sure = F.filter("spans", lambda s: s["sure"])
    number = lambda kind: F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *(number(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")), F.sha2(joined(sure), 256).alias("base_sha256"), joined("spans").alias("spans"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = decontamination.contamination(_documents(spark, root), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2,048 tokens, with a checksum of each."""
    pieces = packing.pack_documents(_documents(spark, root), tokenizer_path(TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
