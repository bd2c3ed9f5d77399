"""A training corpus from raw documents, in five stages.

Texts without a recognisable language go, one document of each group of near-duplicates stays,
documents that repeat benchmark items go, the sources are mixed to their target weights, and
the result is written as token files. Each stage reads what the one before it wrote.

    python -c "import corpus_pipeline as p; p.run(spark, '/data/corpus').show()"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decontamination, language, mixing, near_duplicates, token_files
from marquee.llm.queries import TOKENIZER, held_out
from marquee.llm.shipping import share_package
from marquee.llm.tokens import tokenizer_path
from marquee.session import reliable_checkpoint
from marquee.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; the model learns from their own labels."""
    share_package(spark)
    return language.drop_unidentified(docs, language.learn_languages(docs.filter(~held_out())))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its runs of five words: the smallest doc_id."""
    share_package(spark)
    return near_duplicates.drop_near_duplicates(docs, similarity_percent=80)


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than 5% lies in passages of the stored ``benchmark``."""
    share_package(spark)
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    return mixing.mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents in the shared scratch folder; returns a digest per document."""
    share_package(spark)
    return token_files.token_digests(docs, tokenizer_path(TOKENIZER))


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_clean_of_benchmark),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored ``documents``; returns the result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir))
    return docs
