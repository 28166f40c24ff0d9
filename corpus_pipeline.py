"""Turn raw documents into token ids for training, in stages.

Each stage works on all documents that the one before it kept and returns
documents with the same columns; the last one adds their token ids. Stages are
written as Parquet below the cluster's shared folder, so that a lost executor
or a failed stage costs no more than that stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carecurve.llm import near_duplicates, quality_classifier, quality_rules, source_mixing
from carecurve.llm.byte_bpe import ByteBpe, with_token_ids
from carecurve.llm.queries import vocabulary_file
from carecurve.session import shared_root
from carecurve.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are drawn as good text, by the labelled ones among all documents."""
    return quality_classifier.good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the text statistics and their language's perplexity band."""
    return quality_rules.documents_within_rules(docs)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to more even shares of source, language and topic."""
    return source_mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, and the bytes decoded from them as a check."""
    return with_token_ids(docs, ByteBpe(spark, vocabulary_file("byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("quality classifier", keep_good_text),
    ("quality rules", keep_within_rules),
    ("near-duplicates", keep_one_of_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
