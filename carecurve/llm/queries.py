"""Corpus jobs over a data folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecurve.llm import (byte_bpe, fill_in_middle, near_duplicates, nearest_vectors, quality_classifier,
                           quality_rules, secret_scan, source_mixing, token_alignment, token_counts, word_model)
from carecurve.session import shared_root
from carecurve.sources.tables import read_table

#: Longest input, in tokens, of the model that the counts are made for.
CONTEXT_TOKENS = 2048


def vocabulary_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again, and return the count and digests of both."""
    bpe = byte_bpe.ByteBpe(spark, vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = byte_bpe.with_token_ids(documents, bpe)
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of every document and mark those too long for the model's input."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(documents, vocabulary_file("word_bpe_49k.json"), CONTEXT_TOKENS)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group the documents that repeat one another, and mark the one of each group to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Weigh every document as good text against raw text and mark those that are drawn."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return quality_classifier.quality_decisions(documents, read_table(spark, root, "labels"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by text statistics and by the perplexity band of its language."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return quality_rules.rule_decisions(documents).drop("log_perplexity")


def document_word_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a word model of nine tenths of them; the rest is held out to judge the model."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return word_model.word_scores(documents, held_out)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth one, searched among all."""
    return nearest_vectors.top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Each document's chance, and draw, in a mix with more even shares of source, language and topic."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    decided = source_mixing.mixing_decisions(documents)
    return decided.select(F.col("id").alias("doc_id"), "source", "lang", "topic", "tokens", "probability", "sampled")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Align two tokenizers on every document and count how well the corpus supports the links of their tokens."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    aligned = token_alignment.with_alignment(
        documents, vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
    folder = f"{shared_root(spark)}/alignment-{uuid.uuid4().hex}"
    digest = F.sha2(token_alignment.group_list(F.col("groups")), 256)
    # Ids may repeat, so rows get a number of their own.
    aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col("n_a").cast("long").alias("n_a"),
        F.col("n_b").cast("long").alias("n_b"), F.size("groups").cast("long").alias("n_groups"),
        F.when(F.size("groups") == 0, "").otherwise(digest).alias("groups_sha256"), "links",
    ).write.parquet(f"{folder}/documents")
    stored = spark.read.parquet(f"{folder}/documents")
    support = token_alignment.link_support(stored, "row", f"{folder}/pairs")
    return (stored.drop("links").join(support, "row", "left").na.fill(0, ["n_links", "n_best", "count_sum"])
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Find the passwords, keys and tokens in every document, and count those that the general rules find."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.with_secrets(documents)
    general = [rule.kind for rule in secret_scan.GENERAL_RULES]

    def of_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in general),
        F.sha2(secret_scan.span_list(of_kinds(*general)), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange every document for filling in a missing middle, restore it, and return digests of both."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    rearranged = fill_in_middle.fill_in_middle(documents)
    return rearranged.select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n"), "form",
        F.col("prefix_chars").cast("long").alias("prefix_chars"),
        F.col("middle_chars").cast("long").alias("middle_chars"), F.sha2("rearranged", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("rearranged", "form"), 256).alias("restored_sha256"))
