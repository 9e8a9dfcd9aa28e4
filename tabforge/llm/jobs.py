"""Corpus jobs: each applies one operator, with production settings, to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.decontamination import find_leaks
from tabforge.llm.filter_audit import audit_filters
from tabforge.llm.host_reputation import filter_urls, url_path
from tabforge.llm.line_chunks import without_repeated_chunks
from tabforge.llm.near_duplicates import near_duplicate_groups
from tabforge.llm.phrases import collocations
from tabforge.llm.repeated_bytes import remove_repeated_bytes
from tabforge.llm.repeated_passages import remove_repeats
from tabforge.llm.secrets import secret_report
from tabforge.llm.source_mixing import mix_sources
from tabforge.llm.token_counts import count_tokens
from tabforge.llm.toxicity import score_toxicity, train_toxicity
from tabforge.llm.vector_search import nearest_vectors
from tabforge.sources.tables import read_table

# (verdict, host/path prefix); the longest rule that covers a url decides.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by rule, else by its host's reputation.

    A page's outcome is the label of the document whose number is the first number in the url's path: bad if of
    low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels")
    bad = labels.select("doc_id", F.greatest((F.col("quality") == 0).cast("int"), (F.col("toxic") == 1).cast("int")).alias("bad"))
    numbered = pages.select("url", F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})", 1).try_cast("long").alias("doc_id"))
    return filter_urls(pages, numbered.join(bad, "doc_id", "left"), URL_RULES)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents for the lower-casing 49k-word vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return count_tokens(read_table(spark, data_dir, "documents"), file.read())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents by a classifier trained on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, data_dir, "labels")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random-looking strings in all documents."""
    return secret_report(read_table(spark, data_dir, "documents"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, substituted words allowed."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents less the multi-line passages that an earlier one holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_chunks(docs).select("row.doc_id", "kept.*")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    return remove_repeats(read_table(spark, data_dir, "documents"), with_text=False)


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents"), with_bytes=False)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mixture that lifts small sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("row.doc_id", "row.source", "block", "phase", "slot")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
