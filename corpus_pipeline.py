"""From raw documents to a training mixture, in stages that are each written and read again.

A stage takes (spark, docs, data_dir), works on all documents that the one before it
kept, and returns them with the columns of ``documents``. What a stage has written
survives the loss of any executor, and the next stage starts from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.decontamination import drop_leaks
from tabforge.llm.line_chunks import drop_repeated_chunks
from tabforge.llm.near_duplicates import drop_near_duplicates
from tabforge.llm.source_mixing import in_mixture_order, mix_sources
from tabforge.llm.toxicity import drop_toxic, train_toxicity
from tabforge.session import work_dir
from tabforge.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language; the classifier learns from the labelled ones."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, data_dir, "labels")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the multi-line passages of earlier documents; documents that held nothing else go."""
    return drop_repeated_chunks(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in an order that keeps every source at its target share."""
    return in_mixture_order(mix_sources(docs))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; each stage's output stays in the shared work folder."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus", uuid.uuid4().hex[:12])
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
