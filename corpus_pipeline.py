"""Prepares a document corpus for training: five stages, each on what the one before it kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import without_benchmark_items
from tidemark.llm.packing import packed_documents
from tidemark.llm.repeated_passages import without_repeated_passages
from tidemark.llm.similarity_join import without_near_duplicates
from tidemark.llm.tables import read
from tidemark.llm.toxicity import REJECTED_FROM, fitted, held_out, scored
from tidemark.session import checkpoint_root


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from ``labels``, does not reject."""
    model = fitted(docs, read(spark, data_dir, "labels").where(~held_out()))
    return scored(docs, model, "_toxicity").where(F.col("_toxicity") < REJECTED_FROM).drop("_toxicity")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose word shingles are at least 75 % alike."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages of 35 words and more that stand in the corpus more than once."""
    return without_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return without_benchmark_items(docs, read(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes among sequences of 1,024 tokens."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table; each writes Parquet to the shared checkpoint folder for the next."""
    docs, folder = read(spark, data_dir, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
