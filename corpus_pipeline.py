"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. They are written as
Parquet in between, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.llm.bpe import vocabulary_path
from trackwise.llm.common import read_table, written
from trackwise.llm.packing import pack_texts
from trackwise.llm.passages import cut_copied_passages
from trackwise.llm.quality_model import keep_likely_good, learned_model
from trackwise.llm.quality_rules import keep_good_documents
from trackwise.llm.simhash import keep_one_of_each


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_documents(docs)


def apply_quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the learned model takes for good ones.

    It learns from the whole ``documents`` table: few bad examples pass the rules.
    """
    model = learned_model(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "labels"))
    return keep_likely_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with long passages left only where they stand first."""
    found = cut_copied_passages(docs)
    if "n_chars" in found.columns:
        length = F.char_length("text").cast(found.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", length)
    return found


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 2048."""
    return pack_texts(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_rules),
    ("quality classifier", apply_quality_model),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
