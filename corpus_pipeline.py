"""From raw documents to packed training sequences, in stages that are each stored before the next one reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewarden.llm import packing, quality, simhash, toxicity
from tidewarden.llm.bpe import read_vocabulary, tokenizer_file
from tidewarden.llm.common import read_table, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    return quality.filter_quality(docs, quality.train_on_labels(spark, docs, data_dir))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, toxicity.train_on_labels(spark, docs, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_first_of_groups(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into pieces and pack similar ones into training sequences."""
    path = tokenizer_file(packing.VOCABULARY_FILE)
    return packing.pack_documents(docs, read_vocabulary(path), packing.special_tokens(path))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send ``documents`` through all stages and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
