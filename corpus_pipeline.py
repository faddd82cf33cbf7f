"""Prepares a document corpus for language-model training.

Each stage takes the documents that the one before kept and returns documents with the same
columns; the last one returns the token ids of each piece of text and its place in the training
sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from creditrisk.llm.mixing import mix_documents
from creditrisk.llm.packing import load_tokenizer, pack_documents
from creditrisk.llm.pii import mask_personal_data
from creditrisk.llm.repetition import drop_repetitive
from creditrisk.llm.simhash import keep_one_of_each
from creditrisk.llm.text import documents
from creditrisk.sources.sinks import materialise


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops very short documents and those that mostly repeat themselves."""
    return drop_repetitive(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents until each source has its share of the words; some are drawn twice."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every piece of the tokenised documents, with its ids, in a sequence of 1024 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"], with_ids=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_private_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a table folder, each stage's result stored before the next.

    The vocabulary in TOKENIZER_DIR is read first, so that a missing one doesn't cost the other stages.
    """
    load_tokenizer(os.environ["TOKENIZER_DIR"])
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
