"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and works on all that the stage before kept. The
first three return the columns of ``documents``, the last the packed pieces. ``run`` writes each
stage's result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm import jobs, simhash
from reviewlens.llm.storage import read_table, written


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return docs.where(jobs.quality_score(spark, docs, sf_dir) >= jobs.GOOD_SCORE)


def well_formed_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return jobs.pass_quality_rules(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    return simhash.one_of_each(docs, jobs.SHINGLE_WORDS, jobs.BIT_DISTANCE)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of the documents with their places in sequences."""
    return jobs.pack_documents(spark, docs)


STAGES = [
    ("quality classifier", good_texts),
    ("quality rules", well_formed_texts),
    ("near duplicates", distinct_texts),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
