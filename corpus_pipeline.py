"""From raw documents to token ids in five stages.

Every stage takes (spark, docs, sf_dir) and returns the documents it keeps.
``run`` writes each stage's result to the shared checkpoint folder and reads it
again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm import byte_pairs, language_id, mixing, near_duplicates, quality
from shelfrank.session import fresh_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language_id.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return byte_pairs.encode_texts(docs, byte_pairs.vocabulary_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("language id", drop_unidentified),
    ("near duplicates", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a data folder after all stages, with their token ids."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
