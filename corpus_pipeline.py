"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Every stage takes the documents that its predecessor kept and returns those it keeps, with the
same columns; the last returns each document's tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from winback.llm import bpe, classifier, decontaminate, pii, simhash
from winback.llm.texts import read_documents
from winback.sources.storage import join_path, shared_root


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the ``labels`` table."""
    labels = spark.read.parquet(join_path(sf_dir, "labels.parquet"))
    return classifier.keep_good(docs, labels.where(~classifier.is_held_out()))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(join_path(sf_dir, "benchmark.parquet")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.mask_personal_data(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining text."""
    return bpe.encode_documents(docs, bpe.default_vocabulary(), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are stored before the next one reads them."""
    folder = join_path(shared_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
