"""From raw documents to packed training sequences, in stages.

Each stage is a function of (spark, docs, base_dir).  Its result is written as
Parquet, and the next stage reads it from there, so a stage that fails can be
repeated alone.  All stages but the last return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import ngram_join, quality_gam, retrieval_packing, source_mixing
from marquee.llm.jobs import tokenizer_path
from marquee.session import stored
from marquee.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_gam.keep_good(docs, quality_gam.train(docs, spark.read.parquet(table_path(base_dir, "labels"))))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return source_mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut and pack the documents into training sequences."""
    return retrieval_packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of base_dir."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
