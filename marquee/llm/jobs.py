"""The operators of this package as jobs over tables: functions of (spark, base_dir).

base_dir holds the Parquet tables documents, labels, pages, embeddings and benchmark.
Jobs that tokenize read the tokenizer file from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (exact_whitening, host_boilerplate, hybrid_ranking, language_spans, lattice_likelihood,
                         license_alignment, ngram_join, quality_gam, retrieval_packing, source_mixing, voronoi_knn)
from marquee.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _part(parts: int) -> Column:
    """A fixed, even division of documents into `parts`, by the checksum of the id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences with related neighbours."""
    return retrieval_packing.pack(_read(spark, base_dir, "documents"), tokenizer_path())


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return source_mixing.sample_copies(_read(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    docs = _read(spark, base_dir, "documents")
    held_out = _part(7) == 2
    scores = lattice_likelihood.score_texts(
        docs, docs.where(~held_out).select("text", F.col("lang").alias("kind")), tokenizer_path())
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return host_boilerplate.main_text(_read(spark, base_dir, "pages")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector id."""
    vectors = _read(spark, base_dir, "embeddings")
    return voronoi_knn.top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels of three quarters of the ids."""
    docs, labels = _read(spark, base_dir, "documents"), _read(spark, base_dir, "labels")
    held_out = _part(4) == 2
    model = quality_gam.train(docs, labels.where(~held_out))
    return quality_gam.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality_gam.KEEP_SCORE).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to."""
    return ngram_join.near_duplicate_groups(_read(spark, base_dir, "documents"))


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses named or quoted in each document."""
    return license_alignment.scan_licenses(_read(spark, base_dir, "documents"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the four main components, scaled to unit variance."""
    found = exact_whitening.whiten(_read(spark, base_dir, "embeddings"))
    # A squared distance too large for a long is null here.
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return hybrid_ranking.rank_documents(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the named languages of two thirds of them."""
    docs = _read(spark, base_dir, "documents")
    held_out = _part(3) == 1
    model = language_spans.train(docs.where(~held_out))
    return language_spans.label_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
