"""The training-data jobs over the tables of a data folder, each a function
of ``(spark, data_dir)`` with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyho.llm.collocations import collocations
from tallyho.llm.decontaminate import contamination
from tallyho.llm.language_model import score_texts
from tallyho.llm.line_dedup import deduplicate_lines
from tallyho.llm.main_text import main_text
from tallyho.llm.mixing import mix_sources
from tallyho.llm.packing import pack_documents
from tallyho.llm.quality import score_quality
from tallyho.llm.resampling import resample
from tallyho.llm.sharding import shard_documents
from tallyho.llm.similar_documents import similar_documents
from tallyho.llm.vector_search import nearest_vectors
from tallyho.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with one line of each group of near-identical lines left."""
    return deduplicate_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose 3-word shingle sets overlap by 90 percent or more."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90).drop("row_key")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(read_table(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document are passages of the benchmark."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("row_key")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).drop("row_key")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in training sequences of 4096."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_texts(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard, of 24, and the place there of every document."""
    return shard_documents(read_table(spark, data_dir, "documents"), shards=24)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document goes into a mix of half again as many words,
    its sources weighing 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, limit=2.0)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of every language."""
    return collocations(read_table(spark, data_dir, "documents"))
