"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them
with its decisions applied; the last returns the pieces of the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.decontaminate import contamination
from tallyho.llm.line_dedup import deduplicate_lines
from tallyho.llm.packing import pack_documents
from tallyho.llm.quality import score_quality
from tallyho.llm.queries import tokenizer_file
from tallyho.llm.similar_documents import one_of_each
from tallyho.llm.tables import small_side, stored
from tallyho.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text hash to a rejected ``row_key``."""
    keys = small_side(stored(rejected.select(F.col("row_key").alias("_rejected")).distinct(), "rejected"))
    return docs.join(keys, F.xxhash64("doc_id", "text") == F.col("_rejected"), "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return _without(docs, score_quality(docs, read_table(spark, sf_dir, "labels")).filter("predicted = 0"))


def keep_distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with one line of each group of near-identical lines left; a
    document that loses every line goes."""
    lines = deduplicate_lines(docs, drop_emptied=True)
    return lines.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else lines


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its 5-word shingles."""
    return one_of_each(docs, words=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't made up of benchmark passages."""
    return _without(docs, contamination(docs, read_table(spark, sf_dir, "benchmark")).filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", keep_distinct_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in a data folder; what each stage
    returns is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
