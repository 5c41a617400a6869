"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and is written to
the shared folder before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import line_quality, mixing, packing, quality_rules, simhash
from tillroll.llm.tokens import default_tokenizer
from tillroll.sources.storage import stored, table_path


def _labelled(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """The raw documents and their labels: what a classifier learns from, whatever earlier stages removed."""
    return spark.read.parquet(table_path(tables, "documents")), spark.read.parquet(table_path(tables, "labels"))


def good_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the line classifier takes for good."""
    return line_quality.keep_good(docs, line_quality.train(*_labelled(spark, tables)))


def within_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_passing(docs, quality_rules.train(*_labelled(spark, tables)))


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, in an order that interleaves their sources by the target weights."""
    return mixing.interleave(docs, mixing.target_weights(docs))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' token ids in training sequences, numbered so that the order of the mixture holds."""
    return packing.pack_in_order(docs, default_tokenizer())


STAGES = [
    ("quality classifier", good_lines),
    ("quality rules", within_rules),
    ("near duplicates", one_of_each),
    ("source mixture", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table in a folder."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
