"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote.  The stages fit or measure what they need on
their own input: quality labels, near-duplicate groups, source shares and packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabstudy.llm import line_cleaning, mixing, packing, quality_model, simhash
from tabstudy.llm.queries import word_tokenizer
from tabstudy.llm.storage import settle


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents graded good rather than poor or toxic by the model fitted on the labels."""
    model = quality_model.rate_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return model.select(docs)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their bad lines."""
    return line_cleaning.clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, distance=4, words_per_shingle=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, and small sources up to twice, so that large ones weigh less."""
    return mixing.mix(docs).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their text, each placed in a training sequence."""
    return packing.pack(docs, word_tokenizer(), with_text=True)


STAGES = [
    ("quality classifier", select_quality),
    ("quality rules", clean_lines),
    ("near-duplicates", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is written once."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
