"""The corpus operators applied to whole tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.llm import (
    collocations, language, licences, line_cleaning, merkle, mixing, mixture_packing, packing, quality_model, sharding,
    simhash, token_files, vector_links,
)
from tabstudy.session import fresh_dir

WORD_TOKENIZER = "word_bpe_49k.json"


def word_tokenizer() -> str:
    """The path of the word tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids and describe each document as read back from the files."""
    path = fresh_dir(spark, "corpus", "tokens")
    token_files.write_tokens(_documents(spark, folder), path, word_tokenizer())
    return token_files.checksums(token_files.read_tokens(spark, path))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document.

    One document in five, by the crc32 of its id, is held out: the profiles never see it.
    """
    docs = _documents(spark, folder).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language.fit_profiles(docs.where(~F.col("held_out")))
    return model.predict(docs, keep=("doc_id", "held_out"))


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes; equal texts share a shard.

    The law is ``bytes``: the shard count decides every place, so no place is kept when a
    shard is added, and ``grown_shard`` is null.
    """
    shards = sharding.shard_by_size(_documents(spark, folder), shards=8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is at least poor, or good, and whether it is selected.

    The grades are 0 for toxic, 1 for poor and 2 for good texts, learned from the labels.
    """
    docs = _documents(spark, folder)
    model = quality_model.rate_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return model.grade(docs).select(
        "doc_id", "expected_grade", F.col("at_least")[0].alias("at_least_poor"),
        F.col("at_least")[1].alias("at_least_good"), (F.col("at_least")[1] >= 0.5).alias("kept"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, folder), distance=4, words_per_shingle=4)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The tempered mixture of all sources: each use of each document, with its place."""
    mixed = mixing.mix(_documents(spark, folder), keep=["doc_id", "source"])
    return mixed.select("doc.doc_id", "doc.source", "n_tokens", "weight", "pass", "place")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return packing.pack(_documents(spark, folder), word_tokenizer())


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every confirmed licence notice in the documents, with its family."""
    docs = _documents(spark, folder)
    return licences.fit_licences(docs).scan(docs).where("confirmed").drop("confirmed")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate links and group of every embedding."""
    return vector_links.vector_links(spark.read.parquet(f"{folder}/embeddings.parquet"), min_cosine=0.98)


def cleaning_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts behind the cleaning rules and the verdict on every document."""
    return line_cleaning.judge(_documents(spark, folder)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost")


def mixture_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences that all hold the corpus's source mixture: one row per piece of a document."""
    return mixture_packing.piece_checksums(
        mixture_packing.pack_mixture(_documents(spark, folder), word_tokenizer(), capacity=2048))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle proof of every document, checked against the table as a tamperer would leave it.

    The tamperer adds 1 to the length of each document whose id has a crc32 divisible by 7.
    """
    docs = _documents(spark, folder)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, merkle.row_hash(
        "doc_id", "source", "lang", F.col("n_chars").cast("long") + 1, "text"))
    leaf = merkle.row_hash("doc_id", "source", "lang", "n_chars", "text")
    proofs = merkle.manifest(docs.select("doc_id", "lang", leaf.alias("leaf"), tampered.alias("tampered")),
                             carried=["tampered"])
    folded = merkle.folded_root(F.coalesce("tampered", "leaf"), F.col("place"), F.col("path"))
    siblings = F.array_join(F.transform("path", lambda sibling: F.lower(F.hex(sibling))), "")
    return proofs.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language among those that occur at least 100 times."""
    return collocations.collocations(_documents(spark, folder), min_count=100, top=2000)
