"""The optional text branch: tokens of report text and the mean learned vectors of their words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.schema import ID
from tabstudy.session import fresh_dir

# Texts whose words are paired at once.
TEXTS_PER_SLICE = 1000


def tokenize(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Lower-case each text column and split it at every single white-space character.

    ``columns`` maps a text column to its token column.  A null text becomes '' first,
    so it yields one empty token.  Punctuation stays attached; empty tokens between
    adjacent separators, and a leading one, are kept, trailing ones dropped.
    """
    out = df
    for src, dst in columns.items():
        text = F.lower(F.coalesce(F.col(src), F.lit("")))
        tokens = F.split(F.regexp_replace(text, r"\s+$", ""), r"\s")
        out = out.withColumn(dst, F.when(text.rlike(r"^\s+$"), F.array().cast("array<string>")).otherwise(tokens))
    return out


def word_vectors(tokens: DataFrame, column: str, size: int, window: int = 5, contexts: int = 256,
                 min_count: int = 1) -> DataFrame:
    """``word, n, vector`` for every word that occurs at least ``min_count`` times.

    A word is described by how much more often than by chance it has each of the ``contexts``
    commonest words, itself included, within ``window`` words of it.  Its vector is that
    description on the first ``size`` principal components.  The vocabulary stays spread over the
    tasks; only the context words and their components are held in one place.
    """
    words = tokens.select(F.filter(column, lambda w: w != "").alias("words"))
    counts = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    common = counts.orderBy(F.desc("n"), "word").limit(contexts).collect()
    if not common:
        return counts.select("word", "n", F.array(*[F.lit(0.0)] * size).alias("vector"))
    share = F.array(*[F.lit(float(r.n)) for r in common])
    met = _meetings(words, [r.word for r in common], window)
    total = counts.agg(F.sum("n")).first()[0]
    lift = F.log(F.col("met") * total / (F.col("n") * share[F.col("at")]))
    found = (met.join(counts, "word").groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct(
        "at", F.greatest(lift, F.lit(0.0))))).alias("lifts")))
    dense = F.transform(F.sequence(F.lit(0), F.lit(max(len(common), size) - 1)), lambda k: F.coalesce(
        F.try_element_at("lifts", k), F.lit(0.0)))
    described = counts.where(F.col("n") >= min_count).join(found, "word", "left").select(
        "word", "n", F.when(F.col("lifts").isNull(), F.array_repeat(F.lit(0.0), max(len(common), size)))
        .otherwise(dense).alias("lifts"))
    # Written once: fitting reads the words twice, and their vectors are read later.
    path = fresh_dir(tokens.sparkSession, "words")
    described.write.parquet(path)
    described = tokens.sparkSession.read.parquet(path).withColumn("lifts", array_to_vector("lifts"))
    model = PCA(k=size, inputCol="lifts", outputCol="vector").fit(described)
    return model.transform(described).select("word", "n", vector_to_array("vector").alias("vector"))


def _meetings(words: DataFrame, contexts: list[str], window: int) -> DataFrame:
    """``word, at, met``: how often each word has context word ``at`` within ``window`` words of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, TEXTS_PER_SLICE):
                texts = batch.column(0).slice(k, TEXTS_PER_SLICE)
                coded = texts.flatten().dictionary_encode()
                word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
                context = pc.fill_null(pc.index_in(coded.dictionary, pa.array(contexts, coded.dictionary.type)), -1)
                context = context.to_numpy(zero_copy_only=False)[word]
                text = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(texts), 0).to_numpy(zero_copy_only=False))
                place, pairs = np.flatnonzero(context >= 0), []
                for shift in range(-window, window + 1):
                    at = place[(place + shift >= 0) & (place + shift < len(word))]
                    at = at[text[at] == text[at + shift]]
                    pairs.append(word[at + shift] * len(contexts) + context[at])
                pair, met = np.unique(np.concatenate(pairs), return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    coded.dictionary.take(pa.array(pair // len(contexts))), pa.array(pair % len(contexts), pa.int32()),
                    pa.array(met, pa.int64())], names=["word", "at", "met"])

    return (words.select("words").mapInArrow(run, "word string, at int, met long")
            .groupBy("word", "at").agg(F.sum("met").alias("met")))


def mean_vectors(df: DataFrame, column: str, vectors: DataFrame, out: str, size: int) -> DataFrame:
    """``ID`` and the mean vector of the words in ``column``, zeros for texts without known words."""
    return _means(df, {column: (vectors, out, size)})


def _means(df: DataFrame, columns: dict[str, tuple[DataFrame, str, int]]) -> DataFrame:
    """``mean_vectors`` of several token columns, each with its word vectors, output column and size.

    All words meet their vectors in one join, and one aggregation finds all means.  No table with a row
    per report is ever joined, so none can be taken for a small one and sent to every task.
    """
    def words_of(column: str) -> Column:
        words = F.filter(F.coalesce(column, F.array().cast("array<string>")), lambda w: w != "")
        return F.transform(words, lambda w: F.struct(F.lit(column).alias("of"), w.alias("word")))

    known = reduce(DataFrame.union, (v.select(F.lit(c).alias("of"), "word", "vector") for c, (v, _, _) in columns.items()))
    means = [F.avg(F.when(F.col("of") == c, F.col("vector")[k])).alias(f"{out}_{k}")
             for c, (_, out, size) in columns.items() for k in range(size)]
    found = (df.select(ID, F.explode_outer(F.concat(*map(words_of, columns))).alias("w")).select(ID, "w.*")
             .join(known, ["of", "word"], "left").groupBy(ID).agg(*means))
    return found.select(ID, *[F.array(*[F.coalesce(f"{out}_{k}", F.lit(0.0)) for k in range(size)]).alias(out)
                              for _, out, size in columns.values()])


def embed(df: DataFrame, columns: dict[str, tuple[str, int]], min_count: int = 1) -> DataFrame:
    """``ID`` and the mean learned vector of each token column.

    ``columns`` maps a token column to (output column, vector size).
    """
    return _means(df, {tokens: (word_vectors(df, tokens, size, min_count=min_count), out, size)
                       for tokens, (out, size) in columns.items()})
