"""Text quality as an ordered grade, with a cumulative-link model.

One set of word weights gives each text a score, and ordered thresholds part the grades: the
chance that a text deserves grade k or better is the logistic function of its score less
threshold k.  A text counts as the set of its tokens' 64-bit hashes.  An L1 penalty leaves
weight only on tokens that bear on the grade, so the fitted model is small.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words, and runs of other visible characters.
TOKENS = re.compile(r"[^\W\d_]+|[\W\d_]+")


def token_pairs(texts: pa.Array, wanted: dict[int, int] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct tokens, as pairs of the text's row and the token's hash.

    With ``wanted`` only its tokens are returned, by their numbers in it.  Each distinct word
    of the batch is split and hashed once.
    """
    words = pc.split_pattern_regex(pc.fill_null(texts, ""), r"\s+")
    coded = words.flatten().dictionary_encode()
    tokens, sizes = [], []
    for word in coded.dictionary.to_pylist():
        found = [xxhash.xxh64_intdigest(t) for t in TOKENS.findall(word.lower())]
        if wanted is not None:
            found = [wanted[t] for t in found if t in wanted]
        tokens += found
        sizes.append(len(found))
    at, sizes = coded.indices.to_numpy(zero_copy_only=False), np.array(sizes, np.int64)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    held = sizes[at] > 0
    at, rows = at[held], rows[held]
    counts = sizes[at]
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    token = np.array(tokens, np.uint64)[np.repeat((np.cumsum(sizes) - sizes)[at], counts) + inside]
    rows = np.repeat(rows, counts)
    order = np.lexsort((token, rows))
    rows, token = rows[order], token[order]
    fresh = np.append(True, (rows[1:] != rows[:-1]) | (token[1:] != token[:-1]))[:len(rows)]
    return rows[fresh], token[fresh]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_cumulative_link(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, levels: int, penalty: float,
                        rounds: int = 200, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by proximal gradient steps of adaptive size.

    ``rows`` and ``columns`` are the places of the ones in the token table; ``grades`` has one
    grade from 0 to ``levels`` - 1 per row.
    """
    n, m = len(grades), int(columns.max(initial=-1)) + 1
    share = np.array([(grades >= k).mean() for k in range(1, levels)]).clip(1 / (n + 1), n / (n + 1))
    weights, thresholds = np.zeros(m), -np.log(share / (1 - share))
    seen, seen_t = np.full(m, 1e-8), np.full(levels - 1, 1e-8)
    for _ in range(rounds):
        score = np.bincount(rows, weights[columns], n)
        reach = np.hstack([np.ones((n, 1)), _logistic(score[:, None] - thresholds), np.zeros((n, 1))])
        own, above = reach[np.arange(n), grades], reach[np.arange(n), grades + 1]
        chance = np.maximum(own - above, 1e-12)
        slope = np.bincount(columns, (own + above - 1)[rows], m) / n
        slope_t = np.array([((grades == k) * own * (1 - own) / chance).sum()
                            - ((grades == k - 1) * above * (1 - above) / chance).sum() for k in range(1, levels)]) / n
        seen += slope**2
        seen_t += slope_t**2
        step = rate / np.sqrt(seen)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        thresholds = np.sort(thresholds - rate * slope_t / np.sqrt(seen_t))
    return weights, thresholds


@dataclass(frozen=True)
class GradeModel:
    """Token weights by hash, and one threshold per grade above the lowest."""

    weights: dict[int, float]
    thresholds: list[float]

    def grade(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``doc_id, at_least, expected_grade`` for every whole text.

        ``at_least[k]`` is the chance of grade k + 1 or better, which falls with k, and
        ``expected_grade`` their sum.  Null counts as the empty text.
        """
        id_type = docs.select(id_col).schema[0].dataType.simpleString()
        return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
            self._run, f"doc_id {id_type}, at_least array<double>, expected_grade double")

    def _run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = self.chances(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chances.tolist(), pa.list_(pa.float64())), pa.array(chances.sum(1))],
                names=["doc_id", "at_least", "expected_grade"])

    def chances(self, texts: pa.Array) -> np.ndarray:
        """One row per text with the chance of each grade above the lowest."""
        rows, tokens = token_pairs(texts, {token: i for i, token in enumerate(self.weights)})
        weights = np.array(list(self.weights.values()))
        score = np.bincount(rows, weights[tokens.astype(np.int64)] if len(rows) else None, len(texts))
        return _logistic(score[:, None] - np.array(self.thresholds))

    def select(self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
        """The rows of ``docs`` whose chance of the best grade reaches ``threshold``."""
        place = docs.columns.index(text_col)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(self.chances(batch.column(place))[:, -1] >= threshold))

        return docs.mapInArrow(run, docs.schema)


def fit_grades(rated: DataFrame, grades: int, max_rated: int = 10_000, penalty: float = 5e-4, min_texts: int = 3,
               id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade") -> GradeModel:
    """Fit on ``rated`` texts with whole grades from 0 to ``grades`` - 1.

    At most ``max_rated`` texts are used, those with the smallest hash of their id; one task
    fits the model on them.  Rows without text or grade are left out, and so are tokens in
    fewer than ``min_texts`` texts.  Without any rated text every grade is as likely.
    """
    known = rated.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                         F.col(grade_col).cast("int").alias("grade")).where("text is not null and grade is not null")
    sample = known.orderBy(F.xxhash64("id"), "id").limit(max_rated).select("text", "grade").coalesce(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, tokens, marks, n = [], [], [], 0
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                row, token = token_pairs(part.column(0))
                rows.append(row + n)
                tokens.append(token)
                marks.append(part.column(1).to_numpy())
                n += part.num_rows
        if n:
            row, token = np.concatenate(rows), np.concatenate(tokens)
            distinct, column, texts = np.unique(token, return_inverse=True, return_counts=True)
            common = texts >= min_texts
            number = np.cumsum(common) - 1
            held = common[column]
            weights, thresholds = fit_cumulative_link(row[held], number[column[held]], np.concatenate(marks), grades,
                                                      penalty)
            used = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct[common][used].view(np.int64)), pa.array(weights[used])], names=["token", "value"])
            yield pa.RecordBatch.from_arrays([pa.nulls(len(thresholds), pa.int64()), pa.array(thresholds)],
                                             names=["token", "value"])

    found = sample.mapInArrow(run, "token long, value double").collect()
    return GradeModel({r.token % 2**64: r.value for r in found if r.token is not None},
                      [r.value for r in found if r.token is None] or [0.0] * (grades - 1))


def rating(quality: Column, toxic: Column) -> Column:
    """Grades from two yes/no labels: 0 toxic, 1 poor, 2 good; null if they leave it open."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when((quality == 1) & (toxic == 0), 2)


def rate_documents(docs: DataFrame, labels: DataFrame, max_rated: int = 10_000) -> GradeModel:
    """Fit the model of toxic, poor and good texts on at most ``max_rated`` labelled documents."""
    rated = labels.select("doc_id", rating(F.col("quality"), F.col("toxic")).alias("grade")).where("grade is not null")
    sample = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated)
    # The sample is bounded, so it goes to the texts instead of the texts to it.
    return fit_grades(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), 3, max_rated)
