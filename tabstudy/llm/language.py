"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound into one
vector: the first is rotated by two places, the second by one, and the three are multiplied.
The sum of a text's letter triples is its profile; the sum over a language's texts is the
language's prototype.  A text gets the language whose prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 1024
# Letters share vectors when their code points are equal modulo this prime.
SLOTS = 1021
UNKNOWN = "und"
CHARS_PER_SLICE = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=2)
def _letter_vectors(dimensions: int) -> tuple[np.ndarray, ...]:
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SLOTS, dimensions))
    return np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors


def profiles(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """One profile per text; the zero vector for texts without letters.

    Runs of other characters count as one word boundary.
    """
    padded = [f" {(t or '').lower()} " for t in texts]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in padded])
    letter = _letters()[chars]
    keep = letter | np.append(True, letter[:-1])
    codes, owner = np.where(letter, chars % SLOTS, ord(" "))[keep].astype(np.int64), owner[keep]
    triples = (codes[:-2] * SLOTS + codes[1:-1]) * SLOTS + codes[2:]
    keys, counts = np.unique((owner[:-2] * SLOTS**3 + triples)[owner[:-2] == owner[2:]], return_counts=True)
    distinct, column = np.unique(keys % SLOTS**3, return_inverse=True)
    table = np.zeros((len(texts), len(distinct)), np.float32)
    table[keys // SLOTS**3, column] = counts
    first, second, third = _letter_vectors(dimensions)
    bound = first[distinct // SLOTS**2] * second[distinct // SLOTS % SLOTS] * third[distinct % SLOTS]
    out = table @ bound.astype(np.float32)
    out[np.bincount(owner, codes != ord(" "), len(texts)) == 0] = 0
    return out


def _slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Runs of texts with about ``CHARS_PER_SLICE`` characters in all."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHARS_PER_SLICE or i + 1 == len(texts):
            yield texts[start:i + 1]
            start, size = i + 1, 0


@dataclass(frozen=True)
class LanguageProfiles:
    """Prototype vectors of unit length, one per language, in the order of ``languages``."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """The kept columns, ``lang_pred`` and ``score`` (the cosine, at least 0).

        Texts that are null or hold no letter get ``und`` with score 0.
        """
        languages, prototypes = np.array([*self.languages, UNKNOWN]), self.prototypes

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best, score = [np.empty(0, np.int64)], [np.empty(0)]
                for texts in _slices(batch.column(batch.num_columns - 1).to_pylist()):
                    vectors = profiles(texts, prototypes.shape[1])
                    length = np.linalg.norm(vectors, axis=1)
                    cosines = (vectors @ prototypes.T) / np.maximum(length, 1e-9)[:, None]
                    found = (length > 0) & (len(languages) > 1)
                    best.append(np.where(found, cosines.argmax(1) if len(languages) > 1 else 0, len(languages) - 1))
                    score.append(np.where(found, cosines.max(1, initial=0), 0).clip(0, 1))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(languages[np.concatenate(best)].tolist(), pa.string()),
                     pa.array(np.concatenate(score).astype(float))], names=[*keep, "lang_pred", "score"])

        kept = docs.select(*keep)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
        return (docs.select(*keep, F.col(text_col).cast("string").alias("_profiled_text"))
                .mapInArrow(run, f"{schema}, lang_pred string, score double"))


def fit_profiles(labelled: DataFrame, per_language: int = 2000, dimensions: int = DIMENSIONS,
                 id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageProfiles:
    """Learn one prototype per language from at most ``per_language`` texts of each.

    The texts are those with the smallest hash of their id, a sample that does not depend on
    partitioning.  Rows without language or text are left out.  The driver receives one
    vector per language and sampling partition, 16 at most.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    ids = (rows.where("lang is not null and text is not null").select("id", "lang")
           .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).select("id", "lang"))
    # At most ``per_language`` rows per language, so small enough to send everywhere.
    sample = rows.join(F.broadcast(ids), ["id", "lang"]).select("lang", "text").repartition(16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = np.array(batch.column(0).to_pylist()), batch.column(1).to_pylist()
            start = 0
            for part in _slices(texts):
                vectors, own = profiles(part, dimensions), langs[start:start + len(part)]
                start += len(part)
                for lang in set(own.tolist()):
                    sums[lang] = sums.get(lang, 0) + vectors[own == lang].sum(0, dtype=float)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()),
                                          pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                                         names=["lang", "total"])

    totals: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(run, "lang string, total array<double>").collect():
        totals[row.lang] = totals.get(row.lang, 0) + np.array(row.total)
    languages = sorted(k for k, v in totals.items() if np.any(v))
    vectors = np.array([totals[k] / np.linalg.norm(totals[k]) for k in languages], np.float32)
    return LanguageProfiles(languages, vectors.reshape(len(languages), dimensions))
