"""Token id files: each document's token ids as a Parquet list column, in document order.

The ids are dictionary encoded (or delta encoded), in row groups and pages of a chosen
size.  Parquet's page indexes let a reader that filters on ``doc_id`` skip the pages of
other documents, and a reader that selects only metadata never touches the ids.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOKEN_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
DOCS_PER_SLICE = 1000
# Distinct words that a worker remembers before it starts afresh: about 100 MB.
WORD_MEMORY = 500_000
# A word of precomposed Latin letters may have punctuation after it.
LETTERS, TAIL = "[A-Za-zÀ-ÖØ-öø-ÿ]+", ".,;:!?#$%&*"
LATIN_WORD, LATIN_STEM = (re.compile(x).fullmatch for x in (f"{LETTERS}[{TAIL}]*", LETTERS))
LATIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


class WordEncoder:
    """Encodes texts, and each distinct word only once if the tokenizer allows it.

    It does when spaces always end a token; texts then have the ids of their words, one after
    another.  Any other tokenizer encodes whole texts.
    """

    PROBES = ("a b", "Some Words, and  more.", "x 1 's\n't (y)", " lead", "trail ", "é Été !! ?")

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.plain, self.letters = False, {}
        self._forget()
        self.by_word = not any(c.isspace() for t in added for c in t) and self._same_by_word(self.PROBES)
        # Latin words often need only lower case and the model, apart from the punctuation after
        # them.  All others go to the tokenizer as they are: it looks for special tokens and
        # composes accents first.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else None
        self.letters = {ord(c): split(c)[0][0] for c in LATIN_LETTERS} if self.by_word and split else {}
        self.plain = all(self.letters.get(ord(c)) == c for c in "abcdefghijklmnopqrstuvwxyz")
        self.plain = self.plain and not any(map(LATIN_WORD, added))
        self.plain = self.plain and self._same_by_word((
            "Été, word. QZXWVK! Tokenizers?! straßen;", "Añb: ÀÖØöøÿ ÞÐ... a#$ É%,&*"))
        self._forget()

    def _same_by_word(self, texts: tuple[str, ...]) -> bool:
        return all(self._whole([text])[0].tolist() == self._encode_words(pa.array([text]))[0].tolist() for text in texts)

    def _forget(self) -> None:
        """Start an empty word memory: each word's place, and the ids of all words with their bounds."""
        self.places: dict[str, int] = {}
        self.ids, self.bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _remember(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes, dtype=np.int64)])

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the remembered words at these places, one after another, and their numbers."""
        counts = self.bounds[at + 1] - self.bounds[at]
        ends = np.cumsum(counts)
        # Id k of a word lies at the word's start in the memory plus k.
        shift = np.repeat(self.bounds[at] - (ends - counts), counts)
        return self.ids[np.arange(len(shift)) + shift], counts

    def _places(self, words: pa.Array) -> np.ndarray:
        """The place of each word in the memory, where new words are added."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        at = np.fromiter(map(self.places.get, distinct, repeat(-1)), np.int64, len(distinct))
        missing = np.flatnonzero(at < 0)
        stems, others = [], []
        for k in missing.tolist():
            (stems if self.plain and LATIN_STEM(distinct[k]) else others).append(distinct[k])
        model, letters = self.tokenizer.model.tokenize, self.letters
        found = [[t.id for t in model(s if s.isascii() else s.translate(letters))] for s in stems]
        self._remember(stems, np.fromiter(chain.from_iterable(found), np.int32), [len(x) for x in found])
        found = self._whole(others)
        self._remember(others, np.concatenate([np.empty(0, np.int32), *found]), [len(x) for x in found])
        at[missing] = [self.places[distinct[k]] for k in missing.tolist()]
        return at[coded.indices.to_numpy()]

    def _words(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """The words of each text, and the places in the memory of each word and of the punctuation after it."""
        if len(self.places) > WORD_MEMORY:
            self._forget()
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        stems, tails = coded.dictionary, pa.array([""] * len(coded.dictionary), pa.string())
        if self.plain:
            latin = pc.match_substring_regex(stems, f"^{LETTERS}[{TAIL}]*$")
            tails = pc.if_else(latin, pc.replace_substring_regex(stems, f"^{LETTERS}", ""), "")
            stems = pc.if_else(latin, pc.utf8_lower(pc.utf8_rtrim(stems, TAIL)), stems)
        at = np.stack([self._places(stems), self._places(tails)], axis=1)
        return words, at, coded.indices.to_numpy()

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """All ids of ``texts`` in one array, the number of ids of each word, and the words of each text."""
        words, at, of = self._words(texts)
        ids, counts = self._ids(at[of].ravel())
        return ids, counts.reshape(-1, 2).sum(axis=1), words

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each text."""
        if not self.by_word:
            ids = self._whole(texts.to_pylist())
            return np.concatenate([np.empty(0, np.int32), *ids]), np.array([len(x) for x in ids], np.int64)
        ids, counts, words = self._encode_words(texts)
        before = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(before[words.offsets.to_numpy() - words.offsets[0].as_py()])

    def _inside(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and characters of the smallest parts of ``text`` that end both a token and a character."""
        offsets = np.array(self.tokenizer.encode(text, add_special_tokens=False).offsets, np.int64).reshape(-1, 2)
        first = np.flatnonzero(offsets[1:, 0] >= np.maximum.accumulate(offsets[:, 1])[:-1]) + 1
        return (np.diff(np.concatenate([[0], first, [len(offsets)]])),
                np.diff(np.concatenate([[0], offsets[first, 0], [len(text)]])))

    def cut(self, texts: pa.Array, capacity: int) -> list[tuple[list[int], list[int]]]:
        """The tokens and the characters of each piece of each text, of at most ``capacity`` tokens.

        One more token ends the text.  Pieces end between words; only a word that is longer
        than a piece is cut inside, between two of its tokens.
        """
        if self.by_word:
            words, at, of = self._words(texts)
            flat, counts = words.flatten(), (self.bounds[at + 1] - self.bounds[at]).sum(axis=1)[of]
            bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        else:
            flat, counts, bounds = texts, self.encode(texts)[1], np.arange(len(texts) + 1)
        chars = pc.utf8_length(flat).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        out = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            tokens, lengths = counts[a:b], chars[a:b].copy()
            lengths[-1:] -= 1  # no space follows the last word
            if tokens.sum() < capacity:
                out.append(([int(tokens.sum()) + 1], [int(lengths.sum())]))
                continue
            parts, done = [], 0
            for k in np.flatnonzero(tokens > capacity):
                inner, inner_chars = self._inside(flat[int(a + k)].as_py())
                inner_chars[-1] += lengths[k] - inner_chars.sum()
                parts += [(tokens[done:k], lengths[done:k]), (inner, inner_chars)]
                done = k + 1
            parts += [(tokens[done:], lengths[done:]), ([1], [0])]
            ends, places = (np.concatenate([[0], np.cumsum(np.concatenate(x))]).astype(np.int64) for x in zip(*parts))
            cuts = [0]
            while cuts[-1] < len(ends) - 1:
                cuts.append(max(cuts[-1] + 1, int(np.searchsorted(ends, ends[cuts[-1]] + capacity, "right")) - 1))
            out.append((np.diff(ends[cuts]).tolist(), np.diff(places[cuts]).tolist()))
        return out


@lru_cache(maxsize=2)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def encode(docs: DataFrame, tokenizer_path: str, end_id: int | None = 1, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, ordered by id within and across partitions.

    Returns ``doc_id, part, part_start, n_tokens, ids``: ``part`` numbers the partitions in
    id order and ``part_start`` counts the ids before the document in its part.  ``end_id``
    closes each document.  A null text counts as empty; rows with equal or null ids are all
    kept, nulls first.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    ending = [] if end_id is None else [end_id]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = shared_encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for k in range(0, batch.num_rows, DOCS_PER_SLICE):
                rows = batch.slice(k, DOCS_PER_SLICE)
                ids, counts = encoder.encode(pc.fill_null(rows.column(1), ""))
                if ending:
                    ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(np.full(len(counts), part, np.int32)), pa.array(start + ends - counts),
                    pa.array(counts), pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(ids))],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(ends[-1])

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return ordered.mapInArrow(run, TOKEN_SCHEMA)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = 1,
                 encoding: str = "dictionary", row_group_mb: int = 32, page_kb: int = 256, **columns: str) -> None:
    """Encode ``docs`` and write their ids under ``path``; ``encoding`` is dictionary or delta."""
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"encoding must be dictionary or delta, not {encoding}")
    (encode(docs, tokenizer_path, end_id, **columns).write
     .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
     .option("parquet.writer.version", "PARQUET_1_0" if encoding == "dictionary" else "PARQUET_2_0")
     .option("parquet.block.size", str(row_group_mb << 20)).option("parquet.page.size", str(page_kb << 10))
     .parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one.  Select only the columns you
    need and filter on ``doc_id`` to read only their pages.
    """
    rows = spark.read.schema(TOKEN_SCHEMA).parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # one row per file
    return (rows.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: the crc32 of the ids as little-endian 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")),
                                              pa.array(crc, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
