"""Collocations: phrases of two to five words that occur together far more often than by chance.

Texts are read once and kept as word codes.  A phrase can only be frequent if both of its halves are:
the one without its last word and the one without its first.  So one pass per length is enough.  It
walks double-array tries of the frequent shorter phrases from all text positions at once, one word at a
time, and counts the neighbouring positions that both reach the end of one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstudy.llm.storage import settle

DOCS_PER_SLICE = 1500
# Texts whose positions walk the tries at once; each position takes about 100 bytes meanwhile.
DOCS_PER_WALK = 500
# Phrases in one trie, about 50 MB; more phrases make more tries, which tasks walk one after another.
PHRASES_PER_TRIE = 1_000_000
BREAKS = r"[.,;:!?\n\x0b\x0c\r]+"
CODE_SCHEMA = "codes binary, lang string, words array<string>, word_codes array<long>, word_counts array<long>"


class Trie:
    """A double-array trie of phrases of equal length, each a row of word codes.

    State ``s`` leads by word ``w`` to ``base[s] + w`` if ``check`` names ``s`` there.
    """

    def __init__(self, phrases: np.ndarray):
        self.length = phrases.shape[1]
        self.words = np.unique(phrases)
        rows = np.searchsorted(self.words, phrases) + 1
        rows = rows[np.lexsort(rows.T[::-1])]
        self.phrases = self.words[rows - 1]
        self.base, self.check = np.zeros(1, np.int32), np.full(1, len(rows) * self.length + 1, np.int32)
        state = np.zeros(len(rows), np.int64)
        for depth in range(self.length):
            # Rows of one state lie together, and so do those of one word in it.
            new = np.ones(len(rows), bool)
            new[1:] = (state[1:] != state[:-1]) | (rows[1:, depth] != rows[:-1, depth])
            state = self._place(state[new], rows[new, depth])[np.cumsum(new) - 1]
        self.number = np.full(len(self.check), -1, np.int32)
        self.number[state] = np.arange(len(rows))

    def _place(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The new states that ``parents`` lead to by ``words``; equal parents lie together."""
        room = len(self.check) + 2 * len(words) + int(words.max(initial=0)) + 1
        self.base = np.append(self.base, np.zeros(room - len(self.base), np.int32))
        self.check = np.append(self.check, np.full(room - len(self.check), -1, np.int32))
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(parents))
        children, at = np.empty(len(parents), np.int64), 0
        several = np.flatnonzero(sizes > 1)
        # Parents with many words first; the others then fit into the gaps.
        for k in several[np.argsort(-sizes[several], kind="stable")].tolist():
            own = words[starts[k]:starts[k] + sizes[k]]
            spread, width = own - own[0], 256
            while True:  # try ``width`` places for the first word at once
                if at + width + int(spread[-1]) >= len(self.check):
                    grow = width + int(spread[-1]) + len(self.check) // 2
                    self.base = np.append(self.base, np.zeros(grow, np.int32))
                    self.check = np.append(self.check, np.full(grow, -1, np.int32))
                fits = np.flatnonzero(self.check[at:at + width] < 0) + at
                for gap in spread[1:].tolist():
                    fits = fits[self.check[fits + gap] < 0]
                    if not len(fits):
                        break
                if len(fits):
                    break
                at, width = at + width, 2 * width
            parent = int(parents[starts[k]])
            self.base[parent], self.check[fits[0] + spread] = fits[0] - own[0], parent
            children[starts[k]:starts[k] + sizes[k]] = fits[0] + spread
        single = starts[sizes == 1]
        free = np.flatnonzero(self.check < 0)
        if len(free) < len(single):
            free = np.append(free, np.arange(len(self.check), len(self.check) + len(single)))
            self.base = np.append(self.base, np.zeros(len(single), np.int32))
            self.check = np.append(self.check, np.full(len(single), -1, np.int32))
        free = free[:len(single)]
        self.base[parents[single]], self.check[free], children[single] = free - words[single], parents[single], free
        return children

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The number of the phrase that starts at each position, or -1."""
        words = np.searchsorted(self.words, codes)
        words[words == len(self.words)] = 0
        words = np.where(self.words[words] == codes, words + 1, 0)
        at = np.flatnonzero(words[:max(len(codes) - self.length + 1, 0)])
        state = np.zeros(len(at), np.int64)
        for depth in range(self.length):
            word = words[at + depth]
            after = self.base[state] + word
            after[(after < 0) | (after >= len(self.check))] = 0
            alive = (word > 0) & (self.check[after] == state)
            at, state = at[alive], after[alive]
        found = np.full(len(codes), -1, np.int32)
        found[at] = self.number[state]
        return found


def _code(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """The words of all texts as 64-bit codes of (language, word), with 0 between pieces, and their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, DOCS_PER_SLICE):
                part = batch.slice(k, DOCS_PER_SLICE)
                langs = part.column("lang")
                for lang in langs.unique():
                    texts = part.column("text").filter(pc.equal(langs, lang))
                    # A word of its own marks the end of a piece, so that no phrase crosses it.
                    texts = pc.replace_substring_regex(pc.ascii_lower(texts), BREAKS, " \n ")
                    words = pc.split_pattern_regex(pc.binary_join_element_wise(texts, "", " \n "), "[ \t]+")
                    coded = words.flatten().dictionary_encode()
                    places = coded.indices.to_numpy(zero_copy_only=False)
                    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
                    prefix = f"{lang.as_py()}\0"
                    codes = np.array([0 if w == "\n" else xxhash.xxh64_intdigest(prefix + w) >> 1 | 1 if w else -1
                                      for w in distinct], np.int64)
                    counts, real = np.bincount(places, minlength=len(distinct)), codes > 0
                    text, bounds = codes[places], words.offsets.to_numpy() - words.offsets[0].as_py()
                    bounds = np.append(0, np.cumsum(text >= 0))[bounds] * 8
                    blobs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [
                        None, pa.py_buffer(bounds), pa.py_buffer(text[text >= 0])])
                    # The first text's row also carries the words of all.
                    first = np.append(0, np.full(len(texts), real.sum())).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        blobs.cast(pa.binary()), pa.array([lang.as_py()] * len(texts), pa.string()),
                        *(pa.ListArray.from_arrays(pa.array(first), x) for x in (
                            coded.dictionary.filter(pa.array(real)), pa.array(codes[real]), pa.array(counts[real])))],
                        names=["codes", "lang", "words", "word_codes", "word_counts"])
                    del texts, words, coded, places, distinct, codes, text, blobs
                    # Python workers outlive their task; what they keep is missing in the steps after it.
                    pa.default_memory_pool().release_unused()

    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang")
    return docs.select(lang, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).mapInArrow(run, CODE_SCHEMA)


def _tries(phrases: DataFrame) -> list[Broadcast]:
    """The phrases in broadcast tries of bounded size; they pass the driver in pieces of that size."""
    context, tries, parts = phrases.sparkSession.sparkContext, [], -(-phrases.count() // PHRASES_PER_TRIE)
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    for k in range(parts):
        rows = phrases.where(part == k).select("phrase").toArrow().column(0).combine_chunks()
        if len(rows):
            tries.append(context.broadcast(Trie(rows.flatten().to_numpy().reshape(len(rows), -1))))
    return tries


def _count(texts: DataFrame, tries: list[Broadcast], min_count: int) -> DataFrame:
    """``phrase, n`` of the phrases that occur ``min_count`` times and have both their halves in the tries.

    Until they are counted, phrases are pairs of their halves' numbers, which take far less room than words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, DOCS_PER_WALK):
                codes = np.frombuffer(b"".join(batch.column(0).slice(k, DOCS_PER_WALK).to_pylist()), np.int64)
                accepted, before = np.full(len(codes), -1, np.int64), 0
                for trie in tries:
                    found = trie.value.find(codes)
                    accepted[found >= 0] = found[found >= 0] + before
                    before += len(trie.value.phrases)
                at = np.flatnonzero((accepted[:-1] >= 0) & (accepted[1:] >= 0))
                halves, n = np.unique(accepted[at] * before + accepted[at + 1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(halves), pa.array(n)], names=["halves", "n"])
            pa.default_memory_pool().release_unused()

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = np.cumsum([0, *(len(trie.value.phrases) for trie in tries)])
        for batch in filter(len, batches):
            first, second = np.divmod(batch.column(0).to_numpy(), ends[-1])
            words = np.empty((len(first), tries[0].value.length + 1), np.int64)
            for trie, start, end in zip(tries, ends, ends[1:]):
                here = (first >= start) & (first < end)
                words[here, :-1] = trie.value.phrases[first[here] - start]
                here = (second >= start) & (second < end)
                words[here, -1] = trie.value.phrases[second[here] - start, -1]
            offsets = pa.array(np.arange(len(words) + 1, dtype=np.int32) * words.shape[1])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(words.ravel())), batch.column(1)],
                                             names=["phrase", "n"])

    found = texts.select("codes").mapInArrow(run, "halves long, n long").groupBy("halves").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= min_count).mapInArrow(name, "phrase array<long>, n long")


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, absorb_percent: int = 100,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``n`` all words of its language.  Cut in two, the phrase's parts occur ``l``
    and ``r`` times, and the score is ``1000 * a * n / (l * r)``, rounded down, at the cut where it is
    lowest.  A phrase is left out if a longer one that holds it occurs at least ``absorb_percent`` as often.
    Words are lower-cased in ASCII and separated by spaces and tabs; phrases end at punctuation and line
    ends.  A null text has no words, a null language is ``und``, repeated rows count each time, and tables
    without frequent phrases give no rows.
    """
    texts = settle(_code(docs, lang_col, text_col), "word-codes")
    one = F.explode(F.arrays_zip("words", "word_codes", "word_counts")).alias("w")
    words = texts.select("lang", one).groupBy("lang", F.col("w.words").alias("word"), F.col("w.word_codes").alias("code")).agg(
        F.sum("w.word_counts").alias("n"))
    words = settle(words, "word-counts")
    if not words.groupBy("code").count().where("count > 1").isEmpty():
        raise ValueError("two words have the same 64-bit code")
    frequent = words.where(F.col("n") >= min_count)
    levels = [frequent.select(F.array("code").alias("phrase"), "n")]
    for _ in range(2, max_words + 1):
        levels.append(settle(_count(texts, _tries(levels[-1]), min_count), "phrases"))
    phrases = reduce(DataFrame.union, levels[1:])
    return _rank(phrases, frequent, words.groupBy("lang").agg(F.sum("n").alias("n")), top, absorb_percent)


def _rank(phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int, absorb_percent: int) -> DataFrame:
    """Score frequent phrases, drop those inside longer ones, and keep the best of each language."""
    size = F.size("phrase")
    # Shorter phrases inside each phrase, and how often the most frequent phrase around each occurs.
    inside = phrases.where(size > 2).select("n", F.explode(F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), k -> "
        "transform(sequence(1, size(phrase) - k + 1), i -> slice(phrase, i, k))))")).alias("phrase"))
    around = inside.groupBy("phrase").agg(F.max("n").alias("around"))
    kept = phrases.join(around, "phrase", "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("n") * absorb_percent))
    # The words of each phrase, to name it and find its language.
    named = (kept.select("phrase", F.col("n").alias("a"), F.posexplode("phrase").alias("at", "code"))
             .join(words.select("code", "lang", "word"), "code").groupBy("phrase", "a", "lang")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
                  .alias("text")))
    parts = phrases.union(words.select(F.array("code"), "n"))
    cuts = named.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).withColumns(
        {"left": F.expr("slice(phrase, 1, k)"), "right": F.expr("slice(phrase, k + 1, size(phrase) - k)")})
    cuts = (cuts.join(parts.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
            .join(parts.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right").join(totals, "lang"))
    big = "decimal(38,0)"
    cuts = cuts.withColumn("score", F.expr(
        f"(1000 * cast(a as {big}) * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    best = cuts.groupBy("lang", "phrase", "text", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = best.select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each language are among the best of its parts, so no task ranks a whole language.
    salt = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = F.row_number().over(Window.partitionBy("lang", salt).orderBy(*order))
    best = best.withColumn("rank", first).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
