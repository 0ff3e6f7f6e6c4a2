"""Collocations against plain counting, the trie against a dictionary."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tabstudy.llm import collocations as C

SCHEMA = "doc_id long, text string, lang string, phrase string"


def counted(rows, least, longest, top):
    found, langs = [], {}
    for _, text, lang, _ in rows:
        langs.setdefault("und" if lang is None else lang, []).append(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for lang, texts in langs.items():
        f, n = Counter(), 0
        for piece in (p for t in texts for p in re.split("[.,;:!?\n\x0b\x0c\r]", t)):
            words = re.findall("[^ \t]+", piece)
            n += len(words)
            f.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        common = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {}
        for p in common:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside.get(p[i:i + k], 0), f[p])
        kept = []
        for p in common:
            if inside.get(p, 0) >= f[p]:
                continue
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((lang, " ".join(p), f[p], f[p[:k]], f[p[k:]], n, score))
        kept.sort(key=lambda r: (-r[6], -r[2], r[1].encode()))
        found += [(r[0], i, *r[1:]) for i, r in enumerate(kept[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("per_trie", [1_000_000, 7])
def test_phrases_match_plain_counting(spark, monkeypatch, per_trie):
    monkeypatch.setattr(C, "PHRASES_PER_TRIE", per_trie)
    monkeypatch.setattr(C, "DOCS_PER_SLICE", 50)
    rng = random.Random(3)
    words = ["New", "york", "city", "of", "the", "a", "é", "É", "x y", "b-c", "\x00"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ",", " . "])
                        for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", "", None]), "clash") for i in range(300)]
    rows += [(900, None, "en", None), (901, "", "fr", None), (902, "the end of the end of the end of " * 400, "en", None)]
    rows += rows[:20]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = C.collocations(docs, min_count=6, top=25).collect()
    assert sorted(map(tuple, found)) == counted(rows, 6, 5, 25)


def test_no_rows_without_frequent_phrases(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert C.collocations(spark.createDataFrame([(1, "just once", "en", "")], SCHEMA)).isEmpty()


def test_trie_finds_every_phrase_at_every_position():
    rng = np.random.default_rng(5)
    phrases = np.unique(rng.integers(1, 40, (500, 3)) * 10 ** 12, axis=0)
    codes = rng.integers(0, 42, 4000) * 10 ** 12
    trie = C.Trie(phrases)
    known = {tuple(p) for p in phrases.tolist()}
    for at, number in enumerate(trie.find(codes).tolist()):
        phrase = tuple(codes[at:at + 3].tolist())
        assert (number >= 0) == (phrase in known)
        assert number < 0 or tuple(trie.phrases[number].tolist()) == phrase
    assert C.Trie(phrases[:1]).find(codes[:2]).tolist() == [-1, -1]
