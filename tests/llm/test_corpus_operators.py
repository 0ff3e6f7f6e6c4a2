"""Corpus operators against brute force, round trips and held-out labels, with odd rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from tabstudy.llm import (
    language, licences, line_cleaning, mixing, packing, quality_model, sharding, simhash, token_files,
)
from tabstudy.llm.components import components
from tabstudy.llm.queries import word_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "su", "ta") for b in ("n", "r", "st", "lo", "mi", "da", "pe")]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, empty and long texts, copies, near copies, repeated rows."""
    rng = random.Random(1)
    long = _text(rng, 5000)
    texts = [None, "", " \t\n", "One", "É à İ ß ﬁ 12.5 's <|endoftext|> x", long, long, long.replace("ban", "BAN", 3)]
    texts += [_text(rng, rng.randint(1, 300)) for _ in range(60)]
    texts += [t + " end" for t in texts[20:30]] + texts[30:40]
    out = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, 99)
           for i, t in enumerate(texts)]
    return out + out[10:12] + [(None, "no id here at all", "en", "s1", 1, 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_round_trip(spark, docs, rows, scratch, encoding):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(docs, f"{scratch}/t", path, encoding=encoding)
    got = token_files.read_tokens(spark, f"{scratch}/t").orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    by_text = Counter((r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1])) for r in rows)
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == by_text
    for r in got:
        assert r.start == start and r.n_tokens == len(r.ids)
        start += len(r.ids)
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    sums = {r.start: r.ids_crc32 for r in token_files.checksums(token_files.read_tokens(spark, f"{scratch}/t")).collect()}
    assert all(sums[r.start] == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)


def test_tokenizer_that_keeps_spaces_encodes_whole_texts():
    import pyarrow as pa
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    assert not encoder.by_word
    ids, counts = encoder.encode(pa.array(["Two  words", ""]))
    assert ids.tolist() == encoder.tokenizer.encode("Two  words").ids and counts.tolist() == [len(ids), 0]


def test_words_have_the_ids_of_the_whole_text():
    import pyarrow as pa
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    # Made-up texts: control tokens in either case, and capitals with combining marks.
    texts = ["a <|EndOfText|> b", "a <|endoftext|> b", "x<|STARTOFTEXT|>", "H\u0331amid T\u0308 E\u0301t\u00e9", "The THE the"]
    ids, counts = encoder.encode(pa.array(texts))
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert encoder.by_word and encoder.plain
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_punctuation_after_a_word_is_remembered_apart():
    import pyarrow as pa
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    text = "Word word, WORD. word$$$ word&& word#! word%*: Évité Évité?"
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert {"word", "évité"} <= set(encoder.places) and not {"word,", "WORD.", "word$$$"} & set(encoder.places)


def test_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = language.fit_profiles(docs.where("doc_id % 5 <> 0"), per_language=100)
    held = model.predict(docs.where("doc_id % 5 = 0"), keep=("doc_id", "lang")).collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held) > 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %%"), (4, "the")], "doc_id long, text string")
    got = {r.doc_id: r for r in model.predict(odd).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[4].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_shards_are_even_and_keep_equal_texts_together(docs, rows, empty):
    got = sharding.shard_by_size(docs, 3).collect()
    assert len(got) == len(rows)
    sizes, homes = Counter(), {}
    for r in got:
        sizes[r.shard] += r["size"]
        homes.setdefault((r["size"], r.text_crc32), set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert max(sizes.values()) <= max(sum(sizes.values()) / 3 * 1.05, 2 * 25_100)
    for shard in sizes:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert sharding.shard_by_size(empty, 3).count() == 0


def test_differencing_keeps_every_pile():
    piles = [[9, 1, 0], [8, 0, 0], [7, 0, 0], [6, 0, 0], [5, 0, 0], [4, 0, 0]]
    where, sizes = sharding.combine(piles)
    total = [0, 0, 0]
    for place, pile in zip(where, piles):
        assert sorted(place) == [0, 1, 2]
        for shard, size in zip(place, pile):
            total[shard] += size
    assert total == sizes and max(sizes) - min(sizes) <= 2


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, distance):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_simhash_groups_equal_brute_force(docs, rows, empty):
    got = simhash.near_duplicates(docs).collect()
    prints = {(r[0]): _simhash(r[1]) for r in rows}
    ids = sorted(i for i in prints if i is not None)
    group = _groups([prints[i] for i in ids], 4)
    assert len(got) == len(rows)
    assert all(r.fingerprint == f"{prints[r.doc_id]:016x}" for r in got)
    first = {i: ids[g] for i, g in zip(ids, group)}
    assert all(r.component_id == first[r.doc_id] for r in got if r.doc_id is not None)
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id for r in kept), key=str) == sorted([*set(first.values()), None], key=str)
    assert list(kept[0].asDict()) == docs.columns
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 4, 6])
def test_trie_join_finds_all_near_fingerprints(spark, distance):
    rng = random.Random(distance)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in prints[:30]:  # dense groups, and partners at or just beyond the limit
        for flips in (1, distance, distance + 1):
            prints.append(p ^ sum(1 << b for b in rng.sample(range(64), flips)))
    prints = sorted(set(prints))
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    links = simhash.near_prints(spark.createDataFrame(signed, "print long"), distance)
    found = {r.node % 2**64: r.root % 2**64 for r in components(links).collect()}
    want = _groups(prints, distance)
    got = [found.get(p, p) for p in prints]
    assert len({*zip(want, got)}) == len(set(want)) == len(set(got))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500), (900, 700)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 700: 700, 900: 700}


def test_mixture_uses_every_document_and_meets_the_limit(docs, rows, empty):
    got = mixing.mix(docs, max_repeats=1.5).collect()
    uses = Counter(r.doc.source for r in got)
    assert {(r.doc.doc_id, r.doc.text) for r in got} == {r[:2] for r in rows}
    tokens, weight = Counter(), {}
    for r in got:
        tokens[r.doc.source] += r.n_tokens
        weight[r.doc.source] = r.weight
    assert sum(weight.values()) == pytest.approx(1) and all(0 <= r.place < 1 for r in got) and len(uses) == 4
    assert max(r["pass"] for r in got) == 1
    single = mixing.mix(docs, max_repeats=1.0).collect()
    assert len(single) == len(rows)
    small = mixing.mix(docs, max_repeats=None, min_entropy=1.0, budget=2000).collect()
    assert all(r.weight == pytest.approx(0.25) for r in small)
    assert mixing.mix(empty).count() == 0


def test_packing_holds_everything_without_conflicts(docs, rows, empty):
    got = packing.pack(docs, word_tokenizer(), capacity=64, per_source=1, with_text=True).collect()
    bins, texts = {}, {}
    for r in got:
        bins.setdefault(r.sequence_id, []).append(r)
        texts.setdefault(r.doc_id, []).append((r.start, r.text))
    for held in bins.values():
        held.sort(key=lambda r: r.offset)
        assert all(a.offset + a.n_tokens == b.offset for a, b in zip(held, held[1:]))
        assert sum(r.n_tokens for r in held) <= 64
        full = [r.text for r in held if r.text]
        assert len(full) == len(set(full))
    for doc_id, text, *_ in rows:
        pieces = sorted(set(texts[doc_id]))
        assert "".join(t for _, t in pieces) == (text or "")
    assert packing.pack(empty, word_tokenizer()).count() == 0


def test_packed_lengths_are_token_ids(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(word_tokenizer())
    texts = ["Tokenizers split unusual wordlings, e.g. qzxwvk. " * 40, "\u6f22\u5b57" * 300, "short one"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = packing.pack(docs, word_tokenizer(), capacity=64, with_text=True).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        pieces = [r for r in got if r.doc_id == i]
        assert "".join(r.text for r in pieces) == text and max(r.n_tokens for r in pieces) <= 64
        assert sum(r.n_tokens for r in pieces) == len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
    for r in (r for r in got if r.doc_id == 0):
        assert r.n_tokens - len(tokenizer.encode(r.text, add_special_tokens=False).ids) in (0, 1)


def test_mixture_takes_given_token_counts(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 30), (2, "a b", "y", 10)], "doc_id long, text string, source string, n long")
    got = {r.doc.doc_id: r for r in mixing.mix(docs, max_repeats=1.0, tokens_col="n").collect()}
    assert got[1].n_tokens == 30 and got[1].weight == pytest.approx(0.75)


def _repeated(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts, held = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            held.update(range(i, i + 8))
    return len(held)


def test_cleaning_counts_and_verdicts(spark, docs, rows, empty):
    again = " ".join(WORDS[:12])
    bar = "Home | News | Contact"  # made-up navigation bar
    extra = [(200, f"{again} x {again}\n{again}.\n{again}.", None, None, 0, 0),
             (201, f"{' '.join(WORDS[:30])}.\n{bar}", None, None, 0, 0), (202, "\n".join([bar] * 9), None, None, 0, 0)]
    both = docs.union(spark.createDataFrame(extra, SCHEMA))
    got = {(r.doc.doc_id, r.doc.text): r for r in line_cleaning.judge(both).collect()}
    for doc_id, text, *_ in rows + extra:
        r, words = got[doc_id, text], re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), _repeated(words))
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))
    kept = {r.doc_id: r for r in line_cleaning.clean(both).collect()}
    assert kept[201].text == " ".join(WORDS[:30]) + "." and kept[201].n_chars == len(kept[201].text)
    assert 200 not in kept and 202 not in kept and 0 not in kept
    assert line_cleaning.clean(empty).count() == 0


def test_prose_with_phrases_and_quotation_marks_is_kept(spark):
    good = ["The design updates were finished before the summer began.", "Many of us share this view.",
            "Before the course starts, everyone has to sign up at the front desk and bring a pen.",
            "Il a dit « bonjour » et partit.", "Il a dit « bonjour » puis « bonsoir » et partit.", "« Bonjour ! »",
            "Er sagte »guten Tag« und dann »auf Wiedersehen« und ging.", "»Hej», sade han, »kom in».",
            "The choice a | b is written with one bar in most of the textbooks that we have used."]
    # Made-up page furniture.
    bad = ["All rights reserved.", "© 2024 Acme. All rights reserved.", "Please sign up.", "Terms of use, privacy policy.",
           "Home | News | Contact", "Home » News » Sports and games.", "Start • Shop • Help.", "Read more »"]
    lines = spark.createDataFrame([(x,) for x in good + bad], "line string")
    got = {r.line: r.bad for r in lines.select("line", line_cleaning.bad_line(lines.line).alias("bad")).collect()}
    assert got == dict.fromkeys(good, False) | dict.fromkeys(bad, True)
    text = " ".join(good)
    assert line_cleaning.clean(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text == text


def test_grades_of_held_out_documents(spark, data_dir, docs, empty):
    folder = os.path.join(data_dir, "sf0.1")
    texts, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_model.rate_documents(texts.where("doc_id % 3 <> 0"), labels)
    assert model.thresholds == sorted(model.thresholds)
    held = model.grade(texts.where("doc_id % 3 = 0")).join(labels, "doc_id").collect()
    clean = [r for r in held if r.quality == 1 and r.toxic == 0]
    toxic = [r for r in held if r.quality == 1 and r.toxic == 1]
    assert sum(r.at_least[1] >= 0.5 for r in clean) >= 0.97 * len(clean) > 0
    assert sum(r.at_least[1] < 0.5 for r in toxic) >= 0.8 * len(toxic) > 0
    assert all(r.at_least[0] >= r.at_least[1] for r in model.grade(docs).collect())
    assert model.select(empty).count() == 0 and model.select(docs).columns == docs.columns


def test_wrapped_licence_notices_are_found_once(spark, docs, empty):
    headers = {
        "gpl": ["This program is free software: you can redistribute it and/or modify",
                "it under the terms of the GNU General Public License as published by",
                "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version."],
        "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public",
                "License, v. 2.0. If a copy of the MPL was not distributed with this",
                "file, You can obtain one at https://mozilla.org/MPL/2.0/."],
        "apache": ['Licensed under the Apache License, Version 2.0 (the "License");',
                   "you may not use this file except in compliance with the License."],
        "cc-by-sa": ["This work is licensed under a Creative Commons", "Attribution-ShareAlike 4.0 License."],
        "mit": ["Permission is hereby granted, free of charge, to any person", "obtaining a copy of this software and",
                'associated documentation files (the "Software"), to deal'],
    }
    gpl2 = [headers["gpl"][0].replace("software:", "software;"), headers["gpl"][1],
            "the Free Software Foundation; either version 2 of the License, or"]
    # Made-up wrapping: over six lines, and with one word on each line.
    words = headers["apache"][0].split() + headers["apache"][1].split()
    narrow = [" ".join(words[i:i + 4]) for i in range(0, len(words), 4)]
    cases = [*headers.items(), ("gpl", gpl2), ("apache", narrow), ("apache", words)]
    assert len(narrow) == 6
    texts = [(i, "\n".join(["ban ken list.", "", *(f" * {x}" for x in lines), "", "mor sun."]))
             for i, (_, lines) in enumerate(cases)]
    # The same id twice: each row has its own notice.
    model = licences.fit_licences(docs)
    found = model.scan(spark.createDataFrame(texts + texts[:1], "doc_id long, text string"))
    got = sorted((r.doc_id, r.family, r.paragraph) for r in found.where("confirmed").collect())
    assert got == sorted((i, family, 2) for i, (family, _) in [(0, cases[0]), *enumerate(cases)])
    assert model.scan(empty).count() == 0
