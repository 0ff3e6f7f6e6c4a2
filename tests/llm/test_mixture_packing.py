"""Mixture packing: every id in one piece, full sequences, and each source's share in them."""

import os
from zlib import crc32

import numpy as np
import pytest

from tabstudy.llm import mixture_packing as P

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, offset string"


def test_runs_fill_every_sequence_and_carry_credit():
    queues = [6000, 3000, 1000, 240]
    total = sum(queues)
    runs = list(P.fill_windows(queues, [0.0] * 4, [q / total for q in queues], 1024, 100))
    served = np.zeros((10, 4))
    for window, q, n in runs:
        served[window, q] += n
    assert served.sum(axis=1).tolist() == [1024] * 10 and served.sum(axis=0).tolist() == queues
    target = np.outer(np.arange(1, 11), queues) * 1024 / total
    assert np.abs(np.cumsum(served, axis=0) - target).max() <= 300


def test_last_sequences_are_powers_of_two():
    sizes = {}
    for window, _, n in P.fill_windows([1000, 337], [0, 0], [0.75, 0.25], 1024, 64):
        sizes[window] = sizes.get(window, 0) + n
    assert list(sizes.values()) == [1024, 256, 32, 16, 8, 1]


@pytest.mark.parametrize("per_part,max_sent", [(4_000_000, 500_000), (700, 0)])
def test_every_id_lies_in_exactly_one_piece(spark, monkeypatch, per_part, max_sent):
    from tokenizers import Tokenizer

    monkeypatch.setattr(P, "TOKENS_PER_PART", per_part)
    monkeypatch.setattr(P, "MAX_SENT_QUEUES", max_sent)
    rows = [(i, f"Some words, number {i}. " * (i % 9), ("web", "books", None)[i % 5 % 3], "clash") for i in range(60)]
    rows += [(100, None, "web", None), (101, "", "rare", None), (102, "long text " * 900, "rare", None),
             (103, "same", "web", None), (104, "same", "web", None), (None, "no id", "web", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    pieces = P.pack_mixture(docs, TOKENIZER, capacity=256, run=64).collect()

    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    encode = Tokenizer.from_file(TOKENIZER)
    for doc_id, text, source, _ in rows:
        found = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = np.array(encode.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert b"".join(p.ids for p in found) == ids.tobytes()
        assert [p.start for p in found] == [sum(q.length for q in found[:k]) for k in range(len(found))]
        assert {(p.doc_tokens, p.source) for p in found} == {(len(ids), source)}
    for found in by_sequence.values():
        found.sort(key=lambda p: p.offset)
        assert [p.offset for p in found] == [sum(q.length for q in found[:k]) for k in range(len(found))]
        size = sum(p.length for p in found)
        assert size <= 256 and size & (size - 1) == 0


def test_checksums_and_an_empty_table(spark):
    piece = P.piece_checksums(P.pack_mixture(spark.createDataFrame([(1, "", "a", "x")], SCHEMA), TOKENIZER)).first()
    assert (piece.length, piece.doc_tokens, piece.ids_crc32) == (1, 1, crc32(b"\x01\0\0\0"))
    assert P.pack_mixture(spark.createDataFrame([], SCHEMA), TOKENIZER).isEmpty()
