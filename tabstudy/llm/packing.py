"""Packing documents into training sequences by best fit, with conflicts.

Documents are cut into pieces no longer than a sequence.  The longest piece goes first, into
the fullest sequence that still has room and no conflict.  Each sequence carries bitmaps of
the sources and of the groups of equal texts it holds: it takes a limited number of pieces
from one source and never two documents with the same text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.token_files import DOCS_PER_SLICE, shared_encoder

DOCS_PER_CHUNK = 4000
PIECE_FIELDS = [("sequence_id", pa.int64()), ("offset", pa.int32()), ("doc_id", pa.int64()), ("piece", pa.int32()),
                ("start", pa.int64()), ("n_tokens", pa.int32())]


def best_fit(lengths: list[int], sources: list[int], clusters: list[int | None], capacity: int,
             per_source: int) -> list[tuple[int, int]]:
    """The sequence and offset of each piece; pieces should come longest first.

    ``open_bins`` lists the sequences by free room, and the bits of ``rooms`` tell which rooms
    have any, so the next larger room is one bit search away.  The search goes on to larger
    rooms until a sequence has no conflict.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, held, used, places = 0, [], [], []
    for length, source, cluster in zip(lengths, sources, clusters):
        source_bit, cluster_bit = 1 << source, 0 if cluster is None else 1 << cluster
        room, chosen = length, None
        while chosen is None and (larger := rooms >> room):
            room += (larger & -larger).bit_length() - 1
            chosen = next((b for b in open_bins[room]
                           if not (held[b][-1] & source_bit or used[b] & cluster_bit)), None)
            room += chosen is None
        if chosen is None:
            chosen, room = len(held), capacity
            held.append([0] * per_source)
            used.append(0)
        else:
            open_bins[room].remove(chosen)
            if not open_bins[room]:
                rooms ^= 1 << room
        places.append((chosen, capacity - room))
        used[chosen] |= cluster_bit
        level = next(i for i in range(per_source) if not held[chosen][i] & source_bit)
        held[chosen][level] |= source_bit  # map i holds the sources with more than i pieces
        if room > length:
            open_bins[room - length].append(chosen)
            rooms |= 1 << room - length
    return places


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, per_source: int = 2, with_text: bool = False,
         id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every piece of every document with its place: one row per piece.

    Returns ``sequence_id, offset, doc_id, piece, start, n_tokens`` and, on request, the
    piece's ``text``.  Lengths count the tokenizer's ids and one for the end of the document.
    ``start`` is the piece's first token in its document; pieces end between words where they can.  Documents are packed in chunks of
    about ``DOCS_PER_CHUNK``, so no task grows with the table.  Null and empty texts take one
    token; null is a source of its own; repeated rows all get places, in separate sequences.
    """
    chunks = max(1, -(-docs.count() // DOCS_PER_CHUNK))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
        F.xxhash64(text).alias("cluster"), text.alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value)
        for batch in batches:
            for k in range(0, batch.num_rows, DOCS_PER_SLICE):
                part = batch.slice(k, DOCS_PER_SLICE)
                tokens, chars = zip(*encoder.cut(part.column("text"), capacity))
                columns = {c: part.column(c) for c in ("doc_id", "source", "cluster")}
                columns["pieces"] = pa.array(tokens, pa.list_(pa.int32()))
                if with_text:
                    columns |= {"chars": pa.array(chars, pa.list_(pa.int32())), "text": part.column("text")}
                yield pa.RecordBatch.from_pydict(columns)

    measured = rows.mapInArrow(measure, "doc_id long, source string, cluster long, pieces array<int>"
                               + ", chars array<int>, text string" * with_text)
    chunk = F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(chunks))

    def run(group: pa.Table) -> pa.Table:
        columns = group.to_pydict()
        ids, clusters = columns["doc_id"], columns["cluster"]
        numbers = {s: i for i, s in enumerate(dict.fromkeys(columns["source"]))}
        # Only texts that occur twice in the chunk can be in conflict.
        repeated = {c: i for i, c in enumerate(c for c, n in Counter(clusters).items() if n > 1)}
        pieces = [(i, end - n, n, k) for i, sizes in enumerate(columns["pieces"])
                  for k, (n, end) in enumerate(zip(sizes, accumulate(sizes)))]
        pieces.sort(key=lambda p: (-p[2], ids[p[0]] or 0, clusters[p[0]], p[1]))
        places = best_fit([p[2] for p in pieces], [numbers[columns["source"][p[0]]] for p in pieces],
                          [repeated.get(clusters[p[0]]) for p in pieces], capacity, per_source)
        base = columns["chunk"][0] << 32
        out = {"sequence_id": [base + b for b, _ in places], "offset": [o for _, o in places],
               "doc_id": [ids[i] for i, *_ in pieces], "piece": [k for *_, k in pieces],
               "start": [start for _, start, *_ in pieces], "n_tokens": [n for _, _, n, _ in pieces]}
        if with_text:
            cut = [[t[end - n:end] for n, end in zip(sizes, accumulate(sizes))]
                   for t, sizes in zip(columns["text"], columns["chars"])]
            out["text"] = [cut[i][k] for i, *_, k in pieces]
        return pa.table(out, schema=pa.schema(PIECE_FIELDS + [("text", pa.string())] * with_text))

    schema = "sequence_id long, offset int, doc_id long, piece int, start long, n_tokens int" + ", text string" * with_text
    return measured.withColumn("chunk", chunk).groupBy("chunk").applyInArrow(run, schema)
