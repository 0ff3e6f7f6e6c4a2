"""Packing token ids into training sequences that all hold the corpus's mixture of sources.

Each source is a queue of its documents' ids.  Every sequence credits each source with its
share of the tokens, and takes turns among the sources that have credit, in runs long enough
to keep text together.  What a source gets more or less than its share is carried to the next
sequence.  The queues are cut into equal parts, one task each; the fraction of a token that a
part leaves to a source is carried to the next part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabstudy.llm.storage import settle
from tabstudy.llm.token_files import DOCS_PER_SLICE, shared_encoder

TOKENS_PER_PART = 4_000_000
# Up to this many (file, source) pairs are sent to every task; more are joined by a shuffle.
MAX_SENT_QUEUES = 500_000
QUEUE_SCHEMA = "doc_id long, source string, part int, part_start long, n_tokens long, ids binary"
PIECE_SCHEMA = ("sequence_id long, offset long, doc_id long, source string, start long, length long, "
                "doc_tokens long, ids binary")


def fill_windows(queues: list[int], credit: list[float], shares: list[float], capacity: int,
                 run: int) -> Iterator[tuple[int, int, int]]:
    """Fill sequences from the queues: yields (sequence, queue, tokens taken) in order.

    ``queues`` holds the tokens of each queue and ``credit`` what each is owed at the start.
    A queue is served when it is owed at least ``run`` tokens; if none is, the one that is owed
    most comes next.  The last tokens, too few for a whole sequence, make sequences whose
    lengths are powers of two, so nothing is padded.
    """
    left, credit, window, turn = list(queues), list(credit), 0, 0
    total = sum(left)
    while total:
        size = capacity if total >= capacity else 1 << total.bit_length() - 1
        total -= size
        for q, share in enumerate(shares):
            credit[q] += share * size
        while size:
            order = [*range(turn, len(left)), *range(turn)]
            q = next((q for q in order if left[q] and credit[q] >= run), None)
            if q is None:
                q = max((q for q in order if left[q]), key=credit.__getitem__)
            taken = min(size, left[q], max(run, int(credit[q])))
            yield window, q, taken
            left[q] -= taken
            credit[q] -= taken
            size -= taken
            turn = (q + 1) % len(left)
        window += 1


def _queues(docs: DataFrame, tokenizer: Broadcast, kind: str, end_id: int, id_col: str, text_col: str,
            source_col: str) -> DataFrame:
    """The ids of every document, and how many ids of its source precede it in its partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, queued = shared_encoder(tokenizer.value), TaskContext.get().partitionId(), {}
        for batch in batches:
            for k in range(0, batch.num_rows, DOCS_PER_SLICE):
                rows = batch.slice(k, DOCS_PER_SLICE)
                ids, counts = encoder.encode(rows.column("text"))
                ids, counts = np.insert(ids, np.cumsum(counts), end_id).astype(kind), counts + 1
                starts = []
                for source, n in zip(rows.column("source").to_pylist(), counts.tolist()):
                    starts.append(queued.get(source, 0))
                    queued[source] = starts[-1] + n
                ends = np.append(0, np.cumsum(counts)) * ids.itemsize
                blobs = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("source"), pa.array(np.full(len(counts), part, np.int32)),
                     pa.array(starts, pa.int64()), pa.array(counts), blobs.cast(pa.binary())],
                    names=["doc_id", "source", "part", "part_start", "n_tokens", "ids"])

    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), source.alias("source"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).mapInArrow(run, QUEUE_SCHEMA)


def pack_mixture(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, run: int = 512, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every piece of every document with its ids and its place in a sequence.

    Returns ``sequence_id, offset, doc_id, source, start, length, doc_tokens, ids``: ``start``
    counts the document's ids before the piece and ``ids`` holds the piece's as little-endian
    unsigned 32-bit integers.  Sequences hold ``capacity`` ids, and a few of each part hold a smaller
    power of two.  A null text counts as empty and still has its end id; null is a source of
    its own; repeated rows are all packed.  An empty table gives no pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        text = file.read()
    kind = "<u2" if max(Tokenizer.from_str(text).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    tokenizer = docs.sparkSession.sparkContext.broadcast(text)
    queues = settle(_queues(docs, tokenizer, kind, end_id, id_col, text_col, source_col), "source-queues")
    sizes = queues.groupBy("part", "source").agg(F.sum("n_tokens").alias("n"))
    by_source = Window.partitionBy("source")
    before = F.sum("n").over(by_source.orderBy("part")) - F.col("n")
    sizes = settle(sizes.select("part", "source", "n", before.alias("before"),
                                F.sum("n").over(by_source).alias("total")), "queue-sizes")
    n_queues, tokens = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    parts = max(1, -(-tokens // TOKENS_PER_PART))
    if n_queues <= MAX_SENT_QUEUES:
        sizes = F.broadcast(sizes)

    # Part k takes the tokens [total * k / parts, total * (k + 1) / parts) of every queue.
    whole, width = "cast(total as decimal(38,0))", np.dtype(kind).itemsize
    cut = (queues.join(sizes.drop("n"), ["part", "source"])
           .withColumn("first", F.col("before") + F.col("part_start"))
           .withColumn("pack", F.explode(F.expr(
               f"sequence((cast(first + 1 as decimal(38,0)) * {parts} - 1) div {whole},"
               f" (cast(first + n_tokens as decimal(38,0)) * {parts} - 1) div {whole})")))
           .withColumn("start", F.expr(f"greatest({whole} * pack div {parts} - first, 0)"))
           .withColumn("length", F.expr(f"least({whole} * (pack + 1) div {parts} - first, n_tokens) - start"))
           .select("pack", "source", "total", "first", "doc_id", "start", "length", "n_tokens",
                   F.expr(f"substring(ids, cast(start * {width} + 1 as int), cast(length * {width} as int))").alias("ids")))

    def place(group: pa.Table) -> pa.Table:
        codes = group.column("source").combine_chunks().dictionary_encode()
        names, codes = codes.dictionary, codes.indices.to_numpy()
        order = np.lexsort((group.column("first").to_numpy() + group.column("start").to_numpy(), codes))
        group, codes = group.take(order), codes[order]
        column = {c: group.column(c).to_numpy() for c in ("pack", "total", "start", "length", "n_tokens")}
        pack, totals = int(column["pack"][0]), column["total"][np.searchsorted(codes, range(len(names)))].tolist()
        ids = np.frombuffer(b"".join(group.column("ids").to_pylist()), kind)
        # All queues in a row: documents end at some tokens, and runs of one sequence at others.
        doc_ends = np.cumsum(column["length"])
        owed = [total * pack % parts / parts for total in totals]
        runs = np.array(list(fill_windows(np.bincount(codes, column["length"]).astype(int).tolist(), owed,
                                          [total / tokens for total in totals], capacity, run)), np.int64)
        run_start = np.cumsum(runs[:, 2]) - runs[:, 2]
        offset = run_start - run_start[np.searchsorted(runs[:, 0], runs[:, 0])]
        by_queue = np.argsort(runs[:, 1], kind="stable")
        runs, offset = runs[by_queue], offset[by_queue]
        run_ends = np.cumsum(runs[:, 2])
        ends = np.union1d(doc_ends, run_ends)
        starts = np.append(0, ends[:-1])
        doc, of_run = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(run_ends, starts, "right")
        blobs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [
            None, pa.py_buffer(np.append(0, ends) * 4), pa.py_buffer(ids.astype("<u4"))])
        return pa.table({
            "sequence_id": (pack << 32) + runs[of_run, 0],
            "offset": offset[of_run] + starts - (run_ends - runs[:, 2])[of_run],
            "doc_id": group.column("doc_id").combine_chunks().take(pa.array(doc)),
            "source": names.take(pa.array(codes[doc])),
            "start": column["start"][doc] + starts - (doc_ends - column["length"])[doc],
            "length": ends - starts, "doc_tokens": column["n_tokens"][doc], "ids": blobs.cast(pa.binary())})

    pieces = cut.groupBy("pack").applyInArrow(place, PIECE_SCHEMA)
    return pieces.withColumn("source", F.when(F.col("source") != "", F.substring("source", 2, 1 << 30)))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with the crc32 of their ids, as ``ids_crc32``, in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "source")
