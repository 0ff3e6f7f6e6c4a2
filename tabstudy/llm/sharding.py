"""Sharding by size with Karmarkar-Karp differencing.

Documents with equal texts stay together.  Such groups are dealt into buckets; each bucket
is partitioned on its own and leaves one pile per shard.  The piles of many buckets are
then combined in the same way, level by level, until one partition remains.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstudy.llm.storage import settle

ITEMS_PER_BUCKET = 5000


def combine(piles: Sequence[Sequence[int]]) -> tuple[np.ndarray, list[int]]:
    """Combine partial partitions: where each pile of each goes, and the shards' sizes.

    The two partial partitions with the largest spread are merged, the largest pile of one
    with the smallest of the other, until one is left.
    """
    shards = len(piles[0])
    where = np.zeros((len(piles), shards), np.int32)
    heap = []
    for i, sizes in enumerate(piles):
        order = sorted(range(shards), key=lambda j: (-sizes[j], j))
        content = [(i, j) for j in order]
        heap.append((sizes[order[-1]] - sizes[order[0]], i, [sizes[j] for j in order], content))
    heapq.heapify(heap)
    for tie in range(len(piles), 2 * len(piles) - 1):
        _, _, sizes, content = heapq.heappop(heap)
        _, _, others, added = heapq.heappop(heap)
        merged = sorted(((a + b, i) for i, (a, b) in enumerate(zip(sizes, reversed(others)))), reverse=True)
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], tie, [s for s, _ in merged],
                              [(-1, (content[i], added[-1 - i])) for _, i in merged]))
    _, _, sizes, content = heap[0]
    for shard, pile in enumerate(content):
        open_piles = [pile]
        while open_piles:
            i, j = open_piles.pop()
            if i < 0:
                open_piles.extend(j)
            else:
                where[i, j] = shard
    return where, sizes


def _assign(items: DataFrame, shards: int) -> DataFrame:
    """``key, shard`` for ``items`` (``key, size``)."""
    spark = items.sparkSession
    n = items.count()
    buckets = max(1, -(-n // ITEMS_PER_BUCKET))

    def first(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "key"])
        where, _ = combine([[s] + [0] * (shards - 1) for s in group["size"].tolist()])
        return pd.DataFrame({"key": group["key"], "size": group["size"], "bucket": group["bucket"],
                             "pile": where[:, 0]})

    dealt = items.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    placed = settle(dealt.groupBy("bucket").applyInPandas(first, "key string, size long, bucket long, pile int"),
                    "piles")
    # One row per bucket from here on; ``owner`` is the bucket of the level above.
    sums = (placed.groupBy("bucket", "pile").agg(F.sum("size").alias("size")).groupBy("bucket")
            .agg(F.map_from_entries(F.collect_list(F.struct("pile", "size"))).alias("m"))
            .select("bucket", F.array(*[F.coalesce(F.col("m")[j], F.lit(0)) for j in range(shards)]).alias("sizes")))
    found = None
    while True:
        buckets = -(-buckets // ITEMS_PER_BUCKET)

        def above(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values("bucket")
            where, sizes = combine([[int(x) for x in s] for s in group["sizes"]])
            return pd.DataFrame({"bucket": group["bucket"], "owner": group["owner"], "piles": where.tolist(),
                                 "sizes": [sizes] * len(group)})

        level = settle(sums.withColumn("owner", F.pmod(F.xxhash64("bucket"), F.lit(buckets))).groupBy("owner")
                       .applyInPandas(above, "bucket long, owner long, piles array<int>, sizes array<long>"), "levels")
        step = level.select("bucket", "owner", "piles")
        if found is None:
            found = step.select(F.col("bucket").alias("base"), "owner", "piles")
        else:
            found = found.withColumnRenamed("owner", "bucket").withColumnRenamed("piles", "below").join(step, "bucket")
            found = found.select("base", "owner", F.expr("transform(below, p -> piles[p])").alias("piles"))
        if buckets == 1:
            break
        sums = level.groupBy("owner").agg(F.first("sizes").alias("sizes")).withColumnRenamed("owner", "bucket")
    return (placed.join(found, placed["bucket"] == found["base"])
            .select("key", F.expr("piles[pile]").alias("shard")))


def shard_by_size(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all documents into ``shards`` of nearly equal bytes, equal texts together.

    Returns ``doc_id, size, text_crc32, shard, slot``.  A document's size is its UTF-8 bytes
    plus 1; a null text counts as empty.  ``slot`` numbers the documents of a shard from 0
    without gaps.  Rows with equal or null ids are all kept.  A group larger than an even
    share fills its shard alone.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    slim = settle(docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"), F.md5("text").alias("key")), "sizes")
    groups = slim.groupBy("key").agg(F.sum("size").alias("size"))
    if slim.isEmpty():
        return slim.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    chunks = max(1, -(-slim.count() // 50_000))
    placed = settle(slim.join(_assign(groups, shards), "key").select(
        "doc_id", "size", "text_crc32", "shard",
        F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(chunks)).alias("chunk")), "shards")
    counts = placed.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32"))
    return (placed.withColumn("place", place)
            .join(counts.select("shard", "chunk", before.alias("before")), ["shard", "chunk"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot")))
