"""Deal documents to shards on a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring; a document belongs to the next
node clockwise from the hash of its id.  A shard takes documents up to its
capacity and the rest goes on clockwise to the next shard with room.  The
capacities add up to the number of documents, so shard sizes differ by one at
most, while documents of shards with room stay where plain hashing puts them.

The ring has a fixed number of cells.  The driver sees only one count per
cell; it turns them into rank ranges, and each document finds its shard and
slot from its rank in its cell.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm import corpus

SHARDS = 8
NODES = 128          # virtual nodes of each shard
CELL_BITS = 16       # the ring has 2 ** CELL_BITS cells


def ring_nodes(shards: int, nodes: int = NODES, bits: int = CELL_BITS) -> list[tuple[int, int]]:
    """The virtual nodes as ``(cell, shard)`` in ring order."""
    def cell(shard: int, node: int) -> int:
        digest = hashlib.sha256(f"{shard}/{node}".encode()).digest()
        return int.from_bytes(digest[:8], "big") >> (64 - bits)
    return sorted((cell(s, n), s) for s in range(shards) for n in range(nodes))


def bounded_ranges(counts: dict[int, int], shards: int, nodes: int = NODES,
                   bits: int = CELL_BITS) -> list[tuple[int, int, int, int, int]]:
    """Splits the cells' rows over the shards.

    Returns ``(cell, first rank, end rank, shard, first slot)``.  Each shard
    first takes its own cells' rows in ring order, up to its capacity; what
    is left over walks clockwise from its cell to shards that have room.
    """
    ring = ring_nodes(shards, nodes, bits)
    places = [cell for cell, _ in ring]
    home = {cell: bisect.bisect_left(places, cell) % len(ring) for cell in counts}
    load = [0] * shards
    for cell, n in counts.items():
        load[ring[home[cell]][1]] += n
    base, extra = divmod(sum(counts.values()), shards)
    fullest = sorted(range(shards), key=lambda s: (-load[s], s))
    room = [base] * shards
    for shard in fullest[:extra]:
        room[shard] += 1

    pieces, left = [], []
    for cell in sorted(counts):
        shard = ring[home[cell]][1]
        own = min(room[shard], counts[cell])
        room[shard] -= own
        if own:
            pieces.append((cell, 0, own, shard))
        if own < counts[cell]:
            left.append((cell, own, counts[cell]))
    for cell, start, end in left:
        node = home[cell]
        while start < end:
            shard = ring[node % len(ring)][1]
            taken = min(room[shard], end - start)
            if taken:
                room[shard] -= taken
                pieces.append((cell, start, start + taken, shard))
                start += taken
            node += 1
    slots, out = [0] * shards, []
    for cell, start, end, shard in sorted(pieces):
        out.append((cell, start, end, shard, slots[shard]))
        slots[shard] += end - start
    return out


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Adds ``ring_shard`` (0 to ``shards`` - 1) and ``ring_slot`` (gapless from 0).

    ``docs`` needs ``doc_id`` and ``text``; other columns stay.  Null ids
    share one place on the ring.  Repeated rows get slots of their own.  An
    empty table gives an empty result.
    """
    rows = docs.withColumns({"ring_hash": F.xxhash64("doc_id"), "ring_text": F.xxhash64("text")}).withColumn(
        "ring_cell", F.shiftrightunsigned("ring_hash", 64 - CELL_BITS).cast("int"))
    counts = {r.ring_cell: r["count"] for r in rows.groupBy("ring_cell").count().collect()}
    ranges = docs.sparkSession.createDataFrame(
        bounded_ranges(counts, shards),
        "ring_cell int, ring_from long, ring_end long, ring_shard int, ring_base long")
    in_cell = Window.partitionBy("ring_cell").orderBy("ring_hash", "doc_id", "ring_text")
    ranked = rows.withColumn("ring_rank", F.row_number().over(in_cell).cast("long") - 1)
    inside = (F.col("ring_rank") >= F.col("ring_from")) & (F.col("ring_rank") < F.col("ring_end"))
    # At most one range per cell and shard, so the ranges are safe to broadcast.
    return (ranked.join(F.broadcast(ranges), "ring_cell").where(inside)
            .withColumn("ring_slot", F.col("ring_base") + F.col("ring_rank") - F.col("ring_from"))
            .drop("ring_hash", "ring_text", "ring_cell", "ring_rank", "ring_from", "ring_end", "ring_base"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its slot in the shard."""
    docs = corpus.read(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    rows = assign_shards(docs.withColumn("text", F.col("text_crc32")))
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                       F.col("ring_shard").alias("shard"), F.col("ring_slot").alias("slot"),
                       F.lit(None).cast("int").alias("grown_shard"))
