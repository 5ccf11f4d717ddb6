"""Exact Jaccard join of documents: groups of near copies by word shingles.

Jaccard distance is a metric, so distances to a few pivots bound the distances
between documents.  Pivots taken at random would be at distance 1 from nearly
every document, so they are found where documents are close:

1. **Cells.**  A document's shingles are dealt into more segments than two
   similar documents can differ in, so these agree in at least one segment.
   Equal segments form a cell, and the cell's smallest document is its pivot.
2. **Regions.**  The documents of a pivot's cells are its region.  Those
   within the allowed distance are linked to the pivot, and so to each other.
3. **Rings.**  Only a document outside the pivot's ball can have links that
   are still unknown.  By the triangle inequality, it can be close only to
   documents at a similar distance from a fixed point, for which the empty set
   serves: that distance is the size.  The document is copied to the rings of
   sizes around its own and compared there.

Documents are compared by bit sketches first, which never overstate a
difference.  Only for pairs that the sketches cannot rule out do the texts
travel and decide.  Equal sets are one document.

No link between different texts is missed, and pairs inside a ball are never
formed.  Regions and rings are cut into blocks, whose size is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import corpus
from chatlens.llm.components import connected_components
from chatlens.llm.shingles import mix, shingle_set

# Documents of one region or ring that are handled together.
BLOCK = 4_000
# Documents whose ids (about 16 bytes each) are broadcast to pick out their
# texts; more are joined by shuffling.
BROADCAST_IDS = 1_000_000
# Marks the classes of small sets.  Of two similar sets in order, the leading
# elements have one in common: as many as may be missing in the other, and one.
LEADING = -1


def size_classes(percent: int) -> list[tuple[int, int, int, int]]:
    """Classes of set sizes: first size, end, segments, and empty segments allowed.

    A class has enough segments for its smaller documents and their partners:
    sets of similarity t differ in at most (1 - t) / t of the smaller size.
    Small sets would leave most segments empty.  Their classes have ``LEADING``
    instead of a number of segments.
    """
    classes, low = [], 1
    while low < 1 << 31:
        end = max(low + 1, int(low * (100 / percent) ** 3))
        differ = (100 - percent) * (end - 1) // percent
        spare = 0
        while True:
            segments = differ + 1 + spare
            empty = segments * (1 - 1 / segments) ** low if segments > 1 else 0.0
            needed = int(empty + 3 * empty ** 0.5)
            if spare >= needed:
                break
            spare = needed
            if spare > low:
                segments = LEADING
                break
        classes.append((low, end, segments if differ else 0, spare))
        low = end
    return classes


def segment_keys(hashes: np.ndarray, percent: int, classes: list[tuple[int, int, int, int]]) -> np.ndarray:
    """The keys of a set's segments, for its own class and smaller partners'.

    Segments are ranges of hash values.  Agreeing on an empty segment counts
    only for a set with more empty segments than its class allows for.
    """
    size, keys = len(hashes), []
    smallest = -(-percent * size // 100)
    for number, (low, end, segments, spare) in enumerate(classes):
        if low > size:
            break
        if end <= smallest or not segments:
            continue
        tag = np.uint64((number + 1) * 0xD6E8FEB86659FD93 % (1 << 64))
        if segments == LEADING:
            keys.append(mix(hashes[:size - smallest + 1] + tag))
            continue
        place = ((hashes >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        keys.append(mix(np.add.reduceat(mix(hashes), starts) + mix(place[starts] + tag)))
        if segments - len(starts) > spare:
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), place[starts])
            keys.append(mix(mix(empty + tag)))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _describe(words: int):
    """A task that gives each text its set size, set hash and sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, sketches = [], [], []
            for text in batch.column(1).to_pylist():
                hashes = shingle_set(text, words)
                sizes.append(len(hashes))
                names.append(np.array([mix(hashes).sum(), mix(hashes ^ np.uint64(0x5555)).sum()], np.uint64).tobytes())
                sketches.append(sketch(hashes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_hash", "sketch"])
    return run


def _segments(words: int, percent: int):
    """A task that gives a row for each segment key of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = size_classes(percent)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                keys = [segment_keys(shingle_set(text, words), percent, classes) for text in part.column(1).to_pylist()]
                owners = np.repeat(part.column(0).to_numpy(), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(np.concatenate(keys).view(np.int64))], names=["doc_id", "segment"])
    return run


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 500).columns), strict=True)


def sketch(hashes: np.ndarray) -> bytes:
    """Parities of the set's hashes over at least four bits per element.

    Two sketches differ in no more bits than the sets differ in elements.
    """
    bits = max(64, 1 << (4 * len(hashes)).bit_length())
    parity = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(parity.astype(np.uint8)).tobytes()


def _region_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple, Iterator[tuple]]]:
    """The pivot of each region block, its own row, and the rows of the block.

    Rows are ``pivot, block, doc_id`` and more, sorted so that the pivot's row leads its block.
    """
    for (pivot, _), rows in groupby(_rows(batches), key=lambda row: row[:2]):
        yield pivot, next(rows), rows


def _compare_sketches(percent: int):
    """A task that measures how far from the pivot the documents of region blocks are at least.

    Rows hold ``size, sketch``.  ``apart`` is null for those that cannot be close.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for pivot, center, rows in _region_blocks(batches):
            for _, _, doc_id, size, bits in rows:
                apart = bits_apart(bits, center[4])
                possible = (100 + percent) * apart <= (100 - percent) * (size + center[3])
                out.append((pivot, doc_id, apart if possible else None))
                if len(out) == 10_000:
                    yield _batch(out, _COMPARED)
                    out = []
        if out:
            yield _batch(out, _COMPARED)
    return run


def _compare_texts(words: int, percent: int):
    """A task that gives the documents of region blocks that are close to the pivot (``text`` rows)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for pivot, center, rows in _region_blocks(batches):
            known = shingle_set(center[3], words)
            for _, _, doc_id, text in rows:
                hashes = shingle_set(text, words)
                common = len(np.intersect1d(hashes, known, assume_unique=True))
                if 100 * common >= percent * (len(hashes) + len(known) - common):
                    out.append((doc_id, pivot))
        if out:
            yield _batch(out, _PAIRS)
    return run


_COMPARED = pa.schema([("pivot", pa.int64()), ("doc_id", pa.int64()), ("apart", pa.int64())])
_PAIRS = pa.schema([("doc_id", pa.int64()), ("pivot", pa.int64())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def bits_apart(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ, at the length of the shorter one."""
    first, second = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(first) > len(second):
        first = _fold(first)
    while len(second) > len(first):
        second = _fold(second)
    return int(np.bitwise_count(first ^ second).sum(dtype=np.int64))


def _fold(sketches: np.ndarray) -> np.ndarray:
    """Sketches of half the length, as if made with half the bits."""
    half = sketches.shape[-1] // 2
    return sketches[..., :half] ^ sketches[..., half:]


def _join_rings(percent: int):
    """A task that compares outside documents with the documents of ring blocks.

    Rows are ``pivot, ring, block, guest, doc_id, size, component, sketch``:
    first the block's own documents, then the outside ones copied to it.
    Gives the pairs of different components that may be similar enough.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for _, rows in groupby(_rows(batches), key=lambda row: row[:3]):
            own: dict[int, list[tuple]] = {}
            tables: dict[int, tuple] = {}
            for _, _, _, guest, doc_id, size, component, bits in rows:
                if not guest:
                    own.setdefault(len(bits), []).append((doc_id, size, component, bits))
                    continue
                mine = np.frombuffer(bits, np.uint8)
                for length in (len(bits) // 2, len(bits), 2 * len(bits)):
                    if length not in own:
                        continue
                    if length not in tables:
                        ids, sizes, components, sketches = zip(*own[length])
                        tables[length] = (ids, np.array(sizes), np.array(components),
                                          np.frombuffer(b"".join(sketches), np.uint8).reshape(len(ids), length))
                    ids, sizes, components, theirs = tables[length]
                    fit = np.flatnonzero((components != component) & (100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)))
                    if not len(fit):
                        continue
                    theirs = theirs[fit] if length <= len(bits) else _fold(theirs[fit])
                    apart = np.bitwise_count(theirs ^ (_fold(mine) if length < len(bits) else mine)).sum(axis=1, dtype=np.int64)
                    for i in fit[(100 + percent) * apart <= (100 - percent) * (sizes[fit] + size)]:
                        out.append((max(doc_id, ids[i]), min(doc_id, ids[i])))
                if len(out) >= 10_000:
                    yield _batch(out, _PAIRS)
                    out = []
        if out:
            yield _batch(out, _PAIRS)
    return run


def _blocks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Number of blocks that the rows of each key are cut into."""
    return rows.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))


def _in_regions(regions: DataFrame, documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` in the blocks of every region (``doc_id``, ``pivot``), the pivot's row first."""
    sized = _blocks(regions, ["pivot"])
    members = (regions.join(sized, "pivot")
               .select("pivot", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block"), "doc_id")
               .union(sized.select("pivot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "pivot")))
    ids = corpus.checkpointed(members.select("doc_id").distinct())
    if ids.count() <= BROADCAST_IDS:
        documents = documents.join(F.broadcast(ids), "doc_id")
    columns = [c for c in documents.columns if c != "doc_id"]
    return (members.join(documents, "doc_id").select("pivot", "block", "doc_id", *columns).repartition("pivot", "block")
            .sortWithinPartitions("pivot", "block", F.col("doc_id") != F.col("pivot")))


def _close(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``doc_id``, ``pivot``) whose texts are similar enough."""
    return corpus.stored(_in_regions(pairs, texts).mapInArrow(_compare_texts(words, percent), "doc_id bigint, pivot bigint"), "close-pairs")


def _with_components(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``pairs`` with the component of ``doc_id`` and that of ``pivot``."""
    return (pairs.join(groups.toDF("doc_id", "component"), "doc_id", "left").join(groups.toDF("pivot", "pivot_component"), "pivot", "left")
            .select("doc_id", "pivot", F.coalesce("component", "doc_id").alias("component"),
                    F.coalesce("pivot_component", "pivot").alias("pivot_component")))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies of every document.

    Two documents link when their sets of distinct ``words``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100.  Returns one row
    per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable over links.

    A text with fewer words is one shingle; null and blank texts have none and
    link with nothing.  Rows that share an id are one document.  Rows with a
    null id link with nothing and have a null component.  An empty table gives
    an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = corpus.stored(texts.mapInArrow(
        _describe(words), "doc_id bigint, n_shingles bigint, set_hash binary, sketch binary"), "shingles")
    known = sets.where("doc_id is not null and n_shingles > 0")

    first = known.groupBy("set_hash").agg(F.min("doc_id").alias("b"), F.count("*").alias("copies")).where("copies > 1")
    copies = known.select("set_hash", F.col("doc_id").alias("a")).join(first, "set_hash").select("a", "b")
    # Rows that share an id are one document, which stays if any of its sets is the first or only one.
    spare = (known.select("set_hash", "doc_id").join(first, "set_hash", "left").groupBy("doc_id")
             .agg(F.min(F.coalesce(F.col("doc_id") != F.col("b"), F.lit(False))).alias("spare")).where("spare").select("doc_id"))
    spare = corpus.checkpointed(spare)
    if spare.count() <= BROADCAST_IDS:
        spare = F.broadcast(spare)

    # A cell is read in order and keeps nothing, so its size does not matter.
    # A document has over a hundred cells, so even a third of all documents in
    # one cell are well under a hundredth of the rows.
    cells = (texts.where("doc_id is not null").join(spare, "doc_id", "left_anti")
             .mapInArrow(_segments(words, percent), "doc_id bigint, segment bigint"))
    pivots = cells.select("doc_id", F.expr("first_value(doc_id) OVER (PARTITION BY segment ORDER BY doc_id)").alias("pivot"))
    regions = corpus.stored(pivots.where("doc_id != pivot").distinct(), "regions")

    sketches = known.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "sketch")).alias("s")).select("doc_id", "s.*")
    compared = corpus.stored(_in_regions(regions, sketches).mapInArrow(
        _compare_sketches(percent), "pivot bigint, doc_id bigint, apart bigint"), "compared")
    possible = compared.where("apart is not null")
    # Each document is measured against its likeliest pivot first, and then
    # only against those that this leaves in other groups.
    likeliest = possible.groupBy("doc_id").agg(F.min(F.struct("apart", "pivot")).alias("p")).select("doc_id", "p.pivot")
    groups = connected_components(copies.union(_close(likeliest, texts, words, percent)))
    others = _with_components(possible.select("doc_id", "pivot"), groups).where("component != pivot_component")
    groups = connected_components(groups.union(_close(others.select("doc_id", "pivot"), texts, words, percent)))

    # Documents close to the pivot are in its group, so links still unknown have
    # an end outside the group, in a region of several groups.
    members = _with_components(compared.select("doc_id", "pivot"), groups)
    mixed = members.where("component != pivot_component").select("pivot").distinct()
    sizes = known.groupBy("doc_id").agg(F.max("n_shingles").alias("size"))
    members = (members.join(mixed, "pivot", "left_semi").withColumn("guest", F.col("component") != F.col("pivot_component"))
               .drop("pivot_component").join(sizes, "doc_id"))
    # Sizes of similar sets are less than two of these steps apart.
    step = 1.001 * log(100 / percent) if percent < 100 else 1.0
    members = members.withColumn("ring", F.floor(F.log("size") / step))
    rings = (members.groupBy("pivot", "ring")
             .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.max(~F.col("guest")).alias("settled")))
    tail = ["doc_id", "size", "component"]
    own = members.join(rings, ["pivot", "ring"]).select(
        "pivot", "ring", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block"), F.lit(False).alias("guest"), *tail)
    # Two guests meet in the ring of the larger one, so only documents that are none draw guests downwards.
    guests = (members.where("guest").withColumn("step", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn("ring", F.col("ring") + F.col("step"))
              .join(rings, ["pivot", "ring"]).where("step >= 0 OR settled")
              .select("pivot", "ring", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                      F.lit(True).alias("guest"), *tail))
    # Sketches are much larger than these rows, so they join last and travel once.
    dealt = (own.union(guests).join(sketches.select("doc_id", "sketch"), "doc_id")
             .select("pivot", "ring", "block", "guest", *tail, "sketch"))
    open_pairs = corpus.stored(
        dealt.repartition("pivot", "ring", "block").sortWithinPartitions("pivot", "ring", "block", "guest")
        .mapInArrow(_join_rings(percent), "doc_id bigint, pivot bigint").distinct(), "open-pairs")
    late = _close(open_pairs, texts, words, percent)
    groups = connected_components(groups.union(late))
    return (sets.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each group.

    Rows with a null id stay.
    """
    groups = near_copies(docs, words, percent)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85% alike."""
    return near_copies(corpus.read(spark, folder, "documents"), words=4, percent=85)
