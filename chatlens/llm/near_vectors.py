"""Near-duplicate vectors by p-stable hashing, with exact cosine checks.

Vectors are scaled to length 1, so a cosine is a Euclidean distance.  A random
projection moves two close vectors by little, and cutting it into steps puts
them into the same step more often than distant ones.  Several projections
together are a bucket, and several tables of buckets catch nearly all close
pairs.  The vectors of a bucket are compared exactly, in blocks.

Exact copies are one vector with a weight.  Buckets with a single vector, which
most are, go no further.  A pair that shares several buckets counts in the
first one only, so links are counted without listing the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import corpus
from chatlens.llm.components import connected_components
from chatlens.llm.shingles import mix

# Width of a step, as a distance.
STEP = 2.0
# Share of the pairs at the least cosine that meet in some bucket; closer pairs do so more often.
RECALL = 0.98
# Unrelated vectors that a vector meets in a table, on average.
STRANGERS = 0.25
# Vectors of one bucket that are compared at a time.
BLOCK = 1_000
# Projections are sums of whole numbers, which are exact in any order, so a vector always gets the same buckets.
_SCALE, _NORMAL_SCALE = 1 << 20, 1 << 10


def same_step(distance: float) -> float:
    """Chance that two vectors at this distance fall into the same step."""
    steps = STEP / distance
    return erf(steps / sqrt(2)) - sqrt(2 / pi) / steps * (1 - exp(-steps * steps / 2))


def table_shape(vectors: int, least: float) -> tuple[int, int]:
    """Projections of a bucket and number of tables for so many vectors."""
    near, far = same_step(sqrt(2 - 2 * least)), same_step(sqrt(2))
    projections = max(1, ceil(log(max(vectors, 1) / STRANGERS) / -log(far)))
    return projections, ceil(log(1 - RECALL) / log(1 - near ** projections))


@lru_cache
def _projections(size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions for vectors of this size, and where their steps start."""
    rng = np.random.default_rng([size, count])
    return np.rint(rng.standard_normal((size, count)) * _NORMAL_SCALE), rng.random(count)


def buckets(vectors: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """The bucket of each vector (a row of length 1) in every table."""
    normal, shift = _projections(vectors.shape[1], tables * projections)
    steps = np.floor(np.rint(vectors * _SCALE) @ normal / (_SCALE * _NORMAL_SCALE * STEP) + shift)
    steps = mix(steps.astype(np.int64).view(np.uint64) + np.arange(tables * projections, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return mix(steps.reshape(len(vectors), tables, projections).sum(axis=2, dtype=np.uint64)).view(np.int64)


def _unit(values: Sequence[list[float]]) -> np.ndarray:
    """The vectors as rows of length 1."""
    rows = np.array(values, np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _place(projections: int, tables: int):
    """A task that adds the buckets of ``vec_id, copies, vector`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                vectors = part.column(2).to_pylist()
                found = np.zeros((len(vectors), tables), np.int64)
                sizes = np.array([len(v) for v in vectors])
                for size in np.unique(sizes):
                    at = np.flatnonzero(sizes == size)
                    found[at] = buckets(_unit([vectors[i] for i in at]), projections, tables)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * tables), pa.array(found.ravel()))
                yield pa.record_batch([*part.columns, lists], names=["vec_id", "copies", "vector", "buckets"])
    return run


LINKS = "vec_id bigint, links bigint, linked bigint"
_LINKS = pa.schema([("vec_id", pa.int64()), ("links", pa.int64()), ("linked", pa.int64())])


def _compare(projections: int, tables: int, least: float):
    """A task that links the vectors of pairs of blocks.

    Rows are ``slot, bucket, low, high, late, vec_id, copies, vector``, sorted
    by the first four: the vectors of block ``low`` and, if it is another, those
    of block ``high`` with ``late`` set.  Gives each vector's number of links
    there and the smallest vector that it reaches there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, batch.num_rows, 500)
                for row in zip(*(column.to_pylist() for column in batch.slice(start, 500).columns), strict=True))
        for (slot, _, low, high), members in groupby(rows, key=lambda row: row[:4]):
            by_size: dict[int, list[tuple]] = {}
            for row in members:
                by_size.setdefault(len(row[7]), []).append(row[4:])
            for block in by_size.values():
                late, ids, copies, vectors = zip(*block, strict=True)
                if len(ids) > 1:
                    yield from links_among(slot, np.array(late), np.array(ids), np.array(copies), _unit(vectors), low != high)

    def links_among(slot, late, ids, copies, vectors, across) -> Iterator[pa.RecordBatch]:
        near = vectors @ vectors.T >= least
        if across:
            near &= late[:, None] != late[None, :]
        np.fill_diagonal(near, False)
        a, b = np.nonzero(np.triu(near))
        if not len(a):
            return
        if slot:
            places = buckets(vectors, projections, tables)[:, :slot]
            known = np.concatenate([(places[a[i:i + 100_000]] == places[b[i:i + 100_000]]).any(axis=1) for i in range(0, len(a), 100_000)])
            near[a[known], b[known]] = near[b[known], a[known]] = False
        links = near @ copies
        reached = ids
        while True:
            further = np.minimum(reached, np.where(near, reached[None, :], np.iinfo(np.int64).max).min(axis=1))
            if np.array_equal(further, reached):
                break
            reached = further
        at = np.flatnonzero(links)
        yield pa.record_batch([pa.array(ids[at]), pa.array(links[at]), pa.array(reached[at])], schema=_LINKS)
    return run


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links between vectors whose cosine is ``least`` or more, and their groups.

    Takes ``vec_id`` and ``embedding``.  Returns for every row ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    id reachable over links, its own included) and ``kept`` (whether that is
    its own).

    Vectors that are null, empty or zero, or that hold a null or a number that
    is not finite, link with nothing, and neither do rows without an id, whose
    component is null.  Vectors of different lengths never link.  Rows that
    share an id belong to one component.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = (rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    distinct = corpus.stored(distinct.select("vec_id", "copies", F.col("embedding").alias("vector")), "distinct-vectors")
    projections, tables = table_shape(distinct.count(), least)
    placed = corpus.stored(distinct.mapInArrow(
        _place(projections, tables), f"vec_id bigint, copies bigint, vector {distinct.schema['vector'].dataType.simpleString()}, buckets array<bigint>"),
        "placed-vectors")

    shared = (placed.select(F.posexplode("buckets").alias("slot", "bucket")).groupBy("slot", "bucket")
              .agg(F.count("*").alias("size")).where("size > 1")
              .select("slot", "bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    members = (placed.select("vec_id", "copies", "vector", F.posexplode("buckets").alias("slot", "bucket")).join(shared, ["slot", "bucket"])
               .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    pairs = members.select("slot", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                           (F.col("block") > F.col("other")).alias("late"), "vec_id", "copies", "vector")
    keys = ["slot", "bucket", "low", "high"]
    links = corpus.stored(pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(projections, tables, least), LINKS), "vector-links")

    groups = connected_components(links.select("vec_id", "linked")).toDF("vec_id", "component")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = (distinct.join(counts, "vec_id", "left").join(groups, "vec_id", "left")
             .select(F.col("vector").alias("embedding"), F.lit(True).alias("usable"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component")))
    return (rows.withColumn("usable", usable).join(known, ["usable", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all rows of ``embeddings``."""
    return near_vectors(corpus.read(spark, folder, "embeddings"))
