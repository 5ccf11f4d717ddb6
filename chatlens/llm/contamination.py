"""Benchmark decontamination: find passages of benchmark items in documents.

Documents and items are compared by five-word shingles.  Wherever a document
shares a shingle with an item, the window of the item's size is laid around it
in line with the item.  Each window gets a SimHash fingerprint.  Fingerprints
are compared through blocks of bits: two that differ in at most ``RADIUS``
bits agree in at least one of ``RADIUS + 1`` blocks, so joining on the blocks
misses none of them.  The exact similarity of the weighted shingles decides.

Everything runs on built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import corpus

SHINGLE = 5
SIMILARITY = 0.8
# At a similarity of 0.8 fingerprints of 64 bits differ in 9.7 bits on average,
# with a standard deviation of 2.9; 19 bits is more than three of these above.
RADIUS = 19
BITS = 64
# Item shingles up to this many rows (about 30 MB) are broadcast; a larger
# benchmark is joined by shuffling.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """Lower-cased words; null and blank texts have none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), corpus.SPACE), lambda w: w != "")


def with_shingles(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus ``words`` and the hashes of their shingles, in order.

    Fewer than five words are one shingle; no words have none.
    """
    rows = (df.select(*keep, words(F.col("text")).alias("words"))
            .withColumn("marks", F.transform("words", lambda w: F.xxhash64(w))))
    places = F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE, F.lit(0)))
    hashes = F.transform(places, lambda i: F.xxhash64(*(F.get("marks", i + k) for k in range(SHINGLE))))
    return (rows.withColumn("shingles", F.when(F.size("words") > 0, hashes).otherwise(F.array().cast("array<bigint>")))
            .drop("marks"))


def weighted_shingles(tokens: Column) -> Column:
    """The distinct shingles of a window with their weights, the number of letters."""
    last = F.greatest(F.size(tokens) - SHINGLE, F.lit(0))

    def shingle(i: Column) -> Column:
        text = F.array_join(F.slice(tokens, i + 1, F.lit(SHINGLE)), " ")
        return F.struct(F.xxhash64(text).alias("hash"), F.length(text).cast("long").alias("weight"))

    return F.array_distinct(F.transform(F.sequence(F.lit(0), last), shingle))


def fingerprinted(df: DataFrame, keys: list[str], tokens: str, name: str) -> DataFrame:
    """Adds the weighted shingles of ``tokens`` as ``name`` and their SimHash.

    Each bit of the fingerprint is the vote of all shingles, by weight.  The
    result has a row for each of the ``RADIUS + 1`` blocks of its bits.
    """
    rows = df.withColumn(name, weighted_shingles(F.col(tokens))).withColumn("shingle", F.explode_outer(name))
    votes = [F.expr(f"sum(if(getbit(shingle.hash, {b}) = 1, shingle.weight, -shingle.weight)) AS vote{b}")
             for b in range(BITS)]
    bits = " | ".join(f"shiftleft(CAST(vote{b} > 0 AS BIGINT), {b})" for b in range(BITS))
    prints = rows.groupBy(*keys).agg(F.first(name).alias(name), *votes).select(*keys, name, F.expr(f"{bits} AS {name}_print"))
    edges = [BITS * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    blocks = ", ".join(f"named_struct('number', {i}, 'bits', shiftrightunsigned({name}_print, {a}) & {(1 << (b - a)) - 1}L)"
                       for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)))
    return prints.withColumn("block", F.explode(F.expr(f"array({blocks})")))


def similarity(a: Column, b: Column) -> Column:
    """Weight of the common shingles over the weight of all."""
    def weight(shingles: Column) -> Column:
        return F.aggregate(shingles, F.lit(0).cast("long"), lambda total, s: total + s["weight"])

    return weight(F.array_intersect(a, b)) / weight(F.array_union(a, b))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                       least: float = SIMILARITY) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Returns one row per document and item: ``key``, ``item_id``, the best
    window's ``similarity`` and its first word ``start``.  Null or blank texts
    match nothing.  Texts of fewer than five words are one shingle, so such an
    item is found only in a document that equals it.  Repeated rows give one
    result.  Empty tables give an empty result.
    """
    items = with_shingles(benchmark.dropDuplicates(["item_id", "text"]), ["item_id"]).where(F.size("words") > 0)
    # The outer form keeps the optimizer from testing the array's size in a filter
    # below, where it would compute the shingles again for every word.
    anchors = items.select("item_id", F.size("words").alias("length"),
                           F.posexplode_outer("shingles").alias("item_at", "shingle"))
    # A broadcast needs a known size, so the benchmark's words are counted first.
    if (benchmark.select(F.sum(corpus.word_count(F.col("text")))).first()[0] or 0) <= BROADCAST_ROWS:
        anchors = F.broadcast(anchors)
    places = with_shingles(docs, [key]).select(key, "words", F.posexplode_outer("shingles").alias("at", "shingle"))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("item_at"), F.size("words") - F.col("length")))
    windows = (places.join(anchors, "shingle")
               .select(key, "item_id", start.alias("start"), F.slice("words", start + 1, F.col("length")).alias("window"))
               .distinct())

    windows = windows.withColumn("shape", F.xxhash64("window"))
    near = fingerprinted(windows, [key, "item_id", "start", "shape"], "window", "near")
    target = fingerprinted(items.withColumn("item_shape", F.xxhash64("words")), ["item_id", "item_shape"], "words", "item")
    apart = F.bit_count(F.col("near_print").bitwiseXOR(F.col("item_print")))
    found = (near.join(target, ["item_id", "block"]).where(apart <= RADIUS)
             .withColumn("similarity", similarity(F.col("near"), F.col("item"))).where(F.col("similarity") >= least))
    return (found.groupBy(key, "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best"))
            .select(key, "item_id", "best.similarity", (-F.col("best.before")).alias("start")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that hold a benchmark passage, unchanged."""
    keyed = docs.withColumn("passage_key", F.xxhash64("text"))
    found = benchmark_passages(keyed.select("passage_key", "text"), benchmark, "passage_key")
    return keyed.join(found.select("passage_key").distinct(), "passage_key", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return benchmark_passages(corpus.read(spark, folder, "documents").select("doc_id", "text"),
                              corpus.read(spark, folder, "benchmark").select("item_id", "text"))
