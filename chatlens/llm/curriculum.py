"""Mix sources to target weights along a curriculum that changes over training.

Every source has a weight schedule over training time.  Integrated, the
schedule says how much of the source's words are due by any moment; inverted,
it says at which moment a given word is due.  Each document takes the moment
of its first word as its training position, and the mix is range-sorted by it.

How many words a source gives is set by its weight: sources share a budget of
words by weight, none gives more than ``most`` times its own size, and what a
full source cannot take is shared among the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm import corpus

# Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
# Slope of the schedule that goes with each weight: the density of a source's
# words at time t in [0, 1] is 1 + slope * (2t - 1).  Heavy sources come late.
SLOPES = (0.5, 0.0, -0.5)
# Words in the mix for each word of the input, and the most passes of a source.
BUDGET = 1.5
MOST = 2.0


def source_targets(sizes: DataFrame, weights=WEIGHTS, slopes=SLOPES, budget: float = BUDGET,
                   most: float = MOST) -> DataFrame:
    """Words each source gives to the mix.

    ``sizes`` has one row per source (``mix_source``, ``mix_source_size``);
    the result adds ``mix_target`` and ``mix_slope``.  The sources are sorted
    by how soon they fill up.  What the budget leaves after the full ones,
    divided by the weights of the rest, is highest where the last full source
    ends; there it is the words that each unit of weight gives.
    """
    place = F.pmod(F.row_number().over(Window.orderBy(F.col("mix_source").asc_nulls_last())) - 1,
                   F.lit(len(weights))).cast("int")

    def pick(values) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), place + 1)

    rows = (sizes.withColumn("weight", pick(weights)).withColumn("mix_slope", pick(slopes))
            .withColumn("most", F.col("mix_source_size") * F.lit(float(most))))
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("mix_source").asc_nulls_last())
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    later = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = (F.sum("mix_source_size").over(everything) * F.lit(float(budget))
            - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
    rows = rows.withColumn("level", left / F.sum("weight").over(later))
    level = F.max("level").over(everything)
    return (rows.withColumn("mix_target", F.least(F.col("most"), level * F.col("weight")))
            .select("mix_source", "mix_source_size", "mix_target", "mix_slope"))


def due_time(share: Column, slope: Column) -> Column:
    """When a share in [0, 1] of a source's words is due: the inverse of the
    integrated schedule ``t + slope * (t^2 - t)``."""
    base = 1 - slope
    root = base + F.sqrt(base * base + 4 * slope * share)
    return F.when(share <= 0, F.lit(0.0)).otherwise(2 * share / root)


def plan_mix(docs: DataFrame, weights=WEIGHTS, slopes=SLOPES, budget: float = BUDGET,
             most: float = MOST) -> DataFrame:
    """Adds to each document what the mix takes of it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns stay.
    Added: ``mix_size`` (words), ``mix_source_size``, ``mix_target`` (words of
    the source in all and in the mix), ``mix_offset`` (words of the source
    before this document, in a fixed pseudo-random order), ``mix_slope`` and
    ``mix_taken``.  A source's documents are passed over in that order until
    the target is reached, so the last document may be taken in part.

    A null source is a source of its own.  Null and blank texts have size 0
    and are never taken.  Equal rows are separate documents.  An empty table
    gives an empty result.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sized = docs.withColumns({"mix_size": corpus.word_count(F.col("text")), "mix_key": key,
                              "mix_text": F.xxhash64("text")})
    sizes = sized.groupBy("mix_key").agg(F.sum("mix_size").alias("mix_source_size"))
    sizes = sizes.withColumn("mix_source", F.when(F.col("mix_key") != "", F.col("mix_key")))
    targets = (source_targets(sizes, weights, slopes, budget, most)
               .withColumn("mix_key", F.coalesce("mix_source", F.lit(""))).drop("mix_source"))
    rows = corpus.with_offset(sized, "mix_key", "mix_size", ["doc_id", "mix_text"], "mix_offset")
    words, size = F.round("mix_target").cast("long"), F.col("mix_source_size")
    passes = F.when(size > 0, F.floor(words / size)).otherwise(0)
    rest = words - passes * size - F.col("mix_offset")
    taken = passes * F.col("mix_size") + F.greatest(F.lit(0), F.least(rest, F.col("mix_size")))
    return (rows.join(targets, "mix_key").withColumn("mix_taken", taken.cast("long"))
            .drop("mix_key", "mix_text"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself, in training order: whole documents, repeated as planned.

    A document taken in part is included when at least half of it is taken.
    Returns the columns of ``docs``.
    """
    rows = plan_mix(docs, **settings)
    copies = F.when(F.col("mix_size") > 0, F.round(F.col("mix_taken") / F.col("mix_size"))).otherwise(0).cast("int")
    rows = (rows.withColumn("mix_copies", copies).where("mix_copies > 0")
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("mix_copies") - 1))))
    share = (F.col("mix_pass") * F.col("mix_source_size") + F.col("mix_offset")) / F.col("mix_target")
    rows = rows.withColumn("mix_position", due_time(F.least(share, F.lit(1.0)), F.col("mix_slope")))
    return (rows.repartitionByRange("mix_position", "doc_id").sortWithinPartitions("mix_position", "doc_id")
            .select(*docs.columns))


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, range-sorted by training position."""
    rows = plan_mix(corpus.read(spark, folder, "documents").select("doc_id", "text", "source"))
    share = F.when(F.col("mix_taken") > 0, F.col("mix_offset") / F.col("mix_target"))
    rows = rows.select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), F.col("mix_taken").alias("taken"),
        due_time(share, F.col("mix_slope")).alias("position"))
    return rows.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
