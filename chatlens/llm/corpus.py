"""Helpers that the corpus operators share: tables, word counts, running totals."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.sources.store import cut_lineage, run_folder

# White space is the six ASCII characters space, tab, line feed, vertical tab,
# form feed and carriage return; everything else belongs to words.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

# Cells that a group's rows are dealt to before they are numbered, so that a
# group with a third of all rows is still numbered by thousands of tasks.
CELLS = 4096

# Spark's setting that removes the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that are made and run inside leave no shuffle files behind.

    For steps whose result is stored, so that nobody reads their shuffles
    again.  Without it the files of all steps stay on disk together until the
    session happens to collect its garbage.
    """
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    Cuts the lineage in a way that survives lost executors, and lets several
    later steps read the result without computing it again.
    """
    path = run_folder(df.sparkSession, job)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` in the checkpoint folder, for small tables that many steps change in turn."""
    with shuffles_freed(df.sparkSession):
        return cut_lineage(df.select("*"))


def in_ranges(df: DataFrame, order: list[str], job: str) -> DataFrame:
    """``df`` stored in ranges of ``order``, with the number of each row's range as ``range``.

    Ranges have similar sizes, so a very large group covers several of them.
    What is computed within the ranges of a group needs only one more row per
    range boundary to hold for the whole group.
    """
    return stored(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), job)


def word_count(text: Column) -> Column:
    """Number of words; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_offset(df: DataFrame, group: str, amount: str, order: list[str], out: str,
                cells: int = CELLS) -> DataFrame:
    """Adds the sum of ``amount`` over a group's earlier rows as ``out``.

    A group's rows stand in a fixed pseudo-random order, by a hash of
    ``order``.  The total is summed in two levels, over hash cells and then
    within each cell, so no task sees a whole group.  ``group`` must not be
    null.  Rows equal in ``order`` and ``amount`` are interchangeable.
    """
    hashed, cell, before = f"{out}_hash", f"{out}_cell", f"{out}_before"
    df = df.withColumn(hashed, F.xxhash64(*order)).withColumn(cell, F.pmod(hashed, F.lit(cells)).cast("int"))
    earlier = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    totals = (df.groupBy(group, cell).agg(F.sum(amount).alias(before))
              .withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0))))
    inside = (Window.partitionBy(group, cell).orderBy(hashed, *order, amount)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.join(totals, [group, cell])
            .withColumn(out, F.col(before) + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .drop(hashed, cell, before))
