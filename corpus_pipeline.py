"""Prepares a text corpus for training, in five stages.

Each stage is a function of (spark, docs, folder), where ``folder`` holds the
tables that it learns from.  ``run`` applies all of them to the ``documents``
table; between stages the documents are written and read back, so that a lost
executor costs one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession

from chatlens.llm import contamination, corpus, curriculum, hash_ring, jaccard, quality


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return quality.good_documents(docs, corpus.read(spark, folder, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return jaccard.one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a passage of a benchmark item."""
    return contamination.without_benchmark(docs, corpus.read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources meet their weights."""
    return curriculum.mixed_documents(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Gives every document its shard and its place in it."""
    return (hash_ring.assign_shards(docs)
            .withColumnsRenamed({"ring_shard": "shard", "ring_slot": "slot"}))


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_copy),
    ("benchmark", drop_benchmark),
    ("mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared corpus: all columns of ``documents``, ``shard`` and ``slot``."""
    docs = corpus.read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = corpus.stored(stage(spark, docs, folder), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, folder)
