"""Replay of a topic that was archived as plain text files.

The text holds nothing but the records, so their only clock is the ``Time``
inside them and their only order is that of the files and lines.  The files
can be read in any order and number of micro-batches: messages are stored in
panes that add up, so no window has to close and none is too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators import envelopes as E
from chatlens.plans import jobs
from chatlens.sources import schemas, store, topic


def start_replay(records: DataFrame, root: str, trigger: dict) -> StreamingQuery:
    """Replay the text ``records`` of :func:`chatlens.sources.topic.read_text_records` into ``root``.

    :func:`read_status` returns the windows, :func:`read_left_out` the records
    in none: ``quarantine`` for text that is not one JSON object and
    ``undated`` for records without a usable ``Time``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        kind = (F.when(F.col("reason").isNotNull(), "quarantine").when(F.col("ts").isNull(), "undated").otherwise("decoded"))
        split = E.split_envelopes(topic.number_records(batch)).withColumn("kind", kind)
        split = split.withColumn("value", F.when(F.col("kind") != "decoded", F.col("value")))
        stored = store.write_batch(split.select(*schemas.TEXT_RECORDS.fieldNames()[:-1]), f"{root}/records", batch_id, "kind",
                                   schemas.TEXT_RECORDS)
        jobs.add_messages(stored.where("kind = 'decoded'"), root, batch_id, schema=schemas.TEXT_PANES)

    return (records.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/_checkpoint").trigger(**trigger).start())


def read_status(spark: SparkSession, root: str) -> DataFrame:
    """Channel status over everything replayed so far, the last windows included."""
    return jobs.read_status(spark, root, schema=schemas.TEXT_PANES).select(*schemas.STATUS.fieldNames())


def read_left_out(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Records of one kind (``quarantine`` or ``undated``) with their raw text."""
    return (store.read_batches(spark, f"{root}/records", schemas.TEXT_RECORDS).where(F.col("kind") == kind)
            .select("seq", "value", "reason"))
