"""Chat topics: envelopes as text records in a folder or a Kafka topic.

Records carry no key, so a topic spreads them over its partitions freely.
The Kafka forms need Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_envelopes(envelopes: DataFrame, fmt: str, path: str | None = None,
                    options: dict[str, str] | None = None) -> None:
    """Write the ``value`` column of ``envelopes`` as text records, without a key.

    ``fmt="text"`` appends one line per record under ``path``;
    ``fmt="kafka"`` sends one message per record (``options`` carry
    ``kafka.bootstrap.servers`` and ``topic``).
    """
    records = envelopes.select(F.col("value").cast("string").alias("value"))
    if fmt == "text":
        records.write.mode("append").text(path)
    elif fmt == "kafka":
        records.write.format("kafka").options(**(options or {})).save()
    else:
        raise ValueError(f"fmt must be 'text' or 'kafka', not {fmt!r}")


def stream_envelopes(envelopes: DataFrame, fmt: str, checkpoint: str, path: str | None = None,
                     options: dict[str, str] | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Continuously publish a stream of envelopes as text records."""
    writer = (envelopes.select(F.col("value").cast("string").alias("value")).writeStream
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"})))
    if fmt == "text":
        return writer.format("text").option("path", path).start()
    if fmt == "kafka":
        return writer.format("kafka").options(**(options or {})).start()
    raise ValueError(f"fmt must be 'text' or 'kafka', not {fmt!r}")


def _as_envelopes(df: DataFrame) -> DataFrame:
    return df.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
        F.col("partition").cast("int").alias("slot"),
        F.col("offset").alias("slot_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"))


def read_kafka_envelopes(spark: SparkSession, options: dict[str, str], stream: bool = True) -> DataFrame:
    """A Kafka topic as envelope rows: ``seq, slot, slot_offset, arrival_ts, value``.

    ``seq`` combines partition and offset, so it is unique and ordered within
    a partition; ``arrival_ts`` is the broker time of the record.
    """
    reader = spark.readStream if stream else spark.read
    return _as_envelopes(reader.format("kafka").options(**options).load())


def read_text_records(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """A folder of text records, one per line: ``file, block, value``.

    ``block`` is where in the file the part begins that one task reads.
    """
    reader = spark.readStream if stream else spark.read
    return reader.text(path).select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def number_records(records: DataFrame) -> DataFrame:
    """Text records as envelope rows; ``records`` must come straight from the reader or its micro-batch.

    ``seq`` is text that sorts records by file name and then by position in
    the file.  A file is read within one micro-batch, so this order is the same
    for a batch read, for any split of a stream into micro-batches and after a
    restart.  ``arrival_ts`` is null: text keeps no time besides the record's.
    """
    # Tasks read the lines of a block from first to last.
    position = F.format_string("%020d/%020d", "block", F.monotonically_increasing_id())
    return records.select(
        F.concat_ws("/", "file", position).alias("seq"), F.lit(None).cast("int").alias("slot"),
        F.lit(None).cast("long").alias("slot_offset"), F.lit(None).cast("timestamp").alias("arrival_ts"), "value")


def read_text_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """A folder of text records as envelope rows, see :func:`number_records`."""
    return number_records(read_text_records(spark, path))
