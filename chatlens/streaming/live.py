"""Producer and consumer running side by side.

**Published batches.**  The producer writes each batch of records to a folder of
its own and then names the folder in the topic's log.  The consumer streams the
log, so it never sees the records of an unfinished batch.  A batch that is in
the log is not published again, so a replayed one gives the consumer nothing
new.

**Enriching while polling.**  Chat lines and directory pages arrive as one
stream of both.  Lines wait in storage, by hour, until the polls have passed
their time: only then is it known which channels the roster held.  A batch
releases the lines between its own bound and that of the batch before, so a
replayed batch releases the same ones.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens import settings
from chatlens.functions.timekeys import date_key
from chatlens.operators import directory as D
from chatlens.operators import enrich as N
from chatlens.operators import roster as R
from chatlens.plans import jobs
from chatlens.sources import schemas, store, tables

_LOG = "batch_id LONG, folder STRING"
_BOUNDS = "batch_id LONG, bound TIMESTAMP"
# After every line: the bound of the last release.
_END = "9999-12-31 00:00:00"


# ------------------------------------------------------------- published batches

def create_topic(spark: SparkSession, path: str) -> None:
    """An empty topic at ``path``, which a consumer can follow before anything is published."""
    spark.createDataFrame([], _LOG).write.mode("append").json(f"{path}/log")


def publish_batch(records: DataFrame, path: str, batch_id: int) -> bool:
    """Publish ``records`` (``seq, slot, slot_offset, arrival_ts, value``) as one batch.

    Does nothing, and returns False, if the topic holds this batch already.
    """
    spark = records.sparkSession
    if not spark.read.schema(_LOG).json(f"{path}/log").where(F.col("batch_id") == int(batch_id)).isEmpty():
        return False
    folder = f"{int(batch_id):012d}-{uuid.uuid4().hex[:12]}"
    records.select(*schemas.CHAT_ENVELOPES.fieldNames()).write.parquet(f"{path}/records/{folder}")
    spark.createDataFrame([(int(batch_id), folder)], _LOG).coalesce(1).write.mode("append").json(f"{path}/log")
    return True


def _records(spark: SparkSession, path: str, log: DataFrame) -> DataFrame:
    # One log row per published batch.
    folders = [f"{path}/records/{row.folder}" for row in log.select("folder").distinct().collect()]
    return spark.read.schema(schemas.CHAT_ENVELOPES).parquet(*folders) if folders else spark.createDataFrame([], schemas.CHAT_ENVELOPES)


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All published records of the topic at ``path``."""
    return _records(spark, path, spark.read.schema(_LOG).json(f"{path}/log"))


def start_consuming(spark: SparkSession, path: str, root: str, trigger: dict) -> StreamingQuery:
    """Run the consumer job on each newly published batch; its tables are under ``root``."""
    def sink(log: DataFrame, batch_id: int) -> None:
        jobs.run_consumer_batch(_records(log.sparkSession, path, log), root, batch_id)

    return (spark.readStream.schema(_LOG).json(f"{path}/log").writeStream.foreachBatch(sink)
            .option("checkpointLocation", f"{root}/_checkpoint").trigger(**trigger).start())


def as_records(enriched: DataFrame) -> DataFrame:
    """Enriched lines as records of a topic, with the line's number and time."""
    return (N.encode_envelopes(enriched.withColumn("arrival_ts", F.col("ts")), keep=["arrival_ts"])
            .select("seq", F.lit(0).alias("slot"), F.col("seq").alias("slot_offset"), "arrival_ts", "value"))


# --------------------------------------------------------- enriching while polling

def both_streams(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Chat lines and directory pages as one stream, so that one checkpoint covers both."""
    return (lines.select(F.struct(*schemas.CHAT_LINES.fieldNames()).alias("line"))
            .unionByName(pages.select(F.struct(*schemas.DIRECTORY_PAGES.fieldNames()).alias("page")), allowMissingColumns=True))


def start_enriching(lines: DataFrame, pages: DataFrame, out: str, trigger: dict, page_delay_s: int | None = None,
                    sweep_every: int = settings.SWEEP_EVERY) -> StreamingQuery:
    """Enrich and publish chat lines while the directory is polled.

    Writes under ``out``: ``enriched`` and ``dropped`` lines
    (:func:`read_enriched`, :func:`read_dropped`) and the ``topic``.

    ``page_delay_s`` promises how long after a newer poll a page can still
    arrive; a line is released once the polls are that far ahead of it.  Without
    such a promise, and for the last lines, call :func:`finish_enriching` when
    both inputs have ended.
    """
    create_topic(lines.sparkSession, f"{out}/topic")

    def sink(batch: DataFrame, batch_id: int) -> None:
        new_pages = batch.where("page IS NOT NULL").select("page.*")
        facts = D.page_faults(new_pages).withColumn("poll_day", date_key("poll_ts"))
        store.write_batch(facts, f"{out}/listings", batch_id, "poll_day")
        new_lines = batch.where("line IS NOT NULL").select("line.*").withColumn("hour", F.date_format("ts", "yyyyMMddHH"))
        store.write_batch(new_lines, f"{out}/lines", batch_id, "hour")
        newest = _listings(batch.sparkSession, out).select(F.max("poll_ts")).first()[0]
        if page_delay_s is not None and newest is not None:
            bound = F.lit(newest) - F.make_interval(secs=F.lit(page_delay_s))
            _release(batch.sparkSession, out, batch_id, bound, sweep_every)

    return (both_streams(lines, pages).writeStream.foreachBatch(sink)
            .option("checkpointLocation", f"{out}/_checkpoint").trigger(**trigger).start())


def finish_enriching(spark: SparkSession, out: str, sweep_every: int = settings.SWEEP_EVERY) -> None:
    """Release all lines that still wait.  Call it when both inputs have ended; calling it again changes nothing."""
    last = store.newest_batch(spark, f"{out}/lines")
    if last is not None:
        _release(spark, out, last + 1, F.lit(_END).cast("timestamp"), sweep_every)


def _listings(spark: SparkSession, out: str) -> DataFrame:
    return store.read_batches(spark, f"{out}/listings", schemas.STORED_PAGE_LISTINGS)


def _release(spark: SparkSession, out: str, batch_id: int, bound, sweep_every: int) -> None:
    """Enrich the lines before ``bound`` that no earlier batch has released."""
    try:
        before = spark.read.schema(_BOUNDS).json(f"{out}/bounds").where(F.col("batch_id") < int(batch_id)).select(F.max("bound")).first()[0]
    except AnalysisException:
        before = None
    lines = store.read_batches(spark, f"{out}/lines", schemas.WAITING_LINES)
    ready = lines.where((F.col("ts") < bound) & (F.col("hour") <= F.date_format(bound, "yyyyMMddHH")) & (F.col("batch_id") <= int(batch_id)))
    if before is not None:
        known = (F.col("hour") >= F.date_format(F.lit(before), "yyyyMMddHH")) & (F.col("ts") >= F.lit(before))
        ready = ready.where(known | (F.col("batch_id") == int(batch_id)))
    first = ready.select(F.min("ts")).first()[0]
    if first is not None:
        # Only listings from the epoch that held when the first line arrived matter.
        listings = _listings(spark, out)
        polls = store.cut_lineage(D.directory_polls(listings.drop("listings"), sweep_every))
        epoch = polls.where("valid").where(F.col("poll_ts") <= F.lit(first)).select(F.max("epoch")).first()[0] or 0
        recent = polls.where(F.col("epoch") >= epoch)
        since = recent.select(F.min(date_key("poll_ts"))).first()[0]
        snapshots = D.directory_snapshots(listings.where(F.col("poll_day") >= since) if since else listings, recent)
        versions = R.roster_versions(R.channel_listings(snapshots, sweep_every), polls)
        matched = store.cut_lineage(N.match_lines(ready, versions, polls).withColumn("hour", F.date_format("ts", "yyyyMMddHH")))
        enriched = matched.where("matched")
        store.write_batch(N.enriched_lines(enriched, ["hour"]), f"{out}/enriched", batch_id, "hour")
        store.write_batch(N.dropped_lines(matched).withColumn("hour", F.date_format("ts", "yyyyMMddHH")), f"{out}/dropped", batch_id, "hour")
        publish_batch(as_records(enriched), f"{out}/topic", batch_id)
    (spark.range(1).select(F.lit(int(batch_id)).alias("batch_id"), bound.alias("bound"))
     .write.mode("append").json(f"{out}/bounds"))


def read_enriched(spark: SparkSession, out: str) -> DataFrame:
    """The enriched lines released so far."""
    return store.read_batches(spark, f"{out}/enriched", schemas.ENRICHED_LINES).drop("hour", "batch_id")


def read_dropped(spark: SparkSession, out: str) -> DataFrame:
    """The lines released so far whose channel was not followed, with the reason."""
    return store.read_batches(spark, f"{out}/dropped", schemas.DROPPED_LINES).drop("hour", "batch_id")


# ------------------------------------------------------------- named queries

def enrich_while_polling_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Chat lines enriched from the roster while both arrive as streams."""
    out = store.run_folder(spark, "live_producer")
    query = start_enriching(tables.read_input_stream(spark, folder, "chat_lines"),
                            tables.read_input_stream(spark, folder, "directory_pages"), out, {"availableNow": True})
    query.awaitTermination()
    finish_enriching(spark, out)
    return read_enriched(spark, out)


def producer_consumer_handover_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Channel status of enriched lines that are consumed while they are published."""
    from chatlens.streaming.jobs import build_roster, start_publishing

    out = store.run_folder(spark, "handover")
    build_roster(tables.directory_pages(spark, folder), out)
    create_topic(spark, f"{out}/producer/topic")
    consumer = start_consuming(spark, f"{out}/producer/topic", f"{out}/consumer", {"processingTime": "1 second"})
    try:
        start_publishing(tables.read_input_stream(spark, folder, "chat_lines"), out, f"{out}/producer", {"availableNow": True}).awaitTermination()
        consumer.processAllAvailable()
    finally:
        consumer.stop()
    return jobs.read_status(spark, f"{out}/consumer").drop("last_batch")
