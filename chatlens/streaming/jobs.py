"""Structured Streaming versions of the jobs.

Every job checkpoints its progress under its output folder and writes each
micro-batch idempotently: files go to a ``batch_id`` partition that a
replayed batch overwrites (dynamic partition overwrite), and versioned
tables are recomputed from their previous version plus the batch.  So a
stop and restart, or a replayed batch, neither loses nor duplicates output.

The window aggregation is Spark's stateful streaming aggregation with an
event-time watermark, in append mode: each window is emitted once, when the
watermark passes its end.  Only what a batch needs is persisted, and only
for that batch.

The library functions take the input stream and output folders as
arguments; the named queries at the bottom run them once over a folder of
input tables (``trigger(availableNow=True)``) and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens import settings
from chatlens.functions.text import word_count
from chatlens.functions.timekeys import date_key, day_offset
from chatlens.operators import boards as B
from chatlens.operators import directory as D
from chatlens.operators import enrich as N
from chatlens.operators import envelopes as E
from chatlens.operators import roster as R
from chatlens.operators import scores as S
from chatlens.operators.windows import check_window
from chatlens.plans.directory import Directory
from chatlens.sources import schemas, store, tables
from chatlens.streaming import live

BatchSink = Callable[[DataFrame, int], None]


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _start(stream: DataFrame, sink: BatchSink, checkpoint: str, trigger: dict,
           output_mode: str = "append") -> StreamingQuery:
    return (stream.writeStream.foreachBatch(sink).outputMode(output_mode)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


# ------------------------------------------------------------------ decoding

def start_decoding(envelopes: DataFrame, out: str, trigger: dict) -> StreamingQuery:
    """Decode an envelope stream into ``out/decoded`` and ``out/quarantine``.

    Each micro-batch is parsed once (persisted for the two writes).
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        split = E.split_envelopes(batch).persist()
        try:
            _overwrite_batch(split.where(F.col("reason").isNull()).select(*schemas.DECODED.fieldNames()),
                             f"{out}/decoded", batch_id)
            _overwrite_batch(split.where(F.col("reason").isNotNull())
                             .select(*schemas.REJECTED_ENVELOPES.fieldNames()),
                             f"{out}/quarantine", batch_id)
        finally:
            split.unpersist()

    return _start(envelopes, sink, f"{out}/_checkpoint", trigger)


# ------------------------------------------------------------------- windows

def status_stream(envelopes: DataFrame, size_s: int = settings.WINDOW_SIZE_S,
                  slide_s: int = settings.WINDOW_SLIDE_S,
                  delay_s: int = settings.WATERMARK_DELAY_S, clock: str = "event",
                  on_error: str = "sentinel") -> DataFrame:
    """Channel status of an envelope stream, one row per window when it closes.

    ``clock="event"`` windows records by their own time with a watermark
    ``delay_s`` behind the newest time seen; rows older than the watermark
    may be dropped.  ``clock="processing"`` stamps each record with the
    time of the micro-batch that reads it.
    """
    check_window(size_s, slide_s)
    msgs = E.decode_envelopes(envelopes, on_error)
    if clock == "processing":
        msgs = msgs.withColumn("ts", F.current_timestamp())
    elif clock != "event":
        raise ValueError(f"clock must be 'event' or 'processing', not {clock!r}")
    # Window ends are multiples of the slide: starts are offset accordingly.
    offset = (-size_s) % slide_s
    win = F.window("ts", f"{size_s} seconds", f"{slide_s} seconds", f"{offset} seconds")
    agg = (msgs.withColumn("words", word_count("message").cast("long"))
           .withWatermark("ts", f"{delay_s} seconds")
           .groupBy("channel", win.alias("w"))
           .agg(F.count(F.lit(1)).alias("count"),
                F.sum("words").alias("messageLength"),
                F.max_by(F.struct("viewers", "game"), F.struct("ts", "seq")).alias("last")))
    return agg.select("channel", date_key("w.end").alias("date"), day_offset("w.end").alias("time"),
                      "count", F.col("last.viewers").alias("viewers"), F.col("last.game").alias("game"),
                      "messageLength", F.col("w.end").alias("window_end"))


def start_status(envelopes: DataFrame, out: str, trigger: dict, output_mode: str = "append",
                 **options) -> StreamingQuery:
    """Write windows of :func:`status_stream` to ``out/status`` by batch.

    In ``append`` mode each window is written once, when it closes.  In
    ``update`` mode a window is written by every batch that changes it; the
    copy with the greatest ``batch_id`` is the current one.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch, f"{out}/status", batch_id)

    return _start(status_stream(envelopes, **options), sink, f"{out}/_checkpoint", trigger,
                  output_mode)


def start_analytics(envelopes: DataFrame, out: str, trigger: dict,
                    resets: Callable[[], DataFrame] | None = None, **options) -> StreamingQuery:
    """The consumer job as a stream: status -> history and latest scores.

    Each closed window batch is written to history (partition ``batch_id``)
    and folded into the versioned ``latest`` table.  With ``resets`` given,
    the four boards are also refreshed after every batch into the versioned
    ``boards`` table, counting only windows that end after the last reset.
    It is a function that reads the resets table, called for every batch, so
    resets count from the next batch on.
    """
    size_s = options.get("size_s", settings.WINDOW_SIZE_S)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        status = batch.persist()
        latest = None
        try:
            store.write_history(status, f"{out}/history", batch_id)
            previous = store.read_current(spark, f"{out}/latest", schemas.SCORES)
            latest = S.newest_scores(previous.unionByName(S.latest_scores(status, size_s))).persist()
            store.write_version(latest, f"{out}/latest")
            if resets is not None:
                as_of = latest.select(F.max("window_end")).scalar()
                cut = S.last_reset_before(resets(), as_of)
                shown = latest.where(cut.isNull() | (F.col("window_end") > cut))
                store.write_version(B.leaderboards(shown), f"{out}/boards")
        finally:
            status.unpersist()
            if latest is not None:
                latest.unpersist()

    return _start(status_stream(envelopes, **options), sink, f"{out}/_checkpoint", trigger)


# -------------------------------------------------------------------- roster

def start_roster(pages: DataFrame, out: str, trigger: dict,
                 sweep_every: int = settings.SWEEP_EVERY) -> StreamingQuery:
    """Keep the versioned roster up to date from a stream of directory pages.

    Each batch's pages are parsed once and stored as compact typed listings,
    partitioned by poll day and batch (a poll's pages may arrive in
    different batches, and a replayed batch rewrites its own partitions).
    After each batch:

    * polls are renumbered from the small per-page columns of all stored
      pages (no listings are read for this);
    * the first poll the batch touches, in poll order, fixes a cutoff: the
      start of the epoch before it.  Versions started before the cutoff
      cannot change, because they end by then;
    * only listings from the cutoff on are read (pruned by poll day) and
      their versions rebuilt; the new roster version is the kept old
      versions plus the rebuilt ones.

    In the usual case, pages arriving in time order, each batch therefore
    reads about two epochs of listings, however long the history.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        facts = D.page_faults(batch).withColumn("poll_day", date_key("poll_ts"))
        (facts.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("poll_day", "batch_id").parquet(f"{out}/listings"))
        stored = (spark.read.schema(schemas.STORED_PAGE_LISTINGS).parquet(f"{out}/listings")
                  .select(*schemas.STORED_PAGE_LISTINGS.fieldNames()))
        polls = D.directory_polls(stored.drop("listings"), sweep_every)
        polls = store.cut_lineage(polls)
        cutoff_no = _roster_cutoff(polls, batch.select("poll_id").distinct(), sweep_every)
        previous = store.read_current(spark, f"{out}/roster", schemas.ROSTER)
        first_day = (polls.where(F.col("poll_no") >= cutoff_no)
                     .select(F.min(date_key("poll_ts"))).scalar())
        recent = stored.where(first_day.isNull() | (F.col("poll_day") >= first_day))
        snaps = D.directory_snapshots(recent, polls.where(F.col("poll_no") >= cutoff_no))
        rebuilt = R.roster_versions(R.channel_listings(snaps, sweep_every), polls)
        kept = (previous.join(polls.select("poll_id", "poll_no"), "poll_id")
                .where(F.col("poll_no") < cutoff_no).drop("poll_no"))
        store.write_version(kept.unionByName(rebuilt), f"{out}/roster")
        store.write_version(polls.select(*schemas.POLLS.fieldNames()), f"{out}/polls")

    return _start(pages, sink, f"{out}/_checkpoint", trigger)


def _roster_cutoff(polls: DataFrame, touched: DataFrame, sweep_every: int) -> int:
    """First valid-poll number whose versions a batch touching ``touched`` may change.

    The first touched poll in ``(poll_ts, poll_id)`` order sits after ``k``
    valid polls; versions of the epoch holding poll ``k`` may still be cut
    short by it, earlier ones not.  Returns the first poll number of that
    epoch (0 rebuilds everything).
    """
    hit = polls.join(touched, "poll_id", "left_semi")
    first_ts = hit.select(F.min("poll_ts")).scalar()
    first_id = hit.where(F.col("poll_ts") == first_ts).select(F.min("poll_id")).scalar()
    earlier = (F.col("poll_ts") < first_ts) | ((F.col("poll_ts") == first_ts) & (F.col("poll_id") < first_id))
    k = polls.where(F.col("valid") & earlier).count()
    return (k // sweep_every) * sweep_every


# ------------------------------------------------------------------ producer

def build_roster(pages: DataFrame, out: str) -> None:
    """Write the roster and polls of ``pages`` as versioned tables under ``out``."""
    d = Directory(pages)
    store.write_version(d.versions(), f"{out}/roster")
    store.write_version(d.polls.select("poll_id", "poll_ts", "valid", "poll_no", "epoch", "sweep"),
                        f"{out}/polls")


def start_publishing(lines: DataFrame, roster_root: str, out: str, trigger: dict,
                     bucket_s: int = settings.ENRICH_BUCKET_S) -> StreamingQuery:
    """Enrich a chat-line stream against the current roster and publish envelopes.

    Envelopes are published to the topic ``out/topic`` (see
    :mod:`chatlens.streaming.live`), a replayed batch only once; dropped lines
    go to ``out/dropped``.  The roster is re-read for each batch, so roster
    updates are picked up.
    """
    live.create_topic(lines.sparkSession, f"{out}/topic")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = store.read_current(spark, f"{roster_root}/roster", schemas.ROSTER)
        polls = store.read_current(spark, f"{roster_root}/polls", schemas.POLLS)
        matched = N.match_lines(batch, versions, polls, bucket_s).persist()
        try:
            live.publish_batch(live.as_records(N.enriched_lines(matched)), f"{out}/topic", batch_id)
            _overwrite_batch(N.dropped_lines(matched), f"{out}/dropped", batch_id)
        finally:
            matched.unpersist()

    return _start(lines, sink, f"{out}/_checkpoint", trigger)


# ------------------------------------------------------------- named queries

ONCE = {"availableNow": True}


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _with_end(envelopes: DataFrame, out: str) -> DataFrame:
    """A bounded envelope stream that closes its last windows.

    Windows close when a later record arrives, so one record from the far
    future joins the stream.  Its own window never closes.  The stream must
    deliver all its records in one micro-batch, as anything after it is late.
    """
    spark, schema = envelopes.sparkSession, schemas.TABLE_SCHEMAS["chat_envelopes"]
    value = '{"Time": "9999-01-01T00:00:00Z", "Channel": "", "Viewers": 0, "Game": "", "Message": ""}'
    end = spark.range(1).select(F.lit(value).alias("value"),
                                F.lit("9999-01-01T00:00:00Z").cast("timestamp").alias("arrival_ts"))
    end.select(*[(F.col(f.name) if f.name in end.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                 for f in schema]).write.parquet(f"{out}/end")
    return envelopes.select(*schema.fieldNames()).unionByName(tables.read_table_stream(spark, f"{out}/end", "chat_envelopes"))


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).parquet(path).select(*schema.fieldNames()))


def decode_envelopes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The envelope topic decoded as a stream, with quarantine; decoded rows."""
    out = store.run_folder(spark, "decode_stream")
    _run(start_decoding(tables.read_input_stream(spark, folder, "chat_envelopes"), out, ONCE))
    return _read_batches(spark, f"{out}/decoded", schemas.DECODED)


def channel_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every window of the envelope topic, streamed until the input ends."""
    out = store.run_folder(spark, "status_stream")
    _run(start_status(_with_end(tables.read_input_stream(spark, folder, "chat_envelopes"), out), out, ONCE))
    return _read_batches(spark, f"{out}/status", schemas.STATUS)


def channel_status_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Channel status stamped with the micro-batch clock instead of the record time.

    Windows are emitted as they change (update mode); the newest emission of
    each window wins.
    """
    from chatlens.operators.history import resolve_history

    out = store.run_folder(spark, "status_processing_time")
    _run(start_status(tables.read_input_stream(spark, folder, "chat_envelopes"), out, ONCE,
                      output_mode="update", clock="processing", delay_s=0))
    rows = spark.read.schema(schemas.HISTORY).parquet(f"{out}/status")
    return resolve_history(rows).select(*schemas.STATUS.fieldNames())


def chat_analytics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer as a stream; returns the latest-scores table it maintains."""
    out = store.run_folder(spark, "analytics_stream")
    _run(start_analytics(_with_end(tables.read_input_stream(spark, folder, "chat_envelopes"), out), out, ONCE))
    return store.read_current(spark, f"{out}/latest", schemas.SCORES)


def live_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """The four boards kept current while envelopes stream in.

    Runs once over the available input here; as a service it runs with
    ``trigger(processingTime="5 seconds")``.
    """
    out = store.run_folder(spark, "live_boards")
    _run(start_analytics(_with_end(tables.read_input_stream(spark, folder, "chat_envelopes"), out), out, ONCE,
                         resets=lambda: tables.board_resets(spark, folder)))
    return store.read_current(spark, f"{out}/boards", schemas.BOARD)


def roster_versions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The roster maintained from a stream of directory pages."""
    out = store.run_folder(spark, "roster_stream")
    _run(start_roster(tables.read_input_stream(spark, folder, "directory_pages"), out, ONCE))
    return store.read_current(spark, f"{out}/roster", schemas.ROSTER)


def publish_envelopes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The producer as a stream: chat lines enriched and published."""
    out = store.run_folder(spark, "publish_stream")
    build_roster(tables.directory_pages(spark, folder), out)
    _run(start_publishing(tables.read_input_stream(spark, folder, "chat_lines"), out, out, ONCE))
    return live.read_topic(spark, f"{out}/topic").select(*schemas.ENVELOPE_OUT.fieldNames())


def raw_lines_stream_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Producer and consumer as streams joined by the topic."""
    out = store.run_folder(spark, "raw_lines_stream")
    build_roster(tables.directory_pages(spark, folder), out)
    _run(start_publishing(tables.read_input_stream(spark, folder, "chat_lines"), out,
                          f"{out}/producer", ONCE))
    _run(live.start_consuming(spark, f"{out}/producer/topic", f"{out}/consumer", ONCE))
    return store.read_current(spark, f"{out}/consumer/latest", schemas.SCORES)
