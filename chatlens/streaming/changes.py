"""Change feed of the roster, for a chat client that joins and parts channels.

Pages arrive as a stream.  Once the polls have moved on by the longest delay
of a page, a poll is complete and its number is final.  Then its changes are
emitted, and never again.  The job remembers where the newest epoch started
and how many valid polls came before, so a batch reads the listings of open
epochs only, however long the history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens import settings
from chatlens.functions.timekeys import date_key
from chatlens.operators import directory as D
from chatlens.operators import roster as R
from chatlens.sources import schemas, store, tables

# Per batch: polls before ``bound`` are done; poll ``epoch_no`` at ``epoch_ts`` opened the newest epoch.
_DONE = "batch_id LONG, bound TIMESTAMP, epoch_ts TIMESTAMP, epoch_no INT"
_END = "9999-12-31 00:00:00"


def start_changes(pages: DataFrame, out: str, trigger: dict, page_delay_s: int = 60,
                  sweep_every: int = settings.SWEEP_EVERY) -> StreamingQuery:
    """Emit the roster changes of each poll to ``out`` (:func:`read_changes`).

    ``page_delay_s`` promises how long after a newer poll a page can still
    arrive.  When the input has ended, :func:`finish_changes` emits the last polls.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        facts = D.page_faults(batch).withColumn("poll_day", date_key("poll_ts"))
        facts = store.write_batch(facts, f"{out}/listings", batch_id, "poll_day", schemas.STORED_PAGE_LISTINGS)
        newest = facts.select(F.max("poll_ts")).first()[0]
        if newest is not None:
            _emit(batch.sparkSession, out, batch_id, F.lit(newest) - F.make_interval(secs=F.lit(page_delay_s)), sweep_every)

    return (pages.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint").trigger(**trigger).start())


def finish_changes(spark: SparkSession, out: str, sweep_every: int = settings.SWEEP_EVERY) -> None:
    """Emit the changes of all polls that still wait.  Calling it again changes nothing."""
    last = store.newest_batch(spark, f"{out}/listings")
    if last is not None:
        _emit(spark, out, last + 1, F.lit(_END).cast("timestamp"), sweep_every)


def read_changes(spark: SparkSession, out: str) -> DataFrame:
    """All changes emitted so far."""
    return store.read_batches(spark, f"{out}/changes", schemas.STORED_CHANGES).select(*schemas.ROSTER_CHANGES.fieldNames())


def _emit(spark: SparkSession, out: str, batch_id: int, bound, sweep_every: int) -> None:
    try:
        done = (spark.read.schema(_DONE).json(f"{out}/done").where(F.col("batch_id") < int(batch_id))
                .orderBy(F.col("bound").desc(), F.col("batch_id").desc()).first())
    except AnalysisException:
        done = None
    listings = store.read_batches(spark, f"{out}/listings", schemas.STORED_PAGE_LISTINGS).where(F.col("poll_ts") < bound)
    if done is not None and done.epoch_ts is not None:
        listings = listings.where((F.col("poll_day") >= date_key(F.lit(done.epoch_ts))) & (F.col("poll_ts") >= F.lit(done.epoch_ts)))
    first_no = done.epoch_no if done is not None and done.epoch_ts is not None else 1
    polls = store.cut_lineage(D.directory_polls(listings.drop("listings"), sweep_every, first_no))
    changes = R.roster_changes(R.channel_listings(D.directory_snapshots(listings, polls), sweep_every), polls, sweep_every)
    if done is not None:
        changes = changes.where(F.col("poll_ts") >= F.lit(done.bound))
    store.write_batch(changes.withColumn("poll_day", date_key("poll_ts")), f"{out}/changes", batch_id, "poll_day")
    newest = polls.where("valid").groupBy("epoch").agg(F.min(F.struct("poll_no", "poll_ts")).alias("p")).orderBy(F.col("epoch").desc()).first()
    epoch_ts, epoch_no = (newest.p.poll_ts, newest.p.poll_no) if newest is not None else (None, None)
    reached = bound if done is None else F.greatest(bound, F.lit(done.bound))
    (spark.range(1).select(F.lit(int(batch_id)).alias("batch_id"), reached.alias("bound"), F.lit(epoch_ts).cast("timestamp").alias("epoch_ts"),
                           F.lit(epoch_no).cast("int").alias("epoch_no"))
     .write.mode("append").json(f"{out}/done"))


def roster_changes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every roster change of a stream of directory pages, each emitted once."""
    out = store.run_folder(spark, "roster_changes")
    start_changes(tables.read_input_stream(spark, folder, "directory_pages"), out, {"availableNow": True}).awaitTermination()
    finish_changes(spark, out)
    return read_changes(spark, out)
