"""Batch jobs that write tables: history, compaction, merge, the consumer run.

The library functions take their output locations as arguments.  The named
queries at the bottom run them in a fresh folder under the session's
working root and return what the job wrote, read back.
"""

from __future__ import annotations

from datetime import datetime
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatlens import settings
from chatlens.functions.arith import MICROS, floor_div
from chatlens.functions.timekeys import date_key
from chatlens.operators import envelopes as E
from chatlens.operators import history as H
from chatlens.operators import scores as S
from chatlens.operators import windows as W
from chatlens.sources import schemas, store, tables

STATUS_COLUMNS = schemas.STATUS.fieldNames()


def store_history(status: DataFrame, history_path: str, batch_id: int = 0) -> DataFrame:
    """Write status rows as ``batch_id`` of the history; return the resolved table."""
    store.write_history(status, history_path, batch_id)
    spark = status.sparkSession
    return H.resolve_history(store.read_history_store(spark, history_path)).select(*STATUS_COLUMNS)


def compact(history_rows: DataFrame, root: str) -> str:
    """Rewrite history as one row per key into a new version under ``root``.

    The new version is partitioned by ``date`` and sorted by ``channel,
    time``; readers move to it only once its write has committed.
    """
    resolved = H.resolve_history(history_rows).select(*schemas.HISTORY.fieldNames())
    return store.write_version(resolved, root, partition_by=["date"], sort_by=["channel", "time"])


def merge_into_history(new_status: DataFrame, history_path: str) -> None:
    """Upsert status rows into a date-partitioned history table.

    New rows replace stored rows with the same ``(channel, date, time)``;
    only the dates the new rows touch are rewritten (dynamic partition
    overwrite), other dates are left as they are.  The merge is one
    aggregation over the union of the new rows and the touched dates of the
    stored table, preferring the new side.
    """
    spark = new_status.sparkSession
    stored = spark.read.schema(schemas.MERGED_HISTORY).parquet(history_path)
    touched = new_status.select("date").distinct()
    old = (stored.join(touched, "date", "left_semi")
           .select(*STATUS_COLUMNS, F.lit(0).alias("__prio")))
    new = new_status.select(*STATUS_COLUMNS, F.lit(1).alias("__prio"))
    values = [c for c in STATUS_COLUMNS if c not in H.KEY]
    merged = (old.unionByName(new).groupBy(*H.KEY)
              .agg(F.max_by(F.struct(*values, "__prio"), "__prio").alias("r"))
              .select(*H.KEY, *[F.col(f"r.{c}").alias(c) for c in values],
                      F.when(F.col("r.__prio") == 1, "new").otherwise("old").alias("source")))
    # Materialise before overwriting the partitions the merge reads from.
    merged = store.cut_lineage(merged)
    store.write_dated(merged.select(*schemas.MERGED_HISTORY.fieldNames()), history_path)


def run_consumer_batch(envelopes: DataFrame, root: str, batch_id: int = 0,
                       size_s: int = settings.WINDOW_SIZE_S,
                       slide_s: int = settings.WINDOW_SLIDE_S) -> str:
    """The consumer job over a batch of envelopes; returns the latest-table root.

    Writes under ``root``:

    * ``records`` - every envelope of the batch parsed once, by ``kind``:
      ``decoded`` rows with their typed fields, ``quarantine`` rows (not one
      JSON object) with their raw text and reason;
    * ``panes`` - the decoded messages of the batch folded per channel and
      pane.  The panes of all batches add up to the history, so a window whose
      messages come in several batches counts all of them (:func:`read_status`);
    * ``latest`` - the versioned scores table.

    A batch newer than all stored ones only touches the windows that hold its
    messages; their scores are folded into the latest ones.  Any other is a
    rerun: it replaces all that the batch wrote before, and the scores are
    derived from the whole history, so that none of a withdrawn window stays.
    """
    spark = envelopes.sparkSession
    kind = F.when(F.col("reason").isNull(), F.lit("decoded")).otherwise(F.lit("quarantine"))
    records = (E.split_envelopes(envelopes)
               .select("seq", "slot", "slot_offset", "arrival_ts",
                       F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
                       "reason", "ts", "channel", "viewers", "game", "message", "decoded",
                       kind.alias("kind")))
    newest = store.newest_batch(spark, f"{root}/records")
    records = store.write_batch(records, f"{root}/records", batch_id, "kind", schemas.CONSUMER_RECORDS)
    panes = add_messages(records.where("kind = 'decoded'"), root, batch_id, size_s, slide_s)
    if newest is None or batch_id > newest:
        latest = S.latest_scores(status_around(panes, root, size_s, slide_s), size_s)
        previous = store.read_current(spark, f"{root}/latest", schemas.SCORES)
        # A window that both hold has new messages in this batch.
        previous = previous.join(latest, ["channel", "window_end"], "left_anti").select(*latest.columns)
        latest = S.newest_scores(previous.unionByName(latest))
    else:
        latest = S.latest_scores(read_status(spark, root, size_s, slide_s), size_s)
    store.write_version(latest, f"{root}/latest")
    return f"{root}/latest"


def add_messages(messages: DataFrame, root: str, batch_id: int, size_s: int = settings.WINDOW_SIZE_S,
                 slide_s: int = settings.WINDOW_SLIDE_S, schema: StructType = schemas.PANES) -> DataFrame:
    """Store decoded messages, folded into panes, as one batch of the history at ``root``; return the panes.

    ``schema`` is that of the panes, for messages whose ``seq`` is no number.
    """
    panes = W.message_panes(messages, size_s, slide_s)
    panes = panes.withColumn("date", date_key(_pane_start(F.col("pane"), size_s, slide_s)))
    return store.write_batch(panes.sortWithinPartitions("date", "channel", "pane"), f"{root}/panes", batch_id, "date", schema)


def _pane_start(pane: Column, size_s: int, slide_s: int) -> Column:
    return F.timestamp_seconds(pane * gcd(size_s, slide_s))


def read_status(spark: SparkSession, root: str, size_s: int = settings.WINDOW_SIZE_S,
                slide_s: int = settings.WINDOW_SLIDE_S, schema: StructType = schemas.PANES) -> DataFrame:
    """The history at ``root``: status over the messages of all batches.

    ``last_batch`` is the greatest batch that added a message to the window.
    """
    panes = store.read_batches(spark, f"{root}/panes", schema)
    return W.window_status(W.pane_windows(panes, size_s, slide_s), slide_s, extra=[F.max("batch_id").alias("last_batch")])


def status_around(panes: DataFrame, root: str, size_s: int = settings.WINDOW_SIZE_S,
                  slide_s: int = settings.WINDOW_SLIDE_S) -> DataFrame:
    """Status of the windows that hold ``panes`` of one batch, over all batches at ``root``.

    Of the stored panes only the dates and times around these are read.
    """
    reach = size_s // gcd(size_s, slide_s)
    low, high = F.min("pane") - reach, F.max("pane") + reach
    first, last, first_day, last_day = panes.select(
        low, high, date_key(_pane_start(low, size_s, slide_s)), date_key(_pane_start(high, size_s, slide_s))).first()
    near = store.read_batches(panes.sparkSession, f"{root}/panes", schemas.PANES)
    near = near.where(F.col("date").between(first_day, last_day) & F.col("pane").between(first, last))
    touched = W.pane_windows(panes, size_s, slide_s).select("channel", "window_no").distinct()
    return W.window_status(W.pane_windows(near, size_s, slide_s).join(touched, ["channel", "window_no"], "left_semi"), slide_s)


def status_between(spark: SparkSession, root: str, after: datetime | None, until: datetime,
                   size_s: int = settings.WINDOW_SIZE_S, slide_s: int = settings.WINDOW_SLIDE_S) -> DataFrame:
    """Status of the stored windows with ``after < window_end <= until``, over all batches at ``root``."""
    panes = store.read_batches(spark, f"{root}/panes", schemas.PANES)
    start = _pane_start(F.col("pane"), size_s, slide_s)
    panes = panes.where((F.col("date") <= date_key(F.lit(until))) & (start < F.lit(until)))
    if after is not None:
        first = F.lit(after) - F.make_interval(secs=F.lit(size_s))
        panes = panes.where((F.col("date") >= date_key(first)) & (start >= first))
    status = W.window_status(W.pane_windows(panes, size_s, slide_s), slide_s).where(F.col("window_end") <= F.lit(until))
    return status if after is None else status.where(F.col("window_end") > F.lit(after))


def read_records(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Records of the consumer job at ``root`` of one kind (all batches)."""
    return store.read_batches(spark, f"{root}/records", schemas.CONSUMER_RECORDS).where(F.col("kind") == kind)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of the consumer job at ``root``: envelopes that were not one JSON object."""
    return read_records(spark, root, "quarantine").select(*schemas.REJECTED_ENVELOPES.fieldNames())


# ------------------------------------------------------------- named queries

def write_history(spark: SparkSession, folder: str) -> DataFrame:
    """Channel status stored as date-partitioned history, read back resolved."""
    status = W.channel_status(E.decode_envelopes(tables.chat_envelopes(spark, folder)))
    return store_history(status, f"{store.run_folder(spark, 'history')}/history", batch_id=0)


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """The archived history rewritten as one row per key, read back."""
    root = f"{store.run_folder(spark, 'compacted')}/history"
    compact(tables.status_archive(spark, folder), root)
    return store.read_current(spark, root, schemas.HISTORY)


def merge_status_into_history(spark: SparkSession, folder: str) -> DataFrame:
    """Newly computed status upserted into the archived history."""
    path = f"{store.run_folder(spark, 'merged')}/history"
    old = H.resolve_history(tables.status_archive(spark, folder))
    store.write_dated(old.select(*STATUS_COLUMNS, F.lit("old").alias("source")), path,
                      only_touched=False)
    new = W.channel_status(E.decode_envelopes(tables.chat_envelopes(spark, folder)))
    merge_into_history(new, path)
    return spark.read.schema(schemas.MERGED_HISTORY).parquet(path).select(
        *schemas.MERGED_HISTORY.fieldNames())


def scheduled_consumer_runs(spark: SparkSession, folder: str, every_s: int = 600) -> DataFrame:
    """The consumer as a scheduled job: one run for each interval of arrivals.

    Every run reads only the records that arrived in its interval.  Returns
    the history after the last one; ``last_run`` is the start of the latest
    run that added a message to the window.
    """
    envelopes = tables.chat_envelopes(spark, folder)
    root = store.run_folder(spark, "scheduled")
    start = floor_div(F.unix_micros("arrival_ts"), every_s * MICROS) * every_s
    # One row per run: the schedule, not the data.
    for run in sorted(row.run for row in envelopes.select(start.alias("run")).distinct().collect()):
        begin, end = (F.timestamp_seconds(F.lit(second)) for second in (run, run + every_s))
        run_consumer_batch(envelopes.where((F.col("arrival_ts") >= begin) & (F.col("arrival_ts") < end)), root, run)
    return read_status(spark, root).select(*STATUS_COLUMNS, F.timestamp_seconds("last_batch").alias("last_run"))


def analytics_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole consumer job in batch; returns the latest-scores table it wrote."""
    latest_root = run_consumer_batch(tables.chat_envelopes(spark, folder),
                                     store.run_folder(spark, "consumer"))
    return store.read_current(spark, latest_root, schemas.SCORES)
