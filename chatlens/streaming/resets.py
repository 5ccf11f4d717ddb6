"""Live boards that resets archive and empty.

Envelopes and resets arrive as one stream, in any order.  Messages are stored
as history, which resets never touch.  Beside it the job keeps scores: for
every period between two resets, at least each channel's latest window in it.

* New messages add the latest of the windows that they change.
* A new reset splits a period.  A channel's latest window before the reset may
  not be among the scores, so it is looked up in the history of that period.

A row of scores names no period; which one holds it follows from the resets
known when it is read.  So a reset that comes late moves nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.functions.timekeys import date_key
from chatlens.operators import envelopes as E
from chatlens.operators import periods as P
from chatlens.operators import scores as S
from chatlens.plans import jobs
from chatlens.sources import schemas, store, tables


def start_boards(envelopes: DataFrame, resets: DataFrame, root: str, trigger: dict) -> StreamingQuery:
    """Keep the boards of every period current under ``root``; see :func:`read_boards`.

    No message is too late to count.  A replayed batch replaces what it wrote.
    """
    both = (envelopes.select(F.struct(*schemas.CHAT_ENVELOPES.fieldNames()).alias("envelope"))
            .unionByName(resets.select(F.struct(*schemas.BOARD_RESETS.fieldNames()).alias("reset")), allowMissingColumns=True))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _take(batch.where("envelope IS NOT NULL").select("envelope.*"), batch.where("reset IS NOT NULL").select("reset.*"), root, batch_id)

    return (both.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/_checkpoint").trigger(**trigger).start())


def read_resets(spark: SparkSession, root: str) -> DataFrame:
    """The resets that have arrived so far."""
    return store.read_batches(spark, f"{root}/resets", schemas.STORED_RESETS).select(*schemas.BOARD_RESETS.fieldNames())


def read_boards(spark: SparkSession, root: str) -> DataFrame:
    """The boards of every period: archived ones as they stood at their reset, and the running one."""
    return store.read_current(spark, f"{root}/boards", schemas.PERIOD_BOARDS)


def _take(envelopes: DataFrame, new_resets: DataFrame, root: str, batch_id: int) -> None:
    spark = envelopes.sparkSession
    store.write_batch(new_resets.withColumn("date", date_key("reset_ts")), f"{root}/resets", batch_id, "date")
    resets = read_resets(spark, root)
    panes = jobs.add_messages(E.decode_envelopes(envelopes), root, batch_id)
    changed = jobs.status_around(panes, root)
    first_reset, last_reset = new_resets.select(F.min("reset_ts"), F.max("reset_ts")).first()
    if last_reset is not None:
        changed = changed.unionByName(jobs.status_between(spark, root, _reset_before(resets, first_reset), last_reset))
    scores = P.latest_in_period(P.with_period(S.window_scores(changed), resets), ["window_end"])
    scores = store.write_batch(scores.withColumn("date", date_key("window_end")).select(*schemas.PERIOD_SCORES.fieldNames()[:-1]),
                               f"{root}/scores", batch_id, "date", schemas.PERIOD_SCORES)

    # Periods that ended before anything new keep their boards.
    first = min((t for t in (scores.select(F.min("window_end")).first()[0], first_reset) if t is not None), default=None)
    if first is None:
        return
    start = _reset_before(resets, first)
    kept = resets.where(F.col("reset_ts") <= F.lit(start)).count() if start is not None else 0
    stored = store.read_batches(spark, f"{root}/scores", schemas.PERIOD_SCORES)
    if start is not None:
        stored = stored.where((F.col("date") >= date_key(F.lit(start))) & (F.col("window_end") > F.lit(start)))
    latest = P.latest_in_period(P.with_period(stored, resets), ["window_end", "batch_id"])
    boards = P.period_boards(latest, resets)
    store.write_version(read_boards(spark, root).where(F.col("period") <= kept).unionByName(boards), f"{root}/boards")


def _reset_before(resets: DataFrame, at):
    return resets.where(F.col("reset_ts") < F.lit(at)).select(F.max("reset_ts")).first()[0]


def boards_between_resets_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The boards of every period between resets, both inputs read as streams."""
    root = store.run_folder(spark, "boards_between_resets")
    start_boards(tables.read_input_stream(spark, folder, "chat_envelopes"), tables.read_input_stream(spark, folder, "board_resets"),
                 root, {"availableNow": True}).awaitTermination()
    return read_boards(spark, root)
