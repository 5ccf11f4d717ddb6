"""Named queries of the consumer side: envelopes -> status -> scores -> boards.

Every query takes ``(spark, folder)``, where ``folder`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import settings
from chatlens.functions.text import word_count
from chatlens.operators import boards as B
from chatlens.operators import envelopes as E
from chatlens.operators import scores as S
from chatlens.operators import windows as W
from chatlens.sources import schemas, store, tables


def decoded(spark: SparkSession, folder: str, on_error: str = "sentinel") -> DataFrame:
    return E.decode_envelopes(tables.chat_envelopes(spark, folder), on_error)


def status(spark: SparkSession, folder: str, size_s: int = settings.WINDOW_SIZE_S,
           slide_s: int = settings.WINDOW_SLIDE_S, on_error: str = "sentinel",
           clock: str = "24h") -> DataFrame:
    return W.channel_status(decoded(spark, folder, on_error), size_s, slide_s, clock)


def latest(spark: SparkSession, folder: str) -> DataFrame:
    return S.latest_scores(status(spark, folder))


# ------------------------------------------------------------------ decoding

def decode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed chat records of the envelope topic; mistyped ones as the sentinel.

    Records that are not one JSON object are written, with their raw text
    and the reason, to a quarantine table.
    """
    quarantine = f"{store.run_folder(spark, 'decode')}/quarantine"
    store.write_side_output(E.rejected_envelopes(tables.chat_envelopes(spark, folder)), quarantine)
    return decoded(spark, folder)


def rejected_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes that are not a single JSON object, with the reason."""
    return E.rejected_envelopes(tables.chat_envelopes(spark, folder))


def decode_envelopes_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Typed chat records, mistyped ones dropped."""
    return decoded(spark, folder, on_error="drop")


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope texts the topic delivered more than once."""
    return E.duplicate_deliveries(tables.chat_envelopes(spark, folder))


def late_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose own time lags their arrival by more than the watermark delay."""
    return E.late_envelopes(tables.chat_envelopes(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each captured chat line, as the spam score counts them.

    Repeated capture segments repeat whole rows with the same ``seq``; one
    row per distinct ``seq`` is kept (an aggregate, so each map task first
    drops its own repeats).
    """
    lines = tables.chat_lines(spark, folder)
    return (lines.groupBy("seq").agg(F.any_value("message").alias("message"))
            .select("seq", "message", word_count("message").alias("words")))


# ------------------------------------------------------------------- windows

def window_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded record with each sliding window that contains it."""
    return W.window_membership(decoded(spark, folder))


def channel_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and 30 s window sliding by 10 s: messages, words, last viewers and game."""
    return status(spark, folder)


def channel_status_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Channel status over one-minute tumbling windows."""
    return status(spark, folder, size_s=60, slide_s=60)


def channel_status_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Channel status without the records that failed decoding."""
    return status(spark, folder, on_error="drop")


def legacy_clock_status(spark: SparkSession, folder: str) -> DataFrame:
    """Channel status with the day offset taken on a 12-hour clock."""
    return status(spark, folder, clock="12h")


def legacy_store_view(spark: SparkSession, folder: str) -> DataFrame:
    """What a store keyed on the 12-hour offset keeps: later windows overwrite."""
    return W.legacy_store_view(status(spark, folder, clock="12h"))


# -------------------------------------------------------------------- scores

def window_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The four board scores of every channel window."""
    return S.window_scores(status(spark, folder))


def latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's four scores from its most recent window.

    Writes the scores as a new version of the latest table (readers of the
    previous version are not disturbed) and returns that version.
    """
    root = f"{store.run_folder(spark, 'latest')}/latest"
    return store.write_table_version(latest(spark, folder), root, schemas.SCORES)


def scores_after_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Latest scores counting only windows that end after the last board reset.

    The status rows are read twice (for the newest window end and for the
    scores), so they are materialised once in the checkpoint folder.
    """
    rows = store.cut_lineage(status(spark, folder))
    return S.scores_after_reset(rows, tables.board_resets(spark, folder))


# -------------------------------------------------------------------- boards

def most_viewed(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 channels by viewers of their latest window."""
    return B.most_viewed(latest(spark, folder))


def most_active(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 channels by messages in their latest window."""
    return B.most_active(latest(spark, folder))


def most_engaged(spark: SparkSession, folder: str) -> DataFrame:
    """Places 2 to 11 by messages per minute per 1,000 viewers."""
    return B.most_engaged(latest(spark, folder))


def most_spammed(spark: SparkSession, folder: str) -> DataFrame:
    """Places 2 to 11 by mean words per message."""
    return B.most_spammed(latest(spark, folder))


def leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """All four boards in one result."""
    return B.leaderboards(latest(spark, folder))


def boards_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each board as the JSON document the dashboard reads."""
    return B.boards_json(B.leaderboards(latest(spark, folder)))
