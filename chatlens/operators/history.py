"""Queries over stored status history.

History holds one row per channel and window.  Retried batches may have
written a key ``(channel, date, time)`` more than once; the newest write,
the one with the greatest ``(window_end, batch_id)``, wins.  Reads filter on
``channel`` and ``date`` before resolving repeats so the predicates reach the
Parquet scan (and prune ``date`` partitions of a partitioned table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens import settings
from chatlens.functions.arith import MICROS
from chatlens.functions.scores import ieee_divide, metric_columns, words_per_message
from chatlens.functions.timekeys import date_key, point_timestamp, utc_day_number

KEY = ["channel", "date", "time"]
VALUE_COLUMNS = ["count", "viewers", "game", "messageLength", "window_end"]
METRICS = ("viewers", "activity", "engagement", "spam")
SPANS = ("10m", "1h", "day")


def resolve_history(rows: DataFrame) -> DataFrame:
    """One row per ``(channel, date, time)``: the greatest ``(window_end, batch_id)``.

    Without a ``batch_id`` column the greatest ``window_end`` wins.
    """
    has_batch = "batch_id" in rows.columns
    values = VALUE_COLUMNS + (["batch_id"] if has_batch else [])
    order = F.struct("window_end", "batch_id") if has_batch else F.col("window_end")
    return (rows.groupBy(*KEY)
            .agg(F.max_by(F.struct(*values), order).alias("r"))
            .select(*KEY, *[F.col(f"r.{c}").alias(c) for c in values]))


def channel_history(rows: DataFrame, channel: str, date: str) -> DataFrame:
    """One channel's rows for one ``yyyyMMdd`` day, by time; no ``game``.

    Matching is exact.  An unknown channel or date gives no rows.
    """
    picked = rows.where((F.col("channel") == F.lit(channel)) & (F.col("date") == F.lit(date)))
    return (resolve_history(picked)
            .select("date", "count", "time", "viewers", "messageLength")
            .orderBy("time"))


def broadcast_sessions(history: DataFrame, gap_s: int = 600) -> DataFrame:
    """One row per channel and session: a gap of more than ``gap_s`` seconds starts a new one.

    Sessions are first cut within each UTC day, then pieces that follow each
    other across midnight are joined.  So a task sorts the windows of one day
    or the pieces of one channel, never all its windows.  Messages are summed
    over the windows that adjoin, so that none counts three times.
    """
    end = F.unix_micros("window_end")
    day = Window.partitionBy("channel", "day").orderBy("window_end")
    cut = F.coalesce((end - F.lag(end).over(day) > gap_s * MICROS).cast("int"), F.lit(0))
    pieces = (history.withColumn("day", utc_day_number("window_end")).withColumn("cut", cut)
              .withColumn("piece", F.sum("cut").over(day))
              .groupBy("channel", "day", "piece", "game")
              .agg(F.min("window_end").alias("first"), F.max("window_end").alias("last"),
                   F.sum(F.when(_adjoining(), F.col("count")).otherwise(0)).alias("messages"), F.max("viewers").alias("viewers"),
                   F.max(F.struct("count", (-end).alias("early"))).alias("busiest")))
    spans = pieces.groupBy("channel", "day", "piece").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    channel = Window.partitionBy("channel").orderBy("day", "piece")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(channel))
    numbered = (spans.withColumn("new", F.coalesce((pause > gap_s * MICROS).cast("int"), F.lit(0)))
                .select("channel", "day", "piece", F.sum("new").over(channel).alias("session")))
    return (pieces.join(numbered, ["channel", "day", "piece"]).groupBy("channel", "session")
            .agg((F.min("first") - F.make_interval(secs=F.lit(settings.WINDOW_SIZE_S))).alias("started"), F.max("last").alias("ended"),
                 F.sum("messages").alias("messages"), F.max("viewers").alias("peak_viewers"), F.max("busiest").alias("busiest"),
                 F.count_distinct("game").alias("games"))
            .select("channel", "started", "ended", "messages", "peak_viewers", F.col("busiest.count").alias("busiest_count"),
                    F.timestamp_micros(-F.col("busiest.early")).alias("busiest_end"), "games"))


def _adjoining() -> Column:
    """Windows that end at whole multiples of their size: together they hold every message once."""
    return F.unix_micros("window_end") % (settings.WINDOW_SIZE_S * MICROS) == 0


def game_day_report(history: DataFrame) -> DataFrame:
    """Per day and game: channels, messages, viewer minutes, engagement and words per message.

    Rates are ratios of the day's sums, in doubles: a zero divisor gives
    +Infinity, or NaN if the dividend is zero too.
    """
    per_minute = 60 / settings.WINDOW_SIZE_S
    viewers = F.col("viewers").cast("double")
    return (history.where(_adjoining()).groupBy("date", "game")
            .agg(F.count_distinct("channel").alias("channels"), F.sum("count").alias("messages"),
                 F.sum("viewers").alias("viewers"), F.sum("messageLength").alias("words"))
            .select("date", "game", "channels", "messages", (viewers / per_minute).alias("viewer_minutes"),
                    ieee_divide(F.col("messages") * F.lit(per_minute), viewers / F.lit(1000.0)).alias("engagement"),
                    words_per_message("words", "messages").alias("spam")))


def channel_views_json(history: DataFrame) -> DataFrame:
    """One ``{channelName, channelViews: [...]}`` document per channel and day.

    A channel-day holds at most one row per slide (8,640 at 10 s), so the
    array built per group is bounded by the length of a day.
    """
    views = F.array_sort(F.collect_list(F.struct("time", "date", "count", "viewers", "messageLength")))
    docs = (history.groupBy("channel", "date").agg(views.alias("v"))
            .select("channel", "date",
                    F.to_json(F.struct(
                        F.col("channel").alias("channelName"),
                        F.transform("v", lambda r: F.struct(
                            r["date"].alias("date"), r["count"].alias("count"), r["time"].alias("time"),
                            r["viewers"].alias("viewers"), r["messageLength"].alias("messageLength"),
                        )).alias("channelViews"))).alias("doc")))
    return docs


def _points(history: DataFrame) -> DataFrame:
    return history.withColumn("ts", point_timestamp("date", "time"))


def metric_series(history: DataFrame, size_s: int = settings.WINDOW_SIZE_S,
                  metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """Four graph series per history row: ``channel, date, ts, metric, value``.

    Engagement and spam are not floored here, unlike the boards.
    """
    cols = metric_columns(size_s)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), cols[m].alias("value")) for m in metrics])
    return (_points(history)
            .select("channel", "date", "ts", F.explode(pairs).alias("p"))
            .select("channel", "date", "ts", "p.metric", "p.value"))


def span_start(newest: Column, span: Column | str) -> Column:
    """Earliest kept instant of a range ending at ``newest``; null keeps all."""
    s = F.col(span) if isinstance(span, str) else span
    expr = F.when(s == F.lit("day"), F.lit(None).cast("timestamp"))
    for name, ms in settings.SPANS_MS.items():
        expr = expr.when(s == F.lit(name), F.timestamp_millis(F.unix_millis(newest) - F.lit(ms)))
    return expr


def with_newest_point(history: DataFrame) -> DataFrame:
    """Adds ``ts`` and ``newest``, the greatest ``ts`` of the row's channel and day.

    The four metric series of a day share their points, so the newest point
    is found once per ``(channel, date)`` before the series are fanned out.
    """
    return _points(history).withColumn(
        "newest", F.max("ts").over(Window.partitionBy("channel", "date")))


def series_range(history: DataFrame, span: str = "10m",
                 size_s: int = settings.WINDOW_SIZE_S) -> DataFrame:
    """Metric series cut to the last ``span`` ('10m', '1h' or 'day') of each day."""
    if span not in SPANS:
        raise ValueError(f"span must be one of {SPANS}, not {span!r}")
    pts = with_newest_point(history)
    start = span_start(F.col("newest"), F.lit(span))
    kept = pts.where(start.isNull() | (F.col("ts") >= start)).drop("ts", "newest")
    return metric_series(kept, size_s)


def _normalized_requests(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", "channel",
        F.coalesce(F.col("date"), date_key("requested_at")).alias("date"),
        F.coalesce(F.col("metric"), F.lit("activity")).alias("metric"),
        F.coalesce(F.col("span"), F.lit("10m")).alias("span"),
    )


def _answerable(req: DataFrame) -> DataFrame:
    return req.where(F.col("channel").isNotNull()
                     & F.col("metric").isin(*METRICS) & F.col("span").isin(*SPANS))


def requested_days(requests: DataFrame) -> DataFrame:
    """Distinct ``(channel, date)`` of the answerable requests."""
    return _answerable(_normalized_requests(requests)).select("channel", "date").distinct()


def answer_history_requests(requests: DataFrame, history: DataFrame,
                            size_s: int = settings.WINDOW_SIZE_S) -> DataFrame:
    """Each request's series points: ``request_id, ts, value``.

    A null date means the UTC date of ``requested_at``, a null metric
    'activity', a null span '10m'.  Channel and date match exactly.  The
    requests join the history on ``(channel, date)``, and each request picks
    its own metric, so only requested channel-days are fanned out.
    """
    req = _answerable(_normalized_requests(requests))
    # Only requested channel-days are read on: the semi-join lets a
    # date-partitioned history prune dates, and the newest-point window then
    # runs over those days alone.
    pts = with_newest_point(history.join(requested_days(requests), ["channel", "date"], "left_semi"))
    cols = metric_columns(size_s)
    metric_value = F.when(F.col("metric") == "viewers", cols["viewers"])
    for m in METRICS[1:]:
        metric_value = metric_value.when(F.col("metric") == m, cols[m])
    joined = req.join(pts, ["channel", "date"], "inner")
    start = span_start(F.col("newest"), F.col("span"))
    return (joined.where(start.isNull() | (F.col("ts") >= start))
            .select("request_id", "ts", metric_value.alias("value")))


def unanswered_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Side output: requests that give no rows, with the reason."""
    req = _normalized_requests(requests)
    days = history.select("channel", "date").distinct()
    known = req.join(days.withColumn("known", F.lit(True)), ["channel", "date"], "left")
    reason = (F.when(F.col("channel").isNull(), "no_channel")
              .when(~F.col("metric").isin(*METRICS), "unknown_metric")
              .when(~F.col("span").isin(*SPANS), "unknown_span")
              .when(F.col("known").isNull(), "no_history"))
    return (known.select("request_id", "channel", "date", "metric", "span", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def channel_day_summary(history: DataFrame) -> DataFrame:
    """One row per channel and day: windows, first/last end, peaks, last game."""
    return (history.groupBy("channel", "date")
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.min("window_end").alias("first_end"),
                 F.max("window_end").alias("last_end"),
                 F.max("viewers").alias("peak_viewers"),
                 F.max("count").alias("peak_count"),
                 F.max_by("game", "time").alias("last_game")))
