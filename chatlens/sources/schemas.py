"""Explicit schemas of the input tables and of the tables the jobs write.

Reading with these schemas avoids schema inference, keeps ``date`` keys as
text (partition inference would turn ``20260314`` into an integer) and makes
the streaming sources usable, since a file stream needs a schema up front.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CHAT_LINES = _s(("seq", LongType()), ("ts", TimestampType()), ("sender", StringType()),
                ("target", StringType()), ("message", StringType()))

CHAT_ENVELOPES = _s(("seq", LongType()), ("slot", IntegerType()), ("slot_offset", LongType()),
                    ("arrival_ts", TimestampType()), ("value", StringType()))

DIRECTORY_PAGES = _s(("poll_id", LongType()), ("poll_ts", TimestampType()),
                     ("page_offset", IntegerType()), ("fetched_at", TimestampType()),
                     ("body", StringType()))

STATUS = _s(("channel", StringType()), ("date", StringType()), ("time", LongType()),
            ("count", LongType()), ("viewers", IntegerType()), ("game", StringType()),
            ("messageLength", LongType()), ("window_end", TimestampType()))

STATUS_ARCHIVE = _s(("batch_id", LongType()), *[(f.name, f.dataType) for f in STATUS.fields])

HISTORY_REQUESTS = _s(("request_id", LongType()), ("requested_at", TimestampType()),
                      ("channel", StringType()), ("date", StringType()), ("metric", StringType()),
                      ("span", StringType()))

BOARD_RESETS = _s(("reset_id", LongType()), ("reset_ts", TimestampType()), ("source", StringType()))

DECODED = _s(("seq", LongType()), ("ts", TimestampType()), ("channel", StringType()),
             ("viewers", IntegerType()), ("game", StringType()), ("message", StringType()),
             ("decoded", BooleanType()))

REJECTED_ENVELOPES = _s(("seq", LongType()), ("slot", IntegerType()), ("slot_offset", LongType()),
                        ("arrival_ts", TimestampType()), ("value", StringType()),
                        ("reason", StringType()))

SCORES = _s(("channel", StringType()), ("window_end", TimestampType()),
            ("viewer_score", DoubleType()), ("activity_score", DoubleType()),
            ("engagement_score", DoubleType()), ("spam_score", DoubleType()))

ROSTER = _s(("channel", StringType()), ("valid_from", TimestampType()), ("valid_to", TimestampType()),
            ("viewers", IntegerType()), ("game", StringType()), ("delay", IntegerType()),
            ("poll_id", LongType()))

ENVELOPE_OUT = _s(("seq", LongType()), ("value", StringType()))

TABLE_SCHEMAS = {
    "chat_lines": CHAT_LINES,
    "chat_envelopes": CHAT_ENVELOPES,
    "directory_pages": DIRECTORY_PAGES,
    "status_archive": STATUS_ARCHIVE,
    "history_requests": HISTORY_REQUESTS,
    "board_resets": BOARD_RESETS,
}

HISTORY = _s(*[(f.name, f.dataType) for f in STATUS.fields], ("batch_id", LongType()))

MERGED_HISTORY = _s(*[(f.name, f.dataType) for f in STATUS.fields], ("source", StringType()))

BOARD = _s(("board", StringType()), ("rank", IntegerType()), ("name", StringType()),
           ("value", DoubleType()))

# Directory pages after parsing: per page its fault and typed listings.
PAGE_LISTINGS = _s(("poll_id", LongType()), ("poll_ts", TimestampType()),
                   ("page_offset", IntegerType()), ("entries", IntegerType()), ("fault", StringType()),
                   ("listings", ArrayType(_s(("idx", IntegerType()), ("channel", StringType()),
                                             ("viewers", IntegerType()), ("game", StringType()),
                                             ("delay", IntegerType()), ("good", BooleanType())))))

POLLS = _s(("poll_id", LongType()), ("poll_ts", TimestampType()), ("valid", BooleanType()),
           ("poll_no", IntegerType()), ("epoch", IntegerType()), ("sweep", BooleanType()))

POLLS_TABLE = _s(("poll_id", LongType()), ("poll_ts", TimestampType()), ("pages", IntegerType()),
                 ("entries", IntegerType()), ("valid", BooleanType()), ("poll_no", IntegerType()),
                 ("epoch", IntegerType()), ("sweep", BooleanType()))

SNAPSHOTS = _s(("poll_id", LongType()), ("poll_ts", TimestampType()), ("poll_no", IntegerType()),
               ("position", IntegerType()), ("channel", StringType()), ("viewers", IntegerType()),
               ("game", StringType()), ("delay", IntegerType()))

ROSTER_STATES = _s(("poll_id", LongType()), ("poll_no", IntegerType()), ("channel", StringType()),
                   ("viewers", IntegerType()), ("game", StringType()), ("delay", IntegerType()),
                   ("listed_now", BooleanType()))

UNANSWERED = _s(("request_id", LongType()), ("channel", StringType()), ("date", StringType()),
                ("metric", StringType()), ("span", StringType()), ("reason", StringType()))

# Envelopes after one parse, as the consumer job stores them.
CONSUMER_RECORDS = _s(("seq", LongType()), ("slot", IntegerType()), ("slot_offset", LongType()),
                      ("arrival_ts", TimestampType()), ("value", StringType()), ("reason", StringType()),
                      ("ts", TimestampType()), ("channel", StringType()), ("viewers", IntegerType()),
                      ("game", StringType()), ("message", StringType()), ("decoded", BooleanType()),
                      ("batch_id", LongType()), ("kind", StringType()))

# Messages of one batch folded per channel and pane; they add up to channel status.
PANES = _s(("channel", StringType()), ("pane", LongType()), ("count", LongType()), ("messageLength", LongType()),
           ("last", _s(("ts", TimestampType()), ("seq", LongType()), ("viewers", IntegerType()), ("game", StringType()))),
           ("date", StringType()), ("batch_id", LongType()))

# Records of a text topic, and their messages folded into panes; ``seq`` is text.
TEXT_RECORDS = _s(("seq", StringType()), ("value", StringType()), ("reason", StringType()), ("ts", TimestampType()),
                  ("channel", StringType()), ("viewers", IntegerType()), ("game", StringType()), ("message", StringType()),
                  ("kind", StringType()), ("batch_id", LongType()))
TEXT_PANES = _s(*[(f.name, f.dataType) for f in PANES.fields if f.name != "last"],
                ("last", _s(("ts", TimestampType()), ("seq", StringType()), ("viewers", IntegerType()), ("game", StringType()))))

# Scores of the windows that are, or once were, a channel's latest between two board resets.
PERIOD_SCORES = _s(*[(f.name, f.dataType) for f in SCORES.fields], ("date", StringType()), ("batch_id", LongType()))
PERIOD_BOARDS = _s(("period", IntegerType()), *[(f.name, f.dataType) for f in BOARD.fields], ("reset_id", LongType()))
STORED_RESETS = _s(*[(f.name, f.dataType) for f in BOARD_RESETS.fields], ("date", StringType()), ("batch_id", LongType()))

# What a directory poll did to the roster.
ROSTER_CHANGES = _s(("poll_id", LongType()), ("poll_no", IntegerType()), ("poll_ts", TimestampType()), ("channel", StringType()),
                    ("change", StringType()), ("viewers", IntegerType()), ("game", StringType()), ("delay", IntegerType()))
STORED_CHANGES = _s(*[(f.name, f.dataType) for f in ROSTER_CHANGES.fields], ("poll_day", StringType()), ("batch_id", LongType()))

# Chat lines as the live producer stores them, by hour of arrival and batch.
_STORED_BY = [("hour", StringType()), ("batch_id", LongType())]
WAITING_LINES = _s(*[(f.name, f.dataType) for f in CHAT_LINES.fields], *_STORED_BY)
ENRICHED_LINES = _s(("seq", LongType()), ("ts", TimestampType()), ("channel", StringType()), ("sender", StringType()),
                    ("message", StringType()), ("viewers", IntegerType()), ("game", StringType()), ("delay", IntegerType()), *_STORED_BY)
DROPPED_LINES = _s(("seq", LongType()), ("ts", TimestampType()), ("target", StringType()), ("channel", StringType()),
                   ("reason", StringType()), *_STORED_BY)

# Parsed directory pages as the roster stream stores them.
STORED_PAGE_LISTINGS = StructType(PAGE_LISTINGS.fields + [StructField("poll_day", StringType(), True),
                                                          StructField("batch_id", LongType(), True)])
