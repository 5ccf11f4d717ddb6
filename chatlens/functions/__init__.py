"""Column expressions shared by the operators.  All run inside the JVM."""

from chatlens.functions.scores import (
    activity_score,
    engagement_rate,
    engagement_score,
    ieee_divide,
    metric_columns,
    score_columns,
    spam_score,
    viewer_score,
    words_per_message,
)
from chatlens.functions.text import channel_from_target, word_count
from chatlens.functions.timekeys import (
    date_key,
    day_offset,
    iso_utc_millis,
    key_midnight_millis,
    millis_of_day,
    parse_iso_utc,
    point_timestamp,
    utc_day_number,
)

__all__ = [
    "activity_score", "engagement_rate", "engagement_score", "ieee_divide",
    "metric_columns", "score_columns", "spam_score", "viewer_score",
    "words_per_message", "channel_from_target", "word_count", "date_key",
    "day_offset", "iso_utc_millis", "key_midnight_millis", "millis_of_day",
    "parse_iso_utc", "point_timestamp", "utc_day_number",
]
