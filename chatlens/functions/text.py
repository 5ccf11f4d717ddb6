"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's "\\s" (and Spark's, which uses java.util.regex) matches exactly the
# six white-space characters space, tab, line feed, vertical tab, form feed
# and carriage return; a no-break space is an ordinary character.
_WORD = r"\S+"
_LEADING_WHITE_THEN_WORD = r"^\s+\S"


def word_count(message: Column | str) -> Column:
    """Words of a message as the Java call ``message.split("\\\\s+").length``.

    ``split`` drops trailing empty tokens but keeps a leading one, so the
    count is the number of maximal non-white runs, plus one when the message
    is empty or starts with white space that a word follows.  Examples:
    ``''`` -> 1, ``' '`` -> 0, ``'a b '`` -> 2, ``' a b'`` -> 3.  Null stays
    null.  Runs on the JVM (two regex scans), no Python per row.
    """
    m = F.col(message) if isinstance(message, str) else message
    lead = F.when((m == F.lit("")) | m.rlike(_LEADING_WHITE_THEN_WORD), 1).otherwise(0)
    return (F.regexp_count(m, F.lit(_WORD)) + lead).cast("int")


def channel_from_target(target: Column | str) -> Column:
    """Chat room target without its first character, whatever it is.

    ``'#abc'`` -> ``'abc'``; an empty or one-character target gives ``''``.
    """
    t = F.col(target) if isinstance(target, str) else target
    return F.substring(t, 2, 2_147_483_647)
