"""Decoding of the chat-envelope topic.

An envelope is a JSON object ``{Time, Channel, User, Message, Viewers, Game,
Delay}``.  The consumer keeps four typed fields.  Decoding is strictly typed:
``Channel``, ``Game`` and ``Message`` must be JSON strings; ``Viewers`` a JSON
number (truncated toward zero) or a string of an optional sign and decimal
digits, within INT.  If any of the four fails the whole record becomes the
sentinel ``('Error', 0, 'Error', '')``, which is then counted and ranked like
any channel.  Text that is not one JSON object (bad syntax, trailing text, a
non-object, one of its members twice) cannot be decoded at all; it goes to a
quarantine output with its raw text.

Everything runs as built-in expressions: one variant parse per record, then
typed path lookups.  No Python code runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens import settings
from chatlens.functions.jsontext import NUMERIC_KIND, kind, member, object_and_fault, parse_wrapped
from chatlens.functions.timekeys import parse_iso_utc

# Envelope members the consumer reads.
_MEMBERS = ("Channel", "Viewers", "Game", "Message", "Time")
_FIELDS = ", ".join(f"{m} VARIANT" for m in _MEMBERS)


def parse_envelope_text(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``__doc``, ``__good`` and ``reason``.

    ``__doc`` is the parsed wrapper ``[record, 0]`` (a VARIANT); members are
    read from it with ``$[0].<name>`` paths, so the record itself is never
    copied out.

    ``__good`` is true for one well-formed object; ``reason`` is null then,
    else ``'invalid_json'``, ``'not_object'`` or ``'duplicate_key'``.  The
    parse runs inside a one-row ``inline``: a filter on the result stays
    above it instead of being pushed below with the parse copied into it, so
    each record is parsed once.  Decoding filters on ``__good`` only, so its
    plan never evaluates the diagnosis in ``reason``.
    """
    wrapped = F.inline(F.array(F.struct(parse_wrapped(F.col(value_col), _FIELDS).alias("__wrapped"))))
    _, good, fault = object_and_fault(F.col("__wrapped"), F.col(value_col))
    return (df.select("*", wrapped)
            .select(*df.columns, F.col("__wrapped").alias("__doc"), good.alias("__good"),
                    fault.alias("reason")))


def decode_fields(df: DataFrame, arrival_col: str = "arrival_ts") -> DataFrame:
    """Typed fields of parsed envelopes (``__doc``), sentinel on any failure.

    Layered projections: each member is looked up once, its JSON type and
    typed values are taken once, and only then combined, so no lookup is
    repeated inside conditional branches.
    """
    keep = list(df.columns)
    doc = F.col("__doc")
    members = df.select(*keep, *[member(doc, f"$[0].{m}").alias(f"__v_{m}") for m in _MEMBERS])
    typed = members.select(
        *keep,
        *[kind(F.col(f"__v_{m}")).alias(f"__k_{m}") for m in _MEMBERS],
        *[F.try_variant_get(F.col(f"__v_{m}"), "$", "string").alias(f"__s_{m}") for m in _MEMBERS],
        F.try_variant_get(F.col("__v_Viewers"), "$", "int").alias("__i_Viewers"),
    )

    def is_string(m: str):
        return F.coalesce(F.col(f"__k_{m}") == F.lit("STRING"), F.lit(False))

    # Viewers: a JSON number truncated toward zero, or a string of an
    # optional sign and decimal digits; within INT.  Booleans cast to 1 by the
    # variant functions, so the JSON type is checked first.
    viewers = (F.when(F.col("__k_Viewers").rlike(NUMERIC_KIND), F.col("__i_Viewers"))
               .when((F.col("__k_Viewers") == F.lit("STRING"))
                     & F.col("__s_Viewers").rlike(r"^[+-]?[0-9]+\z"), F.col("__i_Viewers")))
    checked = typed.select(
        *keep,
        F.col("__s_Channel"), F.col("__s_Game"), F.col("__s_Message"), viewers.alias("__viewers"),
        (is_string("Channel") & is_string("Game") & is_string("Message") & viewers.isNotNull())
        .alias("decoded"),
        F.coalesce(F.when(is_string("Time"), parse_iso_utc(F.col("__s_Time"))), F.col(arrival_col))
        .alias("ts"),
    )
    ok = F.col("decoded")
    return checked.select(
        *keep,
        "ts",
        F.when(ok, F.col("__s_Channel")).otherwise(F.lit(settings.ERROR_CHANNEL)).alias("channel"),
        F.when(ok, F.col("__viewers")).otherwise(F.lit(settings.ERROR_VIEWERS)).cast("int").alias("viewers"),
        F.when(ok, F.col("__s_Game")).otherwise(F.lit(settings.ERROR_GAME)).alias("game"),
        F.when(ok, F.col("__s_Message")).otherwise(F.lit(settings.ERROR_MESSAGE)).alias("message"),
        "decoded",
    )


def decode_envelopes(envelopes: DataFrame, on_error: str = "sentinel") -> DataFrame:
    """Envelopes -> ``seq, ts, channel, viewers, game, message, decoded``.

    One row per envelope that is a single JSON object; repeated deliveries
    each give a row.  ``on_error="drop"`` leaves out records whose fields are
    missing or mistyped instead of counting them under ``'Error'`` (and then
    has no ``decoded`` column).
    """
    parsed = parse_envelope_text(envelopes).where(F.col("__good")).drop("reason", "__good")
    out = decode_fields(parsed).select("seq", "ts", "channel", "viewers", "game", "message", "decoded")
    if on_error == "drop":
        return out.where("decoded").drop("decoded")
    if on_error != "sentinel":
        raise ValueError(f"on_error must be 'sentinel' or 'drop', not {on_error!r}")
    return out


def rejected_envelopes(envelopes: DataFrame) -> DataFrame:
    """Quarantine: envelopes that are not one JSON object, raw text kept."""
    return (parse_envelope_text(envelopes)
            .where(~F.col("__good"))
            .select("seq", "slot", "slot_offset", "arrival_ts", "value", "reason"))


def split_envelopes(envelopes: DataFrame) -> DataFrame:
    """Parse once for both outputs: decoded columns plus ``reason``.

    Rows with a null ``reason`` are decoded records; the others are the
    quarantine.  Jobs that need both outputs persist this frame so each
    record is parsed a single time.
    """
    parsed = parse_envelope_text(envelopes)
    return decode_fields(parsed).drop("__doc", "__good")


def duplicate_deliveries(envelopes: DataFrame) -> DataFrame:
    """Values delivered two or more times, compared as exact text.

    Grouped by the text itself; partial aggregation before the shuffle keeps
    one row per distinct value and map task.
    """
    return (envelopes.groupBy("value")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("seq").alias("first_seq"),
                 F.min("arrival_ts").alias("first_arrival"),
                 F.max("arrival_ts").alias("last_arrival"))
            .where(F.col("deliveries") >= 2))


def late_envelopes(envelopes: DataFrame, delay_s: int = settings.WATERMARK_DELAY_S) -> DataFrame:
    """Decoded records whose own time lags their arrival by more than ``delay_s``."""
    parsed = parse_envelope_text(envelopes).where(F.col("__good")).drop("reason", "__good")
    dec = decode_fields(parsed)
    lag_ms = F.expr("(unix_micros(arrival_ts) - unix_micros(ts)) div 1000")
    return (dec.where(F.col("ts") < F.col("arrival_ts") - F.expr(f"INTERVAL {int(delay_s)} SECONDS"))
            .select("seq", "channel", "ts", "arrival_ts", lag_ms.alias("lag_ms")))
