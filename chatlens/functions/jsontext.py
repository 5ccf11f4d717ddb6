"""Strict parsing of JSON text into a VARIANT column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON-text reader is lenient by default; these options make its
# syntax check strict JSON.
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}

# Variant type names of JSON numbers as reported by schema_of_variant.
NUMERIC_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"
INTEGRAL_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,0\))$"


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("\n,"), F.xxhash64(text).cast("string"), F.lit("]"))


def _strict_syntax(text: Column) -> Column:
    """Whether the text is one value of strict JSON; repeated member names are fine."""
    second = F.get(F.from_json(_wrapped(text), "array<string>", _STRICT_JSON), F.lit(1))
    return F.coalesce(second == F.xxhash64(text).cast("string"), F.lit(False))


def parse_wrapped(text: Column, members: str) -> Column:
    """The text parsed as ``[text\n,hash]`` into a VARIANT (null if that fails).

    The variant parser stops after the first complete value and ignores what
    follows.  In the wrapper, the text's own hash is the second element only
    if the text is one whole value: stray text, even with a bracket that
    closes the wrapper early, puts something else or nothing there.

    The parser also refuses objects with a member name twice, however deep.
    Only a repeat among the object's own members is a fault here.  Text with
    a repeat further down is read a second time, into ``members`` (the fields
    that the caller needs, as DDL); there the last of equal names counts.
    """
    names = F.json_object_keys(text)
    own_hash = F.try_parse_json(F.concat(F.lit('"'), F.xxhash64(text).cast("string"), F.lit('"')))
    record = F.to_variant_object(F.from_json(text, members, _STRICT_JSON))
    deep_repeat = _strict_syntax(text) & (F.size(names) == F.size(F.array_distinct(names)))
    return F.coalesce(F.try_parse_json(_wrapped(text)),
                      F.when(deep_repeat, F.to_variant_object(F.array(record, own_hash))))


def object_and_fault(wrapped: Column, text: Column) -> tuple[Column, Column, Column]:
    """``(doc, good, fault)`` from the parsed wrapper and the original text.

    ``doc`` is the object as a VARIANT, ``good`` tells that the text is one
    well-formed object.  ``fault`` is null for such text, else
    ``'invalid_json'``, ``'not_object'`` or ``'duplicate_key'`` (one of the
    object's own members twice).  ``good`` is cheap and compiles into generated code; the
    diagnosis in ``fault`` (strict text reader, key listing) only runs for
    rejected records, and is left out entirely by plans that only need
    ``good``.
    """
    own_hash = F.xxhash64(text).cast("string")
    single = F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == own_hash, F.lit(False))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    # The strict text reader accepts repeated member names: text that only
    # the parser rejects has a member twice.
    syntax_ok = _strict_syntax(text)
    # Text that parses as one JSON value is an object exactly when its first
    # character after JSON white space is "{": a cheap check on the text.
    is_object = text.rlike(r"^[ \t\n\r]*\{")
    parsed = wrapped.isNotNull()
    good = F.coalesce(parsed & single & is_object, F.lit(False))
    fault = (
        F.when(good, F.lit(None))
        .when(parsed & single, F.lit("not_object"))
        .when(parsed, F.lit("invalid_json"))
        .when(syntax_ok & F.json_object_keys(text).isNotNull(), F.lit("duplicate_key"))
        .when(syntax_ok, F.lit("not_object"))
        .otherwise(F.lit("invalid_json"))
        .cast("string")
    )
    return F.when(good, first), good, fault


def kind(v: Column) -> Column:
    """Variant type name: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<...>."""
    return F.schema_of_variant(v)


def member(doc: Column, path: str) -> Column:
    """The member at ``path`` as a VARIANT (SQL null when absent)."""
    return F.variant_get(doc, path, "variant")


def integral_member(doc: Column, path: str) -> Column:
    """The member as INT when it is a JSON integer within INT, else null."""
    v = member(doc, path)
    return F.when(kind(v).rlike(INTEGRAL_KIND), F.try_variant_get(v, "$", "int"))
