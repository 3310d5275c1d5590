"""Strict JSON on Spark's VARIANT type.

The ingest must tell an absent key from a key holding JSON null, must reject
anything that is not exactly one strict JSON document, and must know each
value's JSON type. ``from_json`` cannot do any of that (absent and null both
come back null), so payloads are parsed once into a VARIANT and inspected with
``try_variant_get`` / ``schema_of_variant``. Everything stays a built-in
expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Decimal notation with an optional exponent; casts alone also take "NaN", "Infinity" and "1.5d".
NUMBER_TEXT = "^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$"
NUMBER_TYPE = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# ISO-8601 date with optional time, fraction and zone; groups: date, hour,
# minute, second, fraction, zone.
_ISO = (
    "^(\\d{4}-\\d{2}-\\d{2})(?:[T ](\\d{2}):(\\d{2})(?::(\\d{2})(\\.\\d+)?)?)?"
    "(Z|z|[+-]\\d{2}(?::?\\d{2})?)?$"
)
# The same with the time part required.
_ISO_DATE_TIME = (
    "^(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}):(\\d{2})(?::(\\d{2})(\\.\\d+)?)?"
    "(Z|z|[+-]\\d{2}(?::?\\d{2})?)?$"
)

# Full date-time with seconds and an explicit zone.
_ISO_WITH_ZONE = "^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:?\\d{2})$"

# Epoch seconds that map to years 1 to 9999.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300800


def enable_duplicate_keys(spark: SparkSession) -> None:
    """Let a repeated JSON key take its last value instead of failing the parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict(text: Column) -> tuple[Column, Column]:
    """(variant, ok): ``ok`` when ``text`` is exactly one strict JSON value.

    ``try_parse_json`` rejects NaN, Infinity and single quotes but ignores
    trailing text. The text is therefore parsed as the first of two array
    elements; the second is its own hash, which no text can contain. If the
    hash is not found there, the text closed the array or held another value.
    """
    token = F.md5(text.cast("binary"))
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), token, F.lit('"]')))
    second = F.try_variant_get(pair, "$[1]", "string")
    return F.try_variant_get(pair, "$[0]", "variant"), F.coalesce(second == token, F.lit(False))


def is_array_text(text: Column) -> Column:
    """Whether ``text`` is exactly one strict JSON array."""
    variant, ok = parse_strict(text)
    return ok & F.coalesce(json_type(variant).startswith("ARRAY"), F.lit(False))


def numeric_text(text: Column, type_name: str) -> Column:
    """A text in decimal notation as ``type_name``; else null."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast(type_name))


def field(variant: Column, key: str) -> Column:
    """The value under ``key`` as a variant: SQL null when absent, variant null for JSON null."""
    return F.try_variant_get(variant, f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("OBJECT"), F.lit(False))


def is_json_null(value: Column) -> Column:
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def is_number(value: Column) -> Column:
    return F.coalesce(json_type(value).rlike(NUMBER_TYPE), F.lit(False))


def is_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == F.lit("STRING"), F.lit(False))


def as_text(value: Column) -> Column:
    """A JSON scalar as text (strings unchanged); null for JSON null."""
    return F.try_variant_get(value, "$", "string")


def as_number(value: Column, type_name: str) -> Column:
    """A JSON number, or a string holding a number, as ``type_name``; else null."""
    return F.when(is_number(value), F.try_variant_get(value, "$", type_name)).when(
        is_string(value), numeric_text(as_text(value), type_name)
    )


def iso_timestamp(text: Column, require_time: bool = False) -> Column:
    """An ISO-8601 date-time text as a timestamp, converted to UTC; else null.

    A missing zone means UTC, whatever the session time zone is; a missing
    time means midnight. The text is rebuilt in one canonical form with an
    explicit offset before the cast, so the result never depends on the
    session settings.
    """
    pattern = _ISO_DATE_TIME if require_time else _ISO

    def group(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    def or_default(c: Column, default: str) -> Column:
        return F.when(c == F.lit(""), F.lit(default)).otherwise(c)

    zone = group(6)
    offset = (
        F.when(zone.isin("", "Z", "z"), F.lit("+00:00"))
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    canonical = F.concat(
        group(1),
        F.lit("T"),
        or_default(group(2), "00"),
        F.lit(":"),
        or_default(group(3), "00"),
        F.lit(":"),
        or_default(group(4), "00"),
        group(5),
        offset,
    )
    # Fast path: a full date-time with an explicit zone casts as it is, and
    # an explicit offset makes the cast independent of the session zone.
    return F.when(text.rlike(_ISO_WITH_ZONE), text.try_cast("timestamp")).when(
        text.rlike(pattern), canonical.try_cast("timestamp")
    )


def epoch_timestamp(seconds: Column) -> Column:
    """Epoch seconds (exact decimal) rounded half-even to microseconds; null when out of range."""
    in_range = (seconds >= F.lit(MIN_EPOCH_SECONDS)) & (seconds < F.lit(MAX_EPOCH_SECONDS))
    micros = F.bround(seconds * F.lit(1_000_000), 0).cast("long")
    return F.when(in_range, F.timestamp_micros(micros))
