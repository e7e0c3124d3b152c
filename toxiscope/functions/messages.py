"""JSON message expressions: decode, classify and encode topic messages.

A message is a flat JSON object ``{"ID", "text", "sentiment", "timestamp"}``.
Values are parsed once into Spark's VARIANT type (``try_parse_json``), whose
per-field type tags tell a JSON integer from a string of digits; everything
stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message keys, spelt exactly as the topic carries them.
MESSAGE_KEYS = ("ID", "text", "sentiment", "timestamp")
# Send-time layout inside messages: UTC wall clock, whole seconds, no zone.
SEND_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SEND_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(value: Column) -> Column:
    """VARIANT of the value, NULL when it is NULL or not one valid JSON value.

    The parser stops after the first value; only a value with nothing behind it
    is also valid as an object's field and as an array's single element.
    """
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}")))
    as_element = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    alone = as_field.isNotNull() & (F.size(F.try_variant_get(as_element, "$", "array<variant>")) == 1)
    return F.when(alone, F.try_parse_json(value))


def field(v: Column, key: str) -> Column:
    """The VARIANT at ``key`` (NULL when absent)."""
    return F.variant_get(v, f"$.{key}", "variant")


def field_type(v: Column, key: str) -> Column:
    """Type tag of a field: BIGINT, STRING, VOID (JSON null), DECIMAL(...), ...; NULL when absent."""
    return F.schema_of_variant(field(v, key))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def _is_int(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES)


def _string(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "string")


def integer_or_digits(v: Column, key: str, dtype: str = "bigint") -> Column:
    """A JSON integer, or a JSON string of decimal digits read as a number; else NULL."""
    t = field_type(v, key)
    s = _string(v, key)
    return (F.when(_is_int(t), F.try_variant_get(v, f"$.{key}", dtype))
            .when((t == "STRING") & s.rlike(r"^[0-9]+\z"), s.try_cast(dtype)))


def text_field(v: Column) -> Column:
    """``text`` when it is a JSON string (escapes decoded), else NULL."""
    return F.when(field_type(v, "text") == "STRING", _string(v, "text"))


def send_time(v: Column) -> Column:
    """The payload send time when it is a ``yyyy-MM-dd HH:mm:ss`` string of a real instant (UTC)."""
    s = _string(v, "timestamp")
    ok = (field_type(v, "timestamp") == "STRING") & s.rlike(SEND_TIME_PATTERN)
    return F.when(ok, F.try_to_timestamp(s, F.lit(SEND_TIME_FORMAT)))


def _long_integer_id(value: Column, v: Column) -> Column:
    """The digits of an integer ID beyond 64 bits, else NULL; its VARIANT type is that of a fraction."""
    digits = F.get_json_object(value, "$.ID")
    return F.when(field_type(v, "ID").rlike("^(DECIMAL|DOUBLE)") & digits.rlike(r"^-?[0-9]+\z"), digits)


def id_text(value: Column, v: Column) -> Column:
    """The ID as the predictions table stores it: digits of an integer, a string as is, else ''."""
    t, digits = field_type(v, "ID"), _long_integer_id(value, v)
    return (F.when(_is_int(t), F.variant_get(v, "$.ID", "bigint").cast("string"))
            .when(digits.isNotNull(), digits)
            .when(t == "STRING", _string(v, "ID"))
            .otherwise(F.lit("")))


def first_problem(value: Column, v: Column) -> Column:
    """The first schema problem of a message, or NULL when it has none."""
    keys = F.json_object_keys(value)
    known = F.array(*[F.lit(k) for k in MESSAGE_KEYS])
    id_t, s_t = field_type(v, "ID"), field_type(v, "sentiment")
    text_t = field_type(v, "text")
    sentiment_ok = _is_int(s_t) & F.try_variant_get(v, "$.sentiment", "bigint").isin(0, 1)
    return (F.when(value.isNull() | (value == F.lit("")), F.lit("no_value"))
            .when(~is_object(v), F.lit("malformed"))
            .when(F.coalesce(text_t != "STRING", F.lit(True)), F.lit("no_text"))
            .when(id_t.isNull(), F.lit("no_id"))
            .when(~(_is_int(id_t) | (id_t == "VOID") | _long_integer_id(value, v).isNotNull()), F.lit("bad_id"))
            .when(~F.coalesce(sentiment_ok, F.lit(False)), F.lit("bad_sentiment"))
            .when(send_time(v).isNull(), F.lit("bad_timestamp"))
            .when(F.size(F.array_except(keys, known)) > 0, F.lit("unknown_field")))


def encode(id_col: Column, text: Column, sentiment: Column, sent_at_text: Column) -> Column:
    """A four-field JSON message; NULL fields are written as null, never left out."""
    return F.to_json(F.struct(id_col.cast("long").alias("ID"), text.alias("text"),
                              sentiment.cast("int").alias("sentiment"), sent_at_text.alias("timestamp")),
                     {"ignoreNullFields": "false"})


def format_send_time(ts: Column) -> Column:
    """Send time as ``yyyy-MM-dd HH:mm:ss`` (session time zone, UTC in these jobs)."""
    return F.date_format(ts, SEND_TIME_FORMAT)
