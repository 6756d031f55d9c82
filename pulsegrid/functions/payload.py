"""Metric message payloads: encoding to and decoding from JSON.

A payload is one flat JSON object with the fields ``timestamp``,
``server_id``, ``metric`` and ``value``.  Decoding parses the text once, as a
``map<string,string>``: the map is NULL exactly when the text is not a JSON
object, it tells an absent key from a JSON null, and numbers come back as
their text, so a quoted number and a bare number decode alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.parsing import col_of, parse_decimal

ENVELOPE_FIELDS = ("timestamp", "server_id", "metric", "value")


def json_string(c) -> Column:
    """A string as a JSON string literal (quoted and escaped); NULL as ``null``."""
    wrapped = F.to_json(F.struct(col_of(c).alias("s")))
    # (?s): the text may hold line terminators such as U+0085, which JSON leaves unescaped.
    literal = F.regexp_extract(wrapped, r'(?s)^[{]"s":(.*)[}]$', 1)
    # Control characters are escaped as \u00XX; write their hex digits in lower case.
    lowered = literal
    for code in (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F):
        lowered = F.replace(lowered, F.lit(f"\\u{code:04X}"), F.lit(f"\\u{code:04x}"))
    literal = F.when(F.instr(literal, "\\u00") > 0, lowered).otherwise(literal)
    # Most texts (times, server ids, metric names) need no escaping: quote them directly.
    plain = F.concat(F.lit('"'), col_of(c), F.lit('"'))
    specials = '"\\' + "".join(chr(i) for i in range(32))
    needs_escape = F.length(F.translate(col_of(c), specials, "")) != F.length(col_of(c))
    return (F.when(col_of(c).isNull(), F.lit("null"))
            .when(needs_escape, literal)
            .otherwise(plain))


def json_number(c) -> Column:
    """A double as the shortest round-trip decimal text, in the common JSON style.

    Plain digits for magnitudes from 1e-4 up to 1e16 (``90.0``, ``10000000.0``,
    ``0.00015``) and otherwise an exponent such as ``1e-05`` or ``1.5e+16``;
    NULL and NaN as ``null``.  This is the text most JSON writers give, so a
    payload is byte-identical to one written elsewhere for the same values.
    Every finite value gets the shortest digits that read back as the same
    double, as ``repr`` of a Python float does.
    """
    v = col_of(c).cast("double")
    java = v.cast("string")
    a = F.abs(v)
    plain_range = (a >= F.lit(1e-4)) & (a < F.lit(1e16))
    plain = F.regexp_replace(F.regexp_replace(v.cast("decimal(38,22)").cast("string"), "0+$", ""), "[.]$", ".0")
    # Exponent form: the fewest significant digits whose text reads back as the
    # same double (that is the shortest form); Java's %e already writes the
    # exponent as e-05 / e+16.
    candidates = [F.format_string(f"%.{p - 1}e", v) for p in range(1, 18)]
    sci = F.coalesce(*[F.when(c.cast("double") == v, c) for c in candidates])
    finite = (a < F.lit(float("inf")))
    # From 1e-3 up to 1e7 the JVM text is already plain and has the same digits.
    jvm_plain = (a >= F.lit(1e-3)) & (a < F.lit(1e7))
    text = (F.when(v.isNull() | F.isnan(v), F.lit("null"))
            .when(jvm_plain, java)
            .when(~finite, F.when(v > 0, F.lit("Infinity")).otherwise(F.lit("-Infinity")))
            .when(plain_range, plain)
            .when(v != 0, sci)
            .otherwise(java))
    return text


def encode_payload(timestamp, server_id, metric, value, plain_metric: bool = False) -> Column:
    """JSON text with the four envelope fields in order; NULL is written as null.

    Fields are separated by ``", "`` and keys by ``": "``, the layout of the
    messages already on the topics.  ``plain_metric=True`` skips the escape
    check for metric names known to be plain words.
    """
    metric_text = (F.concat(F.lit('"'), col_of(metric), F.lit('"')) if plain_metric
                   else json_string(metric))
    return F.concat(
        F.lit('{"timestamp": '), json_string(timestamp),
        F.lit(', "server_id": '), json_string(server_id),
        F.lit(', "metric": '), metric_text,
        F.lit(', "value": '), json_number(value),
        F.lit("}"),
    )


def value_number(fields) -> Column:
    """The value field when it is a JSON number or a string holding a decimal number."""
    return parse_decimal(col_of(fields).getItem("value"))


def decode_payloads(messages: DataFrame, value: str = "value", keep: Sequence[str | Column] = ()) -> DataFrame:
    """The payload fields of messages, next to the columns in ``keep``.

    Adds ``decoded`` (whether the text is one JSON object), ``event_time``,
    ``server_id``, ``metric``, ``has_metric_key`` (a JSON null counts) and
    ``value_num``.  The parsed object is a column of its own before its fields are
    read, so each text is parsed once however many fields follow.

    The parser stops after the first value, so the text is read as the only
    element of an array: anything else before the closing bracket is an error.
    """
    array = F.concat(F.lit("["), F.col(value).cast("string"), F.lit("]"))
    parsed = F.from_json(array, "array<map<string,string>>", {"allowSingleQuotes": "false"})
    read = messages.select(*keep, parsed.alias("_parsed"))
    kept = read.columns[:-1]
    # Filters on the fields don't move below an explode, where they would parse the text again.
    only = F.when(F.size("_parsed") == 1, F.col("_parsed")[0])
    read = read.select(*kept, F.explode(F.array(only)).alias("_fields"))
    fields = F.col("_fields")
    return read.select(
        *kept,
        fields.isNotNull().alias("decoded"),
        fields.getItem("timestamp").alias("event_time"),
        fields.getItem("server_id").alias("server_id"),
        fields.getItem("metric").alias("metric"),
        F.coalesce(F.map_contains_key(fields, F.lit("metric")), F.lit(False)).alias("has_metric_key"),
        value_number(fields).alias("value_num"),
    )
