"""The column rules as named SQL functions, for callers who write Spark SQL text.

``register_sql_functions(spark)`` creates session-scoped SQL functions whose
bodies are plain Spark SQL expressions, so they are inlined into the plan
like any built-in expression (no Python worker is involved):

* ``round_half_up(x DOUBLE)`` - half-up to 0.01 on the exact binary value
* ``round_half_up_cents(x DOUBLE)`` - the same, as whole hundredths (BIGINT)
* ``parse_decimal(s STRING)`` - trimmed text as a finite decimal, else NULL
* ``parse_epoch_second(s STRING)`` - exact ``yyyy-MM-dd HH:mm:ss`` UTC text as epoch seconds
* ``clock_label(t BIGINT)`` - epoch seconds as a UTC ``HH:mm:ss`` label
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_FRACTION_N = "CAST((abs(x) - floor(abs(x))) * 1152921504606846976.0 AS BIGINT)"
_CENTS = (f"floor(abs(x)) * 100 + shiftright(shiftright({_FRACTION_N}, 30) * 100 + 536870912"
          f" + shiftright(({_FRACTION_N} & 1073741823) * 100, 30), 30)")
_WHITE = "concat(' ', char(9), char(10), char(11), char(12), char(13))"
_DECIMAL = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"

DEFINITIONS = {
    "round_half_up_cents": (
        "x DOUBLE", "BIGINT",
        f"CASE WHEN abs(x) < 1e15 THEN (CASE WHEN x < 0 THEN -1 ELSE 1 END) * ({_CENTS}) END"),
    "round_half_up": (
        "x DOUBLE", "DOUBLE",
        f"CASE WHEN abs(x) < 70368744177664 THEN CAST((CASE WHEN x < 0 THEN -1 ELSE 1 END) * ({_CENTS}) AS DOUBLE) / 100"
        " WHEN abs(x) < CAST('Infinity' AS DOUBLE) THEN x END"),
    "parse_decimal": (
        "s STRING", "DOUBLE",
        f"CASE WHEN btrim(s, {_WHITE}) RLIKE {_DECIMAL}"
        f" AND abs(try_cast(btrim(s, {_WHITE}) AS DOUBLE)) < CAST('Infinity' AS DOUBLE)"
        f" THEN try_cast(btrim(s, {_WHITE}) AS DOUBLE) END"),
    "parse_epoch_second": (
        "s STRING", "BIGINT",
        "unix_seconds(try_to_timestamp(concat(s, ' +0000'), 'yyyy-MM-dd HH:mm:ss Z'))"),
    "clock_label": (
        "t BIGINT", "STRING",
        "CASE WHEN t IS NOT NULL THEN concat_ws(':', lpad(CAST(floor(pmod(t, 86400) / 3600) AS STRING), 2, '0'),"
        " lpad(CAST(floor(pmod(pmod(t, 86400), 3600) / 60) AS STRING), 2, '0'),"
        " lpad(CAST(pmod(t, 60) AS STRING), 2, '0')) END"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions in ``spark``; returns their names."""
    for name, (params, returns, body) in DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(DEFINITIONS)
