"""The parsing and rounding rules written as DuckDB SQL text.

The reference SQL of the queries (used by the tests to check the Spark jobs
with an independent engine) is built from these fragments, so that both
engines apply the same rules: exact time layout, finite decimals, half-up
rounding of the exact binary value and UTC clock labels.
"""

from __future__ import annotations


def sql_trim(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def sql_decimal(expr: str) -> str:
    """Trimmed text read as a finite decimal, else NULL."""
    t = sql_trim(expr)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(try_cast({t} AS DOUBLE)) THEN try_cast({t} AS DOUBLE) END)")


def sql_second(expr: str) -> str:
    """Text read exactly as yyyy-MM-dd HH:mm:ss (UTC) as epoch seconds, else NULL."""
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN epoch_us(try_strptime({expr}, '%Y-%m-%d %H:%M:%S')) // 1000000 END)")


def sql_cents(expr: str) -> str:
    """Exact half-up rounding of a double to hundredths, as an integer."""
    a = f"abs(({expr})::DOUBLE)"
    n = f"((({a}) - floor({a})) * 1152921504606846976.0)::HUGEINT"
    c = f"(floor({a})::HUGEINT * 100 + ({n} * 100 + 576460752303423488) // 1152921504606846976)"
    return f"(CASE WHEN ({expr}) < 0 THEN -{c} ELSE {c} END)"


def sql_round_exact(expr: str) -> str:
    return f"(({sql_cents(expr)})::DOUBLE / 100.0)"


def sql_round_display(expr: str) -> str:
    """Half-up rounding of the shortest decimal form of a double."""
    return f"(round(({expr})::VARCHAR::DECIMAL(38,12), 2)::DOUBLE)"


def sql_clock(expr: str) -> str:
    """Epoch seconds as a UTC HH:mm:ss label."""
    return f"strftime(make_timestamp(({expr})::BIGINT * 1000000), '%H:%M:%S')"


def sql_ts(expr: str) -> str:
    """Epoch seconds as a TIMESTAMP."""
    return f"make_timestamp(({expr})::BIGINT * 1000000)"


def sql_single(expr: str) -> str:
    """Parsed decimal narrowed to single precision and widened back."""
    return f"({sql_decimal(expr)})::FLOAT"
