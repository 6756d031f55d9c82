"""Sliding time windows over epoch seconds.

A window is the half-open range ``[start, start + size)``; starts are spaced
``slide`` seconds apart from an origin.  Instead of a range join between
samples and a window list (a nested-loop join), every sample computes the
starts of the windows that hold it (at most ``ceil(size / slide)``) and is
exploded into them, so the aggregation that follows is a plain hash
aggregate on (server, window start).

Window lists (spines) and the dense server x window grid are built from a
one-row frame of bounds, which is the only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.parsing import col_of, floor_to

# Windows generated per chunk when building a grid, so that a very long time
# range is produced by many tasks instead of one.
GRID_CHUNK_WINDOWS = 8640


def _long(v) -> Column:
    if isinstance(v, Column):
        return v.cast("long")
    return F.lit(v).cast("long")


def covering_starts(t, size: int, slide: int, origin=0, first=None, last=None) -> Column:
    """Array of window starts ``s = origin + slide*k`` with ``s <= t < s + size``.

    ``first`` and ``last`` (columns or numbers) clip the starts to a window
    list; both must lie on the grid of ``origin``.  NULL ``t`` gives NULL.
    """
    t = col_of(t).cast("long")
    origin = _long(origin)
    top = t - F.pmod(t - origin, F.lit(slide).cast("long"))
    low_edge = t - F.lit(size)
    bottom = low_edge - F.pmod(low_edge - origin, F.lit(slide).cast("long")) + F.lit(slide)
    # greatest/least skip NULLs, so a NULL time or a NULL clip bound is tested explicitly:
    # a missing bound means an empty window list.
    ok = t.isNotNull()
    if first is not None:
        bottom = F.greatest(bottom, _long(first))
        ok = ok & _long(first).isNotNull()
    if last is not None:
        top = F.least(top, _long(last))
        ok = ok & _long(last).isNotNull()
    return F.when(ok & (bottom <= top), F.sequence(bottom, top, F.lit(slide).cast("long")))


def explode_windows(df: DataFrame, t: str, size: int, slide: int, origin=0,
                    first=None, last=None, keep: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` repeated once per window holding ``t``, with win_start and win_end."""
    keep = keep if keep is not None else [c for c in df.columns]
    starts = covering_starts(t, size, slide, origin, first, last)
    out = df.select(*keep, F.explode(starts).alias("win_start"))
    return out.withColumn("win_end", F.col("win_start") + F.lit(size).cast("long"))


def second_bounds(df: DataFrame, t: str = "second") -> DataFrame:
    """One row: lo and hi, the least and greatest non-NULL second (NULL when none)."""
    return df.agg(F.min(t).alias("lo"), F.max(t).alias("hi"))


def first_sample_last_start(lo, hi, slide: int) -> Column:
    """Last start ``lo + slide*k`` strictly below ``hi``; NULL when there is none."""
    lo, hi = col_of(lo), col_of(hi)
    steps = F.floor((hi - lo - F.lit(1)) / F.lit(slide))
    return F.when(hi > lo, lo + steps * F.lit(slide))


def first_sample_spine(bounds: DataFrame, size: int, slide: int) -> DataFrame:
    """Starts lo, lo+slide, ... below hi (no leading partial windows)."""
    last = first_sample_last_start("lo", "hi", slide)
    frame = bounds.select(F.col("lo").alias("a_lo"), F.coalesce(last, F.col("lo") - F.lit(1)).alias("a_hi"))
    starts = _chunked_starts(frame, slide, with_keys=[])
    return starts.select("win_start", (F.col("win_start") + F.lit(size).cast("long")).alias("win_end"))


def aligned_bounds(bounds: DataFrame, slide: int) -> DataFrame:
    """Bounds floored to multiples of ``slide``: a_lo and a_hi."""
    return bounds.select(floor_to("lo", slide).alias("a_lo"), floor_to("hi", slide).alias("a_hi"))


def aligned_spine(bounds: DataFrame, size: int, slide: int) -> DataFrame:
    """Starts at every multiple of ``slide`` from floor(lo) to floor(hi), inclusive."""
    a = aligned_bounds(bounds, slide)
    grid = _chunked_starts(a.select("a_lo", "a_hi"), slide, with_keys=[])
    return grid.select("win_start", (F.col("win_start") + F.lit(size).cast("long")).alias("win_end"))


def _chunked_starts(frame: DataFrame, slide: int, with_keys: list[str]) -> DataFrame:
    """Explode [a_lo, a_hi] into starts, in chunks of GRID_CHUNK_WINDOWS windows."""
    span = GRID_CHUNK_WINDOWS * slide
    n_chunks = F.floor((F.col("a_hi") - F.col("a_lo")) / F.lit(span))
    chunked = frame.select(
        *with_keys, "a_lo", "a_hi",
        F.explode(F.when(F.col("a_lo") <= F.col("a_hi"),
                         F.sequence(F.lit(0).cast("long"), n_chunks))).alias("chunk"))
    # Spread the chunks over tasks, so a long range is generated in parallel.
    chunked = chunked.repartition(*with_keys, "chunk")
    c_lo = F.col("a_lo") + F.col("chunk") * F.lit(span)
    c_hi = F.least(F.col("a_hi"), c_lo + F.lit(span - slide))
    return chunked.select(*with_keys, F.explode(
        F.sequence(c_lo, c_hi, F.lit(slide).cast("long"))).alias("win_start"))


def server_window_grid(servers: DataFrame, a_bounds: DataFrame, size: int, slide: int) -> DataFrame:
    """Every server paired with every aligned window start in [a_lo, a_hi].

    ``servers`` holds one column ``server_id`` (NULL allowed, one row per
    server).  The one-row bounds frame is broadcast; the grid is produced by
    the tasks that hold the servers, chunk by chunk.
    """
    frame = servers.crossJoin(F.broadcast(a_bounds.select("a_lo", "a_hi")))
    grid = _chunked_starts(frame, slide, with_keys=["server_id"])
    return grid.select("server_id", "win_start",
                       (F.col("win_start") + F.lit(size).cast("long")).alias("win_end"))
