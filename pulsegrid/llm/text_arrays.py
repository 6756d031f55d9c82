"""Whole texts of Arrow batches as flat numpy arrays: bytes, words and hashes.

The functions here work on many documents at once. A batch is first cut into
slices of bounded size (one document never splits), so the temporary arrays
stay small however long a batch is. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_BYTE_AT = np.random.default_rng(20240229).integers(0, 2**64, size=(256, 256), dtype=np.uint64).ravel()
"""One random number for each (position in the word, byte)."""


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold at most ``limit`` bytes (or are one text)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first, done = 0, 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(first, last - first)
            first, done = last, int(ends[last - 1])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and where each text starts (with the end as last entry)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_hashes(data: np.ndarray, starts: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of the first word of each text (with the end).

    A word is a longest run of bytes that ``in_word`` (a table of 256 flags)
    marks. Different words get different hashes but for one chance in 2**64.
    """
    inside = in_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < starts[1:]]
    first[heads] = inside[heads]
    begins = np.flatnonzero(first)
    of_text = np.searchsorted(begins, starts)
    if not len(begins):
        return np.zeros(0, np.uint64), of_text
    return run_hashes(data[inside], (np.cumsum(inside) - 1)[begins]), of_text


def run_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each run of bytes; runs begin at ``starts`` (the first at 0) and end where the next begins."""
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    values = _BYTE_AT[((place & 255) << 8) | data]
    if len(place) and place.max() > 255:
        values = values * (2 * (place >> 8) + 1).astype(np.uint64)
    return np.add.reduceat(values, starts)


def ranges(lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [low, high), one after the other, and the range each comes from."""
    sizes = np.maximum(highs - lows, 0)
    owner = np.repeat(np.arange(len(lows)), sizes)
    before = np.cumsum(sizes) - sizes
    return np.arange(len(owner)) - before[owner] + lows[owner], owner


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes that start at each place (the last ``size - 1`` places have none).

    Hashes of short strings are joined to those of longer ones, so the work
    grows with the logarithm of ``size``.
    """
    if len(data) < size:
        return np.zeros(0, np.uint64)
    part, part_size, factor = _BYTE_AT[:256][data], 1, 0x9E3779B97F4A7C15
    whole, whole_size = None, 0
    while True:
        if size & part_size:
            if whole is None:
                whole = part
            else:
                n = len(part) - whole_size
                whole = whole[:n] * np.uint64(factor) + part[whole_size : whole_size + n]
            whole_size += part_size
        if whole_size == size:
            return mix(whole[: len(data) - size + 1])
        part = part[: len(part) - part_size] * np.uint64(factor) + part[part_size:]
        part_size, factor = 2 * part_size, factor * factor % 2**64


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each place on."""
    if len(values) < width:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], least_rows: int) -> Iterator[pa.Table]:
    """Join sorted batches into tables of ``least_rows`` rows or more that never cut a group of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < least_rows:
            continue
        table = pa.Table.from_batches(held)
        columns = [table[k].to_numpy() for k in keys]
        other = np.zeros(table.num_rows, bool)
        for values in columns:
            other |= values != values[-1]
        cut = int(np.flatnonzero(other)[-1]) + 1 if other.any() else 0
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each group of equal keys starts in a sorted table (with the end as last entry)."""
    new = np.ones(table.num_rows, bool)
    new[1:] = False
    for k in keys:
        values = table[k].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def window_leaders(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of the ``width`` values from each place on; the first of equals.

    Only the upper 40 bits count. The place depends on the window's values
    alone, so equal windows have their leader at the same offset.
    """
    places = np.arange(len(values), dtype=np.uint64)
    low = np.uint64((1 << 24) - 1)
    if len(values) > int(low):
        half = len(values) // 2
        right = window_leaders(values[half:], width) + half
        return np.concatenate((window_leaders(values[: half + width - 1], width), right))
    return (window_minima((values & ~low) | places, width) & low).astype(np.int64)
