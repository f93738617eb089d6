"""Numpy and Arrow helpers for whole batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches between rows into slices of about ``limit`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_lists(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The words of each text (runs of anything but ASCII white space).

    Returns the number of words per text and all words in one
    dictionary-encoded array. A null text has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    flat, owner = lists.flatten(), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(flat), 0)
    counts = np.bincount(owner.filter(full).to_numpy(), minlength=len(texts))
    return counts.astype(np.int64), flat.filter(full).dictionary_encode()


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string: the sum of scrambled (byte, position) pairs."""
    raw = strings.cast(pa.large_binary())
    if not len(raw):
        return np.zeros(0, np.uint64)
    ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    size = np.diff(ends)
    letters = np.frombuffer(raw.buffers()[2], np.uint8)[ends[0] : ends[-1]].astype(np.uint64) if ends[-1] > ends[0] else np.zeros(0, np.uint64)
    place = np.arange(len(letters)) - np.repeat(ends[:-1] - ends[0], size)
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix64(letters + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(1)), dtype=np.uint64)])
    return mix64(total[ends[1:] - ends[0]] - total[ends[:-1] - ends[0]] + size.astype(np.uint64))


def hashes(words: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash of each word; every distinct word is hashed once."""
    return string_hashes(words.dictionary)[words.indices.to_numpy()]


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive codes, by start; documents aren't told apart."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, factor = np.zeros(n, np.uint64), 0x9E3779B97F4A7C15
    for i in range(size):
        out += codes[i : i + n] * np.uint64(factor)
        factor = factor * 0xD1342543DE82EF95 % (1 << 64) | 1
    return mix64(out)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Cuts ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values))


def runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal values, and the length as last entry."""
    if not len(sorted_keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1, [len(sorted_keys)]])
