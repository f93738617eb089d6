"""Removing byte strings that occur more than once, in highly repetitive corpora.

Prefix-free parsing: wherever the rolling hash of eight bytes is small, a phrase
ends and the next begins, so equal strings are cut into equal phrases. The
dictionary of phrases is counted over the whole corpus. A string that holds a
phrase found only once cannot repeat, which settles almost all text that isn't a
copy after one small exchange.

What is left, the stretches between unique phrases, is dealt by the smallest
rolling hash of each string, so equal strings meet in one bucket and
neighbouring strings stay together as text. There all strings are brought into
an order in which equal ones are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm import exchange
from retailcast.llm.arrays import lists, mix64, runs, slices

#: Bytes of the shortest string that counts as repeated.
LENGTH = 200
#: Bytes under the rolling hash.
ROLL = 8
#: Mean number of bytes between phrase ends.
PHRASE = 32
#: Numpy needs several 8-byte values per byte of text, so slices are small.
SLICE = 2 << 20

STRETCHES = "bucket int, docs array<bigint>, marks array<bigint>, places array<int>, sizes array<int>, stretches binary"


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text starts (and the last one ends)."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def _rolling(flat: np.ndarray) -> np.ndarray:
    """A hash of every ``ROLL`` bytes, by start."""
    flat = np.ascontiguousarray(flat)
    return mix64(np.ndarray((len(flat) - ROLL + 1,), "<u8", flat, strides=(1,)).copy())


def _strings(rolled: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` bytes, joined from overlapping halves."""
    size = ROLL
    while size < length:
        step = min(size, length - size)
        rolled = mix64(rolled[:-step] * np.uint64(0x9FB21C651E98DF25) + rolled[step:])
        size += step
    return rolled


def _smallest(rolled: np.ndarray, length: int) -> np.ndarray:
    """The smallest rolling hash inside every ``length`` bytes."""
    size, width = 1, length - ROLL + 1
    while size < width:
        step = min(size, width - size)
        rolled = np.minimum(rolled[:-step], rolled[step:])
        size += step
    return rolled


def _phrases(rolled: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, first byte, end and text of every phrase that lies in one text."""
    ends = np.flatnonzero(rolled < np.uint64((1 << 64) // PHRASE))
    if len(ends) < 2:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    keys = mix64(np.add.reduceat(rolled, ends)[:-1] + np.diff(ends).astype(np.uint64) + rolled[ends[1:]])
    low, high = ends[:-1], ends[1:] + ROLL
    row = np.searchsorted(starts, low, side="right") - 1
    whole = high <= starts[row + 1]
    return keys[whole], low[whole], high[whole], row[whole]


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in slices(batches, limit=SLICE):
        flat, starts = _bytes(batch.column("text"))
        if len(flat) >= LENGTH:
            yield batch, flat, starts


def _parse(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, flat, starts in _small(exchange.once(batches)):
            keys, low, _, row = _phrases(_rolling(flat), starts)
            docs, marks = (batch.column(c).to_numpy() for c in ("doc", "mark"))
            yield from exchange.send(docs, marks, row, keys, low - starts[row], buckets, False)

    return run


def _ranges(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and length of the runs of consecutive values in ``at`` over which all of ``same`` stay equal."""
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1] + 1
    for x in same:
        new[1:] |= x[1:] != x[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(at)))


def _deal(buckets: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, flat, starts in _small(exchange.once(batches)):
            rolled = _rolling(flat)
            _, low, high, row = _phrases(rolled, starts)
            places = batch.column("places")
            shared = np.zeros(len(flat) + 1, bool)
            if len(places.flatten()):
                shared[places.flatten().to_numpy() + starts[places.value_parent_indices().to_numpy()]] = True
            # a unique phrase rules out all strings that hold it
            alone = ~shared[low] & (high - low <= length)
            n = len(flat) - length + 1
            change = np.zeros(len(flat) + 2, np.int32)
            np.add.at(change, np.maximum(high[alone] - length, 0), 1)
            np.add.at(change, low[alone] + 1, -1)
            open_ = np.cumsum(change)[:n] == 0
            for a in starts[1:-1]:  # strings that would cross into the next text
                open_[max(0, a - length + 1) : a] = False
            at = np.flatnonzero(open_)
            if not len(at):
                continue
            docs, marks = (batch.column(c).to_numpy() for c in ("doc", "mark"))
            owner = np.searchsorted(starts, at, side="right") - 1
            keys = _strings(rolled, length)[at]
            order = np.argsort(keys)
            ends = runs(keys[order])
            settled, first = np.zeros(len(at), bool), np.zeros(len(at), bool)
            settled[order[np.repeat(np.diff(ends) > 1, np.diff(ends))]] = True
            first[order[ends[:-1]]] = True
            bucket = (_smallest(rolled, length)[at] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(buckets)
            yield from _stretches(docs, marks, owner, at, bucket, first, starts, flat, length)
            yield from _stretches(docs, marks, owner, at, docs[owner].astype(np.uint64) % np.uint64(buckets), settled, starts, None, length)

    return run


def _stretches(docs, marks, owner, at, bucket, chosen, starts, flat, length) -> Iterator[pa.RecordBatch]:
    """Packs the chosen strings as stretches of neighbours; without ``flat``, as places already known to repeat."""
    at, owner, bucket = at[chosen], owner[chosen], bucket[chosen]
    if not len(at):
        return
    first, size = _ranges(at, owner, bucket)
    by = np.argsort(bucket[first], kind="stable")
    first, size = first[by], size[by]
    ends = runs(bucket[first])
    each = np.diff(ends)
    if flat is None:
        texts = pa.nulls(len(each), pa.binary())
    else:
        view = memoryview(flat)
        parts = [view[a:b] for a, b in zip(at[first].tolist(), (at[first] + size + length - 1).tolist())]
        texts = pa.array([b"".join(parts[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())
    who = owner[first]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(bucket[first[ends[:-1]]].astype(np.int32)),
            lists(docs[who], each),
            lists(marks[who], each),
            lists((at[first] - starts[who]).astype(np.int32), each),
            lists(size.astype(np.int32), each),
            texts,
        ],
        names=["bucket", "docs", "marks", "places", "sizes", "stretches"],
    )


def _order(length: int):
    def decide(table: pa.Table) -> pa.Table:
        found = []
        for known in (True, False):
            part = table.filter(table["stretches"].is_null() if known else table["stretches"].is_valid())
            docs, marks, places, sizes = (part[c].combine_chunks().flatten().to_numpy() for c in ("docs", "marks", "places", "sizes"))
            if not len(docs):
                continue
            if known:
                found.append((docs, marks, places, sizes))
                continue
            # hash every string of every stretch, a few stretches at a time
            text = np.frombuffer(b"".join(part["stretches"].to_pylist()), np.uint8)
            begin = np.concatenate([[0], np.cumsum(sizes.astype(np.int64) + length - 1)])
            keys, edges = [], np.unique(np.searchsorted(begin, np.arange(0, begin[-1] + SLICE, SLICE)).clip(0, len(sizes)))
            for a, b in zip(edges[:-1], edges[1:]):
                hashed = _strings(_rolling(text[begin[a] : begin[b]]), length)
                inside = np.zeros(len(hashed) + 1, np.int32)
                np.add.at(inside, begin[a:b] - begin[a], 1)
                np.add.at(inside, begin[a:b] - begin[a] + sizes[a:b], -1)
                keys.append(hashed[np.cumsum(inside)[:-1] > 0])
            keys = np.concatenate(keys)
            order = np.argsort(keys)
            ends = runs(keys[order])
            again = np.zeros(len(keys), bool)
            again[order[np.repeat(np.diff(ends) > 1, np.diff(ends))]] = True
            at = np.flatnonzero(again)
            first = np.concatenate([[0], np.cumsum(sizes.astype(np.int64))])
            row = np.searchsorted(first, at, side="right") - 1
            start, size = _ranges(at, row)
            row = row[start]
            found.append((docs[row], marks[row], places[row] + at[start] - first[row], size))
        docs, marks, places, sizes = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((places, marks, docs))
        docs, marks = docs[order], marks[order]
        new = np.ones(len(docs), bool)
        new[1:] = (docs[1:] != docs[:-1]) | (marks[1:] != marks[:-1])
        start = np.flatnonzero(new)
        pairs = np.stack([places[order], sizes[order]], 1).astype(np.int32).ravel()
        return pa.table({"doc": docs[start], "mark": marks[start], "places": lists(pairs, 2 * np.diff(np.append(start, len(docs))))})

    return decide


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, n_bytes, n_removed, n_spans = [], [], [], []
            for text, found in zip(batch.column("text").cast(pa.large_binary()), batch.column("places")):
                text, spans = text.as_py(), []
                if found.is_valid:
                    pairs = found.values.to_numpy().reshape(-1, 2).astype(np.int64)
                    pairs = pairs[np.argsort(pairs[:, 0])]
                    ends = np.maximum.accumulate(pairs[:, 0] + pairs[:, 1] + length - 1)
                    new = np.flatnonzero(np.append(True, pairs[1:, 0] > ends[:-1]))
                    spans = list(zip(pairs[new, 0].tolist(), ends[np.append(new[1:], len(ends)) - 1].tolist()))
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                n_bytes.append(len(text))
                n_removed.append(len(text) - len(kept[-1]))
                n_spans.append(len(spans))
            counts = [pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *counts, pa.array(kept, pa.binary())], names=["doc", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    return run


def remove_repeated_strings(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Texts, as UTF-8 bytes, without those covered by a string of ``length``
    bytes that also starts anywhere else, in any text or the same one.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed stretches) and ``kept`` (the other
    bytes; a cut may fall inside a character). A null text is empty. Rows that
    repeat in id and text count as one document; different texts under one
    id, or under a null id, count as several.
    """
    n = exchange.buckets(docs)
    corpus = exchange.keyed(docs, text, doc_id)
    phrases = exchange.repeated(corpus.mapInArrow(_parse(n), exchange.PACKED), n, False)
    marked = corpus.join(phrases.hint("shuffle_hash"), ["doc", "mark"], "left")
    found = marked.mapInArrow(_deal(n, length), STRETCHES).groupBy("bucket").applyInArrow(_order(length), exchange.FOUND)
    found = found.groupBy("doc", "mark").agg(F.flatten(F.collect_list("places")).alias("places"))
    cut = corpus.join(found.hint("shuffle_hash"), ["doc", "mark"], "left")
    out = cut.mapInArrow(_cut(length), "doc bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    back = F.when(F.col("doc") != -(1 << 63), F.col("doc")).alias(doc_id)
    return out.select(back, "n_bytes", "n_removed", "n_spans", "kept")
