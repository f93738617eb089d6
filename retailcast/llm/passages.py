"""Removing passages of words that already occur earlier in the corpus.

Texts are renamed by recompression, a parsing that depends only on what
stands there: in each round, runs of one symbol and then pairs from two halves
of the alphabet get new names. A name is a hash of what it stands for, so
all tasks give equal parts equal names without talking to each other. Equal
passages thus get the same symbols inside, whatever surrounds them.

A long passage holds some symbol whose name rests on words of the passage
alone. If that symbol occurs only once in the corpus, so does the passage. One
exchange finds the symbols that repeat; only windows without a unique symbol
are then compared, in a second exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm import exchange
from retailcast.llm.arrays import hashes, mix64, slices, windows, word_lists

#: Words of the shortest passage that counts as repeated.
WINDOW = 20
#: Rounds of renaming; more give longer symbols, whose names rest on more words.
ROUNDS = 2


def recompress(codes: np.ndarray, owner: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names the words ``codes`` of texts ``owner`` in ``rounds`` rounds.

    Returns each symbol's name and the half-open range of words it rests on:
    wherever these words stand, they give this symbol. Ranges of symbols at
    the edge of a text reach one word beyond it.
    """
    names, low, high, who = codes, np.arange(len(codes)), np.arange(1, len(codes) + 1), owner

    def merged(start: np.ndarray, new_names: np.ndarray) -> None:
        """Joins the symbols from each start to the next; what they are also rests on both neighbours."""
        nonlocal names, low, high, who
        first, last = np.flatnonzero(start), np.append(np.flatnonzero(start)[1:], len(start)) - 1
        before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(start) - 1)
        left = np.where((first > 0) & (who[before] == who[first]), low[before], low[first] - 1)
        right = np.where((last + 1 < len(start)) & (who[after] == who[last]), high[after], high[last] + 1)
        names, low, high, who = new_names, left, right, who[first]

    for k in range(rounds):
        if len(names) < 2:
            break
        start = np.ones(len(names), bool)
        start[1:] = (names[1:] != names[:-1]) | (who[1:] != who[:-1])
        first = np.flatnonzero(start)
        length = np.diff(np.append(first, len(names))).astype(np.uint64)
        merged(start, np.where(length > 1, mix64(names[first] + length * np.uint64(0xA24BAED4963EE407)), names[first]))
        side = (mix64(names + np.uint64(2 * k + 1)) & np.uint64(1)).astype(bool)
        second = np.zeros(len(names), bool)
        second[1:] = ~side[:-1] & side[1:] & (who[1:] == who[:-1])
        first = np.flatnonzero(~second)
        paired = np.append(second[1:], False)[first]
        other = names[np.minimum(first + 1, len(names) - 1)]
        merged(~second, np.where(paired, mix64(names[first] * np.uint64(0x9FB21C651E98DF25) + other), names[first]))
    return names, low, high


def _symbols(counts: np.ndarray, codes: np.ndarray, window: int):
    """Keys made of three neighbouring symbols each, the words they rest on,
    and the row of the text that holds them, where they fit into a window."""
    owner = np.repeat(np.arange(len(counts)), counts)
    names, low, high = recompress(codes, owner)
    keys = windows(names, 3)
    low, high = np.minimum.reduce([low[:-2], low[1:-1], low[2:]]), np.maximum.reduce([high[:-2], high[1:-1], high[2:]])
    starts = np.concatenate([[0], np.cumsum(counts)])
    # half of the keys, chosen by what they are, still leave several to most windows
    inside = (low >= 0) & (high <= len(codes)) & (high - low <= window) & (keys & np.uint64(1) == 0)
    keys, low, high = keys[inside], low[inside], high[inside]
    same = (owner[low] == owner[high - 1]) if len(low) else np.zeros(0, bool)
    keys, low, high = keys[same], low[same], high[same]
    return keys, low, high, owner[low] if len(low) else low, starts


def _name(buckets: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(exchange.once(batches)):
            counts, words = word_lists(batch.column("text"))
            codes = hashes(words)
            if len(codes) < window:
                continue
            keys, low, _, row, starts = _symbols(counts, codes, window)
            docs, marks = (batch.column(c).to_numpy() for c in ("doc", "mark"))
            yield from exchange.send(docs, marks, row, keys, low - starts[row], buckets, False)

    return run


def _compare(buckets: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(exchange.once(batches)):
            counts, words = word_lists(batch.column("text"))
            codes = hashes(words)
            if len(codes) < window:
                continue
            keys, low, high, row, starts = _symbols(counts, codes, window)
            places = batch.column("places")
            shared = np.zeros(len(codes) + 1, bool)
            at = places.flatten().to_numpy() + starts[places.value_parent_indices()] if len(places.flatten()) else np.zeros(0, np.int64)
            shared[at] = True
            # a unique symbol rules out the windows that hold all words it rests on
            alone = ~shared[low]
            change = np.bincount(np.maximum(high[alone] - window, 0), minlength=len(codes) + 2)
            change = change - np.bincount(low[alone] + 1, minlength=len(codes) + 2)
            ruled_out = np.cumsum(change)[: len(codes) - window + 1] > 0
            owner = np.repeat(np.arange(len(counts)), counts)
            whole = owner[: len(codes) - window + 1] == owner[window - 1 :]
            at = np.flatnonzero(whole & ~ruled_out)
            docs, marks = (batch.column(c).to_numpy() for c in ("doc", "mark"))
            yield from exchange.send(docs, marks, owner[at], windows(codes, window)[at], at - starts[owner[at]], buckets, True)

    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, places = batch.column("text"), batch.column("places")
            kept, n_words, n_removed = [], [], []
            for text, starts in zip(texts, places):
                words = text.as_py().encode().split()
                n_words.append(len(words))
                if starts.is_valid:
                    first = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(first, at, 1)
                    np.add.at(first, at + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(first)[:-1] == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("mark"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc", "mark", "n_words", "n_removed", "kept_text"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Texts without the words covered by a window of ``window`` words that also
    starts earlier (in a smaller ``doc_id``, or earlier in the same text).

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text`` (kept words joined by a space). A null
    text has no words. Rows that repeat in id and text count as one document;
    different texts under one id, or under a null id, count as several.
    """
    n = exchange.buckets(docs)
    corpus = exchange.keyed(docs, text, doc_id)
    symbols = exchange.repeated(corpus.mapInArrow(_name(n, window), exchange.PACKED), n, False)
    marked = corpus.join(symbols.hint("shuffle_hash"), ["doc", "mark"], "left")
    later = exchange.repeated(marked.mapInArrow(_compare(n, window), exchange.PACKED), n, True)
    cut = corpus.join(later.hint("shuffle_hash"), ["doc", "mark"], "left")
    out = cut.mapInArrow(_cut(window), "doc bigint, mark bigint, n_words bigint, n_removed bigint, kept_text string")
    back = F.when(F.col("doc") != -(1 << 63), F.col("doc")).alias(doc_id)
    return out.select(back, "n_words", "n_removed", "kept_text")
