"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A model trained on such texts learns to write what stands between a given beginning
and end. Each text is cut at two places drawn from a hash of its id, so every run
cuts alike. Places are counted in units (code points, words or lines), while texts are
stored as UTF-8 bytes, so a cut has to be found first: a Fenwick tree over blocks of
the text holds the units and code points of each block, a descent by halves of the tree
leads to the block with the cut, and only that block is searched byte by byte.
The trees of all texts of a batch are built and walked together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm.arrays import slices
from retailcast.llm.tables import packed_row, row_schema, unpacked_row

#: Bytes of a text that are counted together.
BLOCK = 256
#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Out of 100 texts, so many stay as they are.
PLAIN = 10
#: Out of 100 others, so many begin with the suffix.
SUFFIX_FIRST = 20

ADDED = ("n_units", "form", "prefix_chars", "middle_chars", "infilled")


def unit_starts(data: np.ndarray, first: np.ndarray, unit: str) -> np.ndarray:
    """Marks the first byte of every unit in UTF-8 ``data``; ``first`` is where its texts begin.

    White space belongs to the word before it, a line feed to its own line.
    """
    if unit == "char":
        return (data & 0xC0) != 0x80
    if unit == "line":
        starts = np.append(True, data[:-1] == 10)
        starts[first] = True
        return starts
    if unit != "word":
        raise ValueError(f"unit must be char, word or line, not {unit!r}")
    word = (data != 32) & ((data < 9) | (data > 13))
    starts = word & np.append(True, ~word[:-1])
    starts[first] = word[first]
    return starts


class BlockTrees:
    """One Fenwick tree per text over its blocks, each node with units and code points."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, unit: str):
        size = np.diff(ends)
        self.ends, self.blocks = ends, -(-size // BLOCK)
        self.base = np.cumsum(self.blocks) - self.blocks
        number = np.arange(self.blocks.sum()) - np.repeat(self.base, self.blocks)
        self.start = np.repeat(ends[:-1], self.blocks) + number * BLOCK
        self.units = unit_starts(data, ends[:-1][size > 0], unit)
        self.chars = unit_starts(data, ends[:-1][size > 0], "char")
        counts = [np.add.reduceat(x, self.start, dtype=np.int64) if len(x) else np.zeros(0, np.int64) for x in (self.units, self.chars)]
        self.nodes = np.stack(counts, 1)
        total = np.zeros((len(size), 2), np.int64)
        np.add.at(total, np.repeat(np.arange(len(size)), self.blocks), self.nodes)
        self.n_units, self.n_chars = total.T

        number, last, step = number + 1, np.repeat(self.blocks, self.blocks), 1
        while step < self.blocks.max(initial=0):  # every node adds itself to the next larger one that covers it
            child = np.flatnonzero((number & (2 * step - 1) == step) & (number + step <= last))
            self.nodes[child + step] += self.nodes[child]
            step *= 2

    def cut(self, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte (from the start of ``data``) and number of code points before the cut after ``k`` units of each text."""
        block, chars, left = np.zeros_like(k), np.zeros_like(k), k.copy()
        step = 1 << int(self.blocks.max(initial=0)).bit_length()
        while step := step >> 1:
            ahead = np.flatnonzero(block + step <= self.blocks)
            node = self.nodes[(self.base + block)[ahead] + step - 1]
            whole = node[:, 0] <= left[ahead]
            ahead, node = ahead[whole], node[whole]
            block[ahead] += step
            left[ahead] -= node[:, 0]
            chars[ahead] += node[:, 1]
        place = self.ends[1:].copy()
        inside = np.flatnonzero(block < self.blocks)
        start = self.start[(self.base + block)[inside]]
        at = start[:, None] + np.arange(BLOCK)
        within = at < np.minimum(start + BLOCK, self.ends[1:][inside])[:, None]
        at = np.where(within, at, 0)
        found = np.argmax(np.cumsum(self.units[at] & within, 1) > left[inside][:, None], 1)
        place[inside] = start + found
        chars[inside] += (self.chars[at] & within & (np.arange(BLOCK) < found[:, None])).sum(1)
        nothing = k == 0  # white space before the first word stays with it
        return np.where(nothing, self.ends[:-1], place), np.where(nothing, 0, chars)


def _rearrange(unit: str, marks: Sequence[str], plain: int, suffix_first: int):
    p, s, m = (x.encode() for x in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.large_binary())
            ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            raw = memoryview(texts.buffers()[2] or b"")[ends[0] : ends[-1]]
            ends = ends - ends[0]
            trees = BlockTrees(np.frombuffer(raw, np.uint8), ends, unit)
            h = [batch.column(f"h{i}").to_numpy() for i in (1, 2, 3, 4)]
            one, two = (x % (trees.n_units + 1) for x in h[:2])
            (a, before), (b, until) = trees.cut(np.minimum(one, two)), trees.cut(np.maximum(one, two))
            as_is = (np.diff(ends) == 0) | (h[2] % 100 >= 100 - plain)
            for mark in marks:
                as_is |= pc.match_substring(batch.column("text"), mark).to_numpy(zero_copy_only=False)
            swapped = h[3] % 100 < suffix_first
            out = []
            for start, x, y, end, same, swap in zip(*(v.tolist() for v in (ends[:-1], a, b, ends[1:], as_is, swapped))):
                if same:
                    out.append(bytes(raw[start:end]))
                elif swap:
                    out.append(b"".join((s, raw[y:end], p, raw[start:x], m, raw[x:y])))
                else:
                    out.append(b"".join((p, raw[start:x], s, raw[y:end], m, raw[x:y])))
            form = np.where(as_is, "plain", np.where(swapped, "spm", "psm"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    pa.array(trees.n_units),
                    pa.array(form.astype(object), pa.string()),
                    pa.array(before, mask=as_is),
                    pa.array(until - before, mask=as_is),
                    pa.array(out, pa.binary()).cast(pa.string()),
                ],
                names=["row", *ADDED],
            )

    return run


def fill_in_middle(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    unit: str = "char",
    seed: int = 1,
    marks: Sequence[str] = MARKS,
    plain: int = PLAIN,
    suffix_first: int = SUFFIX_FIRST,
) -> DataFrame:
    """Every row of ``docs`` with its text in fill-in-the-middle form instead of ``text``.

    Adds ``n_units`` of the text, ``form``, ``prefix_chars`` and ``middle_chars`` (code
    points; null if plain) and the new text, ``infilled``; columns of ``docs`` with
    these names are replaced. Forms are ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) and ``plain``, the text as it was: ``plain`` percent of
    all, and every text that is empty or contains a mark, since ``restored`` couldn't
    tell that one from a real mark. A null text is empty. Rows with equal ids, null
    ids among them, are cut after the same hash, so repeated rows give equal texts.
    An empty table gives an empty result.
    """
    others = [c for c in docs.columns if c != text and c not in ADDED]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    rows = docs.select(packed_row(others), F.coalesce(F.col(text), F.lit("")).alias("text"), *drawn)
    schema = row_schema(rows, "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, infilled string")
    return rows.mapInArrow(_rearrange(unit, marks, plain, suffix_first), schema).select(*unpacked_row(others), *ADDED)


def restored(infilled: Column | str, form: Column | str, marks: Sequence[str] = MARKS) -> Column:
    """The original text of a fill-in-the-middle one."""
    infilled, form = (F.col(x) if isinstance(x, str) else x for x in (infilled, form))
    parts = F.split(infilled, "|".join(re.escape(m) for m in marks), -1)
    return F.transform(
        F.array(F.when(form != "plain", parts)),
        lambda x: F.when(form == "psm", F.concat(x[1], x[3], x[2])).when(form == "spm", F.concat(x[2], x[3], x[1])).otherwise(infilled),
    )[0]
