"""Removing lines that follow a template found in many documents.

Like log parsers, this sorts lines into a tree of fixed depth: by number of
words, then by the words themselves. Words with a digit count as a variable field
everywhere. Other variable fields (a name, a title) stand in one stretch of the
line, so each long line belongs to several templates, each of which leaves out
another stretch. In short lines it is one word after the first. A template that
occurs in enough documents is boilerplate: its lines stay in the first of them
and go from all others. Long lines that are equal word for word do so from the
second document on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm import exchange
from retailcast.llm.arrays import hashes, mix64, runs, slices, word_lists
from retailcast.llm.tables import packed_row, row_schema, unpacked_row

#: Documents in which a template must occur.
DOCUMENTS = 10
#: Documents in which a long line must occur word for word.
COPIES = 2
#: Leading words, which are a stretch of their own.
LEADING = 3
#: Stretches of the rest.
STRETCHES = 4
#: Shorter lines have a template of the whole line and, from three words on, one without each word after the first.
SHORT = 8

FIELD = np.uint64(0x5851F42D4C957F2D)


def _templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the text, number of its line, and key of every template.

    Keys that stand for a long line word for word are odd, all others even.
    """
    parts = pc.split_pattern(texts.cast(pa.large_string()), "\n")
    rows = pc.list_parent_indices(parts).to_numpy()
    counts, words = word_lists(parts.flatten())
    full = np.flatnonzero(counts)
    if not len(full):
        return full, full, full.astype(np.uint64)
    plain = hashes(words)
    codes = plain.copy()
    codes[pc.match_substring_regex(words.dictionary, "[0-9]").to_numpy(zero_copy_only=False)[words.indices.to_numpy()]] = FIELD
    n = counts[full]
    starts = np.cumsum(n) - n
    place = np.arange(len(codes)) - np.repeat(starts, n)
    plain, codes = (mix64(c + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for c in (plain, codes))
    rest = np.maximum(np.repeat(n, n) - LEADING, 1)
    size = np.repeat(n, n)
    in_long = np.where(place < LEADING, STRETCHES, (place - LEADING) * STRETCHES // rest)
    stretch = np.where(size >= SHORT, in_long, np.where((size > 2) & (place > 0), place - 1, -2))
    total = np.add.reduceat(codes, starts)
    long = n >= SHORT
    found = [(full[long], mix64(np.add.reduceat(plain, starts) + n.astype(np.uint64))[long] | np.uint64(1))]
    stretches = np.where(long, STRETCHES + 1, np.where(n > 2, n - 1, 0))
    for k in range(-1, SHORT - 2):
        left_out = np.add.reduceat(np.where(stretch == k, codes, np.uint64(0)), starts)
        chosen = (k < stretches) & (k >= 0) | ~long & (k < 0)
        found.append((full[chosen], mix64(total - left_out + (n * SHORT + k + 1).astype(np.uint64))[chosen] & ~np.uint64(1)))
    at, keys = (np.concatenate(x) for x in zip(*found))
    return rows[at], at - np.searchsorted(rows, rows[at]), keys


def _documents_per_key(keys: np.ndarray, owner: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """For entries sorted by key, then owner: whether the key stands in enough documents, and whether the entry's is the first of them."""
    ends = runs(keys)
    size, first = np.diff(ends), ends[:-1]
    new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))
    least = np.where(keys[first] & np.uint64(1), min(COPIES, documents), documents)
    return np.repeat(np.add.reduceat(new, first, dtype=np.int64) >= least, size), owner == np.repeat(owner[first], size)


def _numbered(docs: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Numbers documents in order of id and mark; repeated rows share one."""
    order = np.lexsort((marks, docs))
    docs, marks = docs[order], marks[order]
    number = np.empty(len(docs), np.int64)
    number[order] = np.cumsum(np.append(False, (docs[1:] != docs[:-1]) | (marks[1:] != marks[:-1])))
    return number


def _send(buckets: int, documents: int):
    """Packs the templates of each slice of texts by bucket, as ``exchange`` does.

    If a slice alone holds a template in enough documents, that is settled here: the lines of all but the first go,
    and only those of the first are sent with their key. Their line numbers are
    negative, which tells the bucket. So a line that every text has costs a few entries per slice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            docs, marks = (batch.column(c).to_numpy() for c in ("doc", "mark"))
            text, line, keys = _templates(batch.column("text"))
            if not len(keys):
                continue
            number = _numbered(docs, marks)[text]
            order = np.lexsort((number, keys))
            text, line, keys = text[order], line[order], keys[order]
            enough, first = _documents_per_key(keys, number[order], documents)
            settled = enough & ~first
            if settled.any():
                bucket, owner = exchange.home(docs[text[settled]], buckets), text[settled]
                by = np.lexsort((owner, bucket))
                yield exchange.pack(bucket[by], docs, marks, owner[by], None, line[settled][by])
            text, keys, line = text[~settled], keys[~settled], np.where(enough, -1 - line, line)[~settled]
            bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            by = np.lexsort((text, bucket))
            yield exchange.pack(bucket[by], docs, marks, text[by], keys[by], line[by])

    return run


def _decide(buckets: int, documents: int):
    def decide(table: pa.Table) -> pa.Table:
        known = table.filter(table["keys"].is_null())
        docs, marks, keys, line = exchange.unpacked(table.filter(table["keys"].is_valid()))
        if not len(keys):
            return exchange.with_known(known, exchange.answers(docs, marks, line, buckets))
        number = _numbered(docs, marks)
        order = np.lexsort((number, keys))
        docs, marks, keys, line = docs[order], marks[order], keys[order], line[order]
        enough, first = _documents_per_key(keys, number[order], documents)
        ends = runs(keys)
        enough |= np.repeat(np.minimum.reduceat(line, ends[:-1]) < 0, np.diff(ends))
        gone = enough & ~first
        line = np.where(line < 0, -1 - line, line)
        return exchange.with_known(known, exchange.answers(docs[gone], marks[gone], line[gone], buckets))

    return decide


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        kept, n_lines, n_removed = [], [], []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
            lines = text.split("\n")
            n_lines.append(len(lines))
            if gone:
                gone = set(gone)
                text = "\n".join(x for i, x in enumerate(lines) if i not in gone)
            n_removed.append(len(gone or ()))
            kept.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            names=["row", "n_lines", "n_removed", "kept_text"],
        )


def remove_template_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", documents: int = DOCUMENTS) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, plus ``n_lines`` and ``n_removed``.

    All other columns stay as they are, but those with the added names are replaced. Of each template in at least
    ``documents`` documents, the lines of the first (smallest ``doc_id``) stay, as
    does the first of long lines that are equal word for word. A
    null text is returned as an empty one with one line. Rows that repeat in id and
    text count as one document; different texts under one id count as several.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    others = [c for c in names if c != text]
    corpus = exchange.keyed(docs, text, doc_id, [packed_row(others)])
    n = exchange.buckets(docs)
    packed = exchange.keyed(docs, text, doc_id, deal=False).mapInArrow(_send(n, documents), exchange.PACKED)
    gone = exchange.decided(packed, _decide(n, documents)).withColumnRenamed("places", "gone")
    cut = corpus.join(gone.hint("shuffle_hash"), ["doc", "mark"], "left")
    cut = cut.mapInArrow(_cut, row_schema(corpus, "n_lines bigint, n_removed bigint, kept_text string"))
    back = dict(zip(others, unpacked_row(others))) | {text: F.col("kept_text").alias(text)}
    return cut.select(*[back[c] for c in names], "n_lines", "n_removed")
