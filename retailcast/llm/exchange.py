"""Comparing all documents by hashed keys, without a row per key.

Finding what repeats in a corpus means bringing equal keys (hashes of words,
phrases or windows) together. Each task packs the keys of a slice of texts
into a few rows, one per bucket of the key space, as arrays. Spark shuffles
the buckets, each of which decides about its keys in numpy, and the verdicts
go back to their documents.

A key that occurs everywhere doesn't overload its bucket: a slice sends each
key once, however often it holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm.arrays import lists, runs
from retailcast.llm.tables import partitions

PACKED = "bucket int, docs array<bigint>, marks array<bigint>, counts array<int>, keys array<bigint>, places array<int>"
ANSWER = (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32()))
FOUND = "doc bigint, mark bigint, places array<int>"


def keyed(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", more: Sequence[Column] = (), deal: bool = True) -> DataFrame:
    """Documents as (``doc``, ``mark``, ``text``, and what ``more`` names), dealt by the first two if ``deal``.

    ``mark`` hashes the text, so two texts under one id stay apart, and rows
    that repeat in both are one document. A null id sorts before all others;
    a null text is empty.
    """
    n = partitions(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    ids = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(ids.alias("doc"), F.xxhash64(body).alias("mark"), body.alias("text"), *more)
    return rows.repartition(n, "doc", "mark") if deal else rows


def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops rows whose (``doc``, ``mark``) came earlier in the partition, and
    puts the others of a batch in that order."""
    seen: set[tuple[int, int]] = set()
    for batch in batches:
        docs, marks = (batch.column(c).to_numpy() for c in ("doc", "mark"))
        new = []
        for i in np.lexsort((marks, docs)).tolist():
            if (key := (int(docs[i]), int(marks[i]))) not in seen:
                seen.add(key)
                new.append(i)
        if new:
            yield batch.take(pa.array(new))


def pack(bucket, docs, marks, owner, keys, places) -> pa.RecordBatch:
    """Rows of ``PACKED`` from flat arrays sorted by bucket, then document."""
    ends = runs(bucket)
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (bucket[1:] != bucket[:-1])
    starts = np.flatnonzero(new)
    per_bucket = np.diff(np.searchsorted(starts, ends))
    who = owner[starts]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(bucket[ends[:-1]].astype(np.int32)),
            lists(docs[who], per_bucket),
            lists(marks[who], per_bucket),
            lists(np.diff(np.append(starts, len(owner))).astype(np.int32), per_bucket),
            lists(keys.view(np.int64), np.diff(ends)) if keys is not None else pa.nulls(len(ends) - 1, pa.list_(pa.int64())),
            lists(places.astype(np.int32), np.diff(ends)),
        ],
        names=["bucket", "docs", "marks", "counts", "keys", "places"],
    )


def send(docs, marks, owner, keys, places, buckets: int, earliest_stays: bool) -> Iterator[pa.RecordBatch]:
    """Packs the keys of one slice: ``owner`` is the row of ``docs`` that holds the key, ``places`` where.

    Keys that the slice holds several times are settled here: all of them
    repeat, or all but the earliest if that one may stay. These places travel
    without keys; each distinct key is sent once, from its earliest place.
    """
    if not len(keys):
        return
    order = np.argsort(keys, kind="stable")
    ends = runs(keys[order])
    first = np.zeros(len(keys), bool)
    first[order[ends[:-1]]] = True
    settled = ~first
    if not earliest_stays:
        settled[order[ends[:-1][np.diff(ends) > 1]]] = True
    if settled.any():
        at = np.flatnonzero(settled)
        bucket = home(docs[owner[at]], buckets)
        by = np.argsort(bucket, kind="stable")
        yield pack(bucket[by], docs, marks, owner[at][by], None, places[at][by])
    at = np.flatnonzero(first)
    bucket = ((keys[at] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    by = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
    yield pack(bucket[by], docs, marks, owner[at][by], keys[at][by], places[at][by])


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Flat document ids, marks, keys and places of a bucket's rows."""
    flat = {c: table.column(c).combine_chunks().flatten().to_numpy() for c in table.column_names[1:]}
    docs, marks = (np.repeat(flat[c], flat["counts"]) for c in ("docs", "marks"))
    return docs, marks, flat["keys"].view(np.uint64), flat["places"]


def home(docs: np.ndarray, buckets: int) -> np.ndarray:
    return (docs.astype(np.uint64) % np.uint64(buckets)).astype(np.int32)


def answers(docs, marks, places, buckets: int) -> pa.Table:
    """Packs verdicts by the bucket of their documents."""
    if not len(docs):
        return pa.table({c: pa.array([], t) for c, t in zip(("bucket", "docs", "marks", "counts", "keys", "places"), ANSWER)})
    bucket = home(docs, buckets)
    order = np.lexsort((places, marks, docs, bucket))
    docs, marks, places, bucket = docs[order], marks[order], places[order], bucket[order]
    owner = np.zeros(len(docs), np.int64)
    owner[1:] = np.cumsum((docs[1:] != docs[:-1]) | (marks[1:] != marks[:-1]))
    first = np.searchsorted(owner, np.arange(owner[-1] + 1))
    return pa.Table.from_batches([pack(bucket, docs[first], marks[first], owner, None, places)])


def with_known(known: pa.Table, found: pa.Table) -> pa.Table:
    """Verdicts of a bucket together with those that slices had reached by themselves."""
    return pa.concat_tables([known.cast(pa.schema(list(zip(known.column_names, ANSWER)))), found])


def _decide(buckets: int, earliest_stays: bool) -> Callable[[pa.Table], pa.Table]:
    def decide(table: pa.Table) -> pa.Table:
        known = table.filter(table["keys"].is_null())
        docs, marks, keys, places = unpacked(table.filter(table["keys"].is_valid()))
        order = np.lexsort((places, marks, docs, keys)) if earliest_stays else np.argsort(keys, kind="stable")
        ends = runs(keys[order])
        again = np.repeat(np.diff(ends) > 1, np.diff(ends))
        if earliest_stays:
            again[ends[:-1]] = False
        at = order[again]
        return with_known(known, answers(docs[at], marks[at], places[at], buckets))

    return decide


def _per_document(table: pa.Table) -> pa.Table:
    docs, marks, _, places = unpacked(table)
    order = np.lexsort((places, marks, docs))
    docs, marks = docs[order], marks[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (marks[1:] != marks[:-1])
    starts = np.flatnonzero(new)
    each = lists(places[order], np.diff(np.append(starts, len(docs))))
    return pa.table({"doc": docs[starts], "mark": marks[starts], "places": each})


def repeated(packed: DataFrame, buckets: int, earliest_stays: bool) -> DataFrame:
    """Places whose key occurs elsewhere too, as one row per document.

    With ``earliest_stays``, the first place of each key, by document and
    place, is left out.
    """
    return decided(packed, _decide(buckets, earliest_stays))


def decided(packed: DataFrame, decide: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Lets ``decide`` answer for each bucket, and gathers the places of each document."""
    found = packed.groupBy("bucket").applyInArrow(decide, PACKED)
    return found.groupBy("bucket").applyInArrow(_per_document, FOUND)


def buckets(df: DataFrame) -> int:
    """Number of buckets to deal keys into: one per shuffle partition, since
    every bucket answers to every other, in a row each."""
    return partitions(df.sparkSession)
