"""Short codes for vectors by product quantization, fitted in whole numbers.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in the codebook of its position. Codebooks are fitted by rounds of assigning every
part and moving every entry to the mean of its parts, over all vectors.

Most distances are never computed. Each task takes a few thousand vectors at a time and
sorts the parts of one position along a Hilbert curve, so that neighbours come to stand
together, then cuts them into flat blocks that keep their smallest and largest
components (a box) and their sums. In each round, the distances from a block's box to
the entries leave a short list of entries that can be nearest to any of its
parts. If only one is left, the block's sums go to it at once; otherwise the parts are
compared with the short list alone. All arithmetic is exact, so results don't
depend on how the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from retailcast.llm.tables import packed_row, row_schema, saved, unpacked_row

#: Vectors sorted together, and parts in one block.
CHUNK = 16_384
BLOCK = 64
#: Components are scaled by this and rounded down.
SCALE = 256
#: Larger scaled components would overflow 64-bit distances.
LARGEST = 1 << 26
#: Distances held at once while blocks are compared with their short lists.
DISTANCES = 1 << 21

SORTED = "points array<int>, places array<int>, low array<int>, high array<int>, sums array<bigint>"


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Place of each point (a row of whole numbers) along a Hilbert curve through all of them.

    The curve's cells are as fine as 63 bits for all axes allow; more than 63 axes are ignored.
    """
    x = (points[:, :63] - points[:, :63].min(0, initial=0)).astype(np.int64).T.copy()
    axes = len(x)
    wide, bits = int(x.max(initial=0)).bit_length(), 63 // max(axes, 1)
    x >>= max(0, wide - bits)
    bits = max(1, min(bits, wide))
    for bit in range(bits - 1, 0, -1):  # undo the turns of the larger cells, from the top
        below = (1 << bit) - 1
        for i in range(axes):
            flip = (x[i] >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(flip, below, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            key = key << 1 | x[i] >> bit & 1
    return key


def _sort(parts: int):
    """Turns vectors into chunks with their blocks; arrays are laid out part by part."""

    def chunk(batch: pa.Table) -> pa.RecordBatch:
        batch = batch.combine_chunks()
        x = batch["vector"].combine_chunks().flatten().to_numpy().reshape(len(batch), parts, -1)
        starts = np.arange(0, len(x), BLOCK)
        out: dict[str, list] = {c: [] for c in ("points", "places", "low", "high", "sums")}
        for p in range(parts):
            order = np.argsort(hilbert_keys(x[:, p]), kind="stable")
            mine = x[order, p]
            out["points"].append(mine)
            out["places"].append(order)
            out["low"].append(np.minimum.reduceat(mine, starts))
            out["high"].append(np.maximum.reduceat(mine, starts))
            out["sums"].append(np.add.reduceat(mine, starts, dtype=np.int64))
        kinds = {"sums": pa.int64()}
        flat = {c: np.concatenate([v.ravel() for v in values]) for c, values in out.items()}
        lists = [pa.ListArray.from_arrays([0, len(v)], pa.array(v).cast(kinds.get(c, pa.int32()))) for c, v in flat.items()]
        rows = batch["row"].combine_chunks()
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(rows)], rows), *lists], names=["rows", *flat])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                waiting.append(batch.slice(at, CHUNK))
                n += waiting[-1].num_rows
                if n >= CHUNK:
                    yield chunk(pa.Table.from_batches(waiting))
                    waiting, n = [], 0
        if n:
            yield chunk(pa.Table.from_batches(waiting))

    return run


def nearest_entries(points: np.ndarray, low: np.ndarray, high: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of ``book`` for every point, ties to the lower one, by its block's short list.

    Also returns for each block the one entry that its box leaves, or -1 where several are left.
    """
    near = (np.maximum(np.maximum(low[:, None] - book, book - high[:, None]), 0) ** 2).sum(2)
    far = (np.maximum(np.abs(book - low[:, None]), np.abs(high[:, None] - book)) ** 2).sum(2)
    listed = near <= far.min(1)[:, None]
    many = listed.sum(1)
    first = listed.argmax(1)
    entry = np.repeat(first, BLOCK)[: len(points)]
    entries = np.argsort(~listed, axis=1, kind="stable")  # the short list, in order, then the others
    padded = np.zeros((len(low) * BLOCK, points.shape[1]), np.int64)
    padded[: len(points)] = points
    padded = padded.reshape(len(low), BLOCK, -1)
    found = np.repeat(first, BLOCK).reshape(len(low), BLOCK)
    by = np.argsort(many, kind="stable")
    by = by[many[by] > 1]
    while len(by):  # blocks with lists of similar length are compared together
        width = int(many[by[0]]) * 3 // 2
        group = by[: min(int(np.searchsorted(many[by], width, side="right")), max(1, DISTANCES // (BLOCK * width * points.shape[1])))]
        width = int(many[group[-1]])
        mine = entries[group, :width]
        distance = ((padded[group][:, :, None] - book[mine][:, None]) ** 2).sum(3)
        distance[np.broadcast_to((np.arange(width) >= many[group][:, None])[:, None], distance.shape)] = np.iinfo(np.int64).max
        found[group] = np.take_along_axis(mine, distance.argmin(2), 1)
        by = by[len(group) :]
    entry = found.ravel()[: len(points)]
    return entry, np.where(many == 1, first, -1)


def _chunks(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple]:
    """Each chunk of a batch as its row number and its arrays by part."""
    parts, _, width = books.shape
    for i in range(batch.num_rows):
        arrays = [batch.column(c)[i].values.to_numpy().astype(np.int64) for c in ("points", "places", "low", "high", "sums")]
        yield i, arrays[0].reshape(parts, -1, width), arrays[1].reshape(parts, -1), *(a.reshape(parts, -1, width) for a in arrays[2:])


def _moments(books: np.ndarray):
    """Number and sums of the parts that are nearest to each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for _, points, _, low, high, sums in _chunks(batch, books):
                for p, book in enumerate(books):
                    entry, whole = nearest_entries(points[p], low[p], high[p], book)
                    count[p] += np.bincount(entry, minlength=len(book))
                    done = whole >= 0
                    np.add.at(total[p], whole[done], sums[p][done])
                    rest = ~np.repeat(done, BLOCK)[: len(entry)]
                    np.add.at(total[p], entry[rest], points[p][rest])
        part, entry = np.nonzero(count)
        lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * books.shape[2], pa.array(total[part, entry].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[part, entry]), lists], names=["part", "entry", "n", "total"])

    return run


def _encode(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, points, places, low, high, _ in _chunks(batch, books):
                codes, error = np.zeros((points.shape[1], len(books)), np.int64), np.zeros(points.shape[1], np.int64)
                for p, book in enumerate(books):
                    entry, _ = nearest_entries(points[p], low[p], high[p], book)
                    codes[places[p], p] = entry
                    error[places[p]] += ((points[p] - book[entry]) ** 2).sum(1)
                lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * len(books), pa.array(codes.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("rows")[i].values, lists, pa.array(error)], names=["row", "codes", "error"])

    return run


def compress(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component).

    The table has the other columns of ``vectors``, ``codes`` (an entry number per part) and
    ``error``, the squared distance to the coded vector in scaled components; columns
    of these names are replaced. Codebooks start from the vectors with the smallest ids;
    an entry that is nearest to nothing stays as it is.

    Left out are vectors that are null or empty, hold a null or non-finite component or one of
    2**26 or more after scaling, and those that differ in length from the one with the smallest id.
    That length must be a multiple of ``parts``. Rows with equal or null ids are coded like all others;
    null ids come last. An empty table gives an empty result.
    """
    others = [c for c in vectors.columns if c not in (vector, "codes", "error")]
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double") * SCALE) >= LARGEST)
    good = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(~F.exists(vector, bad))
    good = good.select(packed_row(others), F.col(vec_id).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))
    by_id = [F.col("id").asc_nulls_last(), F.col("vector")]
    first = good.orderBy(*by_id).first()
    width = len(first.vector) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    same = good.where(F.size("vector") == width)
    start = [r.vector for r in same.orderBy(*by_id).limit(entries).collect()]
    books = np.array(start, np.int64).reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    kept = StructType([StructField("rows", ArrayType(good.schema["row"].dataType)), *StructType.fromDDL(SORTED)])
    chunks = saved(same.select("row", "vector").mapInArrow(_sort(parts), kept), "vector-chunks")
    for _ in range(rounds):
        moments = chunks.drop("rows").mapInArrow(_moments(books), "part int, entry int, n bigint, total array<bigint>")
        sums = [F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(books.shape[2])]
        books = books.copy()
        for part, entry, n, *total in moments.groupBy("part", "entry").agg(F.sum("n").alias("n"), *sums).collect():
            books[part, entry] = np.array(total) // n
    coded = chunks.mapInArrow(_encode(books), row_schema(good, "codes array<int>, error bigint"))
    return coded.select(*unpacked_row(others), "codes", "error"), books
