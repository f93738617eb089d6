"""Exact nearest vectors by inner product, with a table of pivot distances.

Every vector's distances to a few dozen pivots are computed once. By the triangle
inequality, the largest difference between a query's and a candidate's distance
to any pivot is a lower bound on their own distance, which with their lengths
gives an upper bound on their inner product. A query evaluates candidates in the
order of that bound and stops, exactly, when the next bound is below its k-th
best score.

Queries and candidates meet in blocks, so neither side is ever held whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcast.llm.arrays import lists
from retailcast.llm.tables import saved

#: Rows of the pivot table.
PIVOTS = 32
#: Queries and candidates in one block.
QUERIES = 2_048
CANDIDATES = 16_384
#: Candidates evaluated at once; each further step takes twice as many.
STEP = 256

FOUND = "query_id bigint, vec_id bigint, score bigint"


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    width = max(width or 0, int(size.max(initial=1)))
    out = np.zeros((len(size), width))
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = column.flatten().to_numpy()
    return out


def _distances(pivots: np.ndarray):
    def run(batches):
        for batch in batches:
            x = _matrix(batch.column("vector"), pivots.shape[1])
            p = np.pad(pivots, ((0, 0), (0, x.shape[1] - pivots.shape[1])))
            d = np.sqrt(np.maximum((x**2).sum(1)[:, None] + (p**2).sum(1) - 2 * x @ p.T, 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(d.ravel(), np.full(len(x), len(p)))], names=[*batch.schema.names, "pivots"])

    return run


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table["asks"].to_numpy(zero_copy_only=False)
        ids, vectors = table["vec_id"].to_numpy(), _matrix(table["vector"].combine_chunks())
        pivots, square = _matrix(table["pivots"].combine_chunks()), (vectors**2).sum(1)
        order = np.flatnonzero(~asks)[np.argsort(ids[~asks], kind="stable")]
        ids_c, x, pivots_c, square_c = ids[order], vectors[order], pivots[order], square[order]
        out = []
        for q in np.flatnonzero(asks).tolist():
            apart = np.abs(pivots_c - pivots[q]).max(1, initial=0)
            # distances are rounded, so the bound gets a little room
            bound = (square_c + square[q] - np.maximum(apart * (1 - 1e-9) - 1e-3, 0) ** 2) / 2 + 1
            bound[ids_c == ids[q]] = -np.inf
            by_bound = np.argsort(-bound, kind="stable")
            by_bound = by_bound[: np.count_nonzero(bound > -np.inf)]
            best, at, step = np.zeros((0, 2), np.int64), 0, STEP
            while at < len(by_bound) and (len(best) < k or bound[by_bound[at]] >= best[k - 1, 0]):
                rows = by_bound[at : at + step]
                scores = (x[rows] @ vectors[q]).astype(np.int64)
                best = np.concatenate([best, np.stack([scores, ids_c[rows]], 1)])
                best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
                at, step = at + step, 2 * step
            out.append((np.full(len(best), ids[q]), best[:, 1], best[:, 0]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all rows but its own.

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id),
    ``vec_id`` and ``score``. Components are whole numbers with products below
    2**53. Vectors that are null, or hold a null or non-finite component, and rows
    without id take no part; rows that repeat count once.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    whole = whole.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(bad, F.lit(True))).distinct()
    whole = whole.withColumn("asks", F.coalesce(is_query, F.lit(False)))
    chosen = [r.vector for r in whole.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).collect()]
    width = max(map(len, chosen), default=1)
    pivots = np.array([v + [0.0] * (width - len(v)) for v in chosen] or [[0.0]])
    table = saved(whole.mapInArrow(_distances(pivots), "vec_id bigint, vector array<double>, asks boolean, pivots array<double>"), "pivot-table")

    n = table.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("queries")).first()
    blocks, groups = max(1, -(-n["all"] // CANDIDATES)), max(1, -(-n["queries"] // QUERIES))
    own = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = table.withColumn("asks", F.lit(False)).withColumn("block", own(blocks)).withColumn("group", every(groups))
    queries = table.where("asks").withColumn("group", own(groups)).withColumn("block", every(blocks))
    both = candidates.select(*table.columns, F.col("block").cast("int"), F.col("group").cast("int")).union(
        queries.select(*table.columns, F.col("block").cast("int"), F.col("group").cast("int"))
    )
    found = both.groupBy("block", "group").applyInArrow(_search(k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
