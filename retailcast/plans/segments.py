"""Customer segmentation: k-means, its elbow curve and silhouettes, and a
principal-component projection.

Points are feature rows without NULLs, unscaled, with Euclidean distance.
The feature table is hash-partitioned by customer, sorted within each
partition and checkpointed before any fit, so a seeded fit sees the same
rows in the same order in every run, however the upstream shuffles
delivered them, and repeated fits do not recompute the features.

k-means uses MLlib (k-means|| start); several seeds are fitted and the one
with the lowest within-cluster sum of squares is kept. The silhouette needs
mean distances from every point to every cluster. Exact values compare all
pairs, which does not scale; instead every cluster is summarised by at most
``cells`` micro-cells (a finer k-means), a table of bounded size that is
broadcast to the tasks, and each point's mean distance to a cluster is the
count-weighted mean distance to that cluster's cell centroids.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailcast.session import checkpoint_root

#: Points that one task reads. A fit is hundreds of short jobs, whose time is that of starting their tasks.
POINTS_PER_TASK = 100_000
#: Yearly buyer features that segment customers.
SEGMENT_FEATURES = ("n_lines", "sum_sold", "mean_sold", "sum_discount")


def feature_points(df: DataFrame, features: Sequence[str], key: str = "customer_id",
                   partitions: int | None = None) -> DataFrame:
    """Rows with every feature present, as ``key``, the features and a
    ``features`` vector, in a fixed, checkpointed layout."""
    spark = df.sparkSession
    checkpoint_root(spark)
    rows = df.select(key, *[F.col(c).cast("double").alias(c) for c in features]).na.drop("any", subset=list(features))
    rows = rows.checkpoint(eager=True)
    n = partitions or max(1, -(-rows.count() // POINTS_PER_TASK))
    laid_out = rows.repartition(n, key).sortWithinPartitions(key)
    vec = VectorAssembler(inputCols=list(features), outputCol="features").transform(laid_out)
    return vec.checkpoint(eager=True)


def best_kmeans(points: DataFrame, k: int, seed: int, starts: int, max_iter: int = 300) -> KMeansModel:
    """The fit with the lowest within-cluster sum of squares among
    ``starts`` seeded k-means|| runs, which run side by side. Costs that differ by rounding alone are
    equal, and then the first seed wins, so a rerun gives the same numbers to the clusters."""
    def fit(s: int) -> KMeansModel:
        return KMeans(k=k, seed=seed + s, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(points)

    with ThreadPoolExecutor(max_workers=max(1, starts)) as pool:
        fitted = [(m.summary.trainingCost, m) for m in pool.map(fit, range(starts))]
    least = min(cost for cost, _ in fitted)
    return next(m for cost, m in fitted if cost <= least * (1 + 1e-9))


def total_sum_of_squares(points: DataFrame, features: Sequence[str]) -> float:
    """Sum of squared distances to the mean: the exact one-cluster cost."""
    row = points.agg(*[(F.var_pop(c) * F.count(c)).alias(c) for c in features]).first()
    return float(sum(v or 0.0 for v in row))


def kmeans_elbow(points: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int,
                 starts: int) -> DataFrame:
    """Within-cluster sum of squares per k; k = 1 is exact."""
    costs = []
    for k in ks:
        wss = total_sum_of_squares(points, features) if k == 1 else best_kmeans(points, k, seed, starts).summary.trainingCost
        costs.append((int(k), float(wss)))
    return points.sparkSession.createDataFrame(costs, "k int, wss double")


def assign_segments(points: DataFrame, k: int, seed: int, starts: int, key: str = "customer_id") -> DataFrame:
    """Each point's nearest centre of the best k-means fit, as ``cluster``."""
    model = best_kmeans(points, k, seed, starts)
    return model.transform(points).select(key, F.col("cluster").cast("int").alias("cluster"))


def segment_profile(assigned: DataFrame, df: DataFrame, features: Sequence[str],
                    key: str = "customer_id") -> DataFrame:
    """Members and the mean of each feature per cluster."""
    joined = assigned.join(df, key)
    return joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_customers"), *[F.avg(c).alias(f"mean_{c}") for c in features]
    )


def _cell_summary(points: DataFrame, clusters: DataFrame, cells: DataFrame, features: Sequence[str],
                  key: str) -> np.ndarray:
    """Rows (cluster, count, centroid...) of every non-empty (cluster, cell)."""
    joined = points.join(clusters, key).join(cells, key)
    summary = joined.groupBy("cluster", "cell").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in features]
    )
    # At most (clusters x cells) rows: bounded by the parameters, not the data.
    return np.array([[r["cluster"], r["n"], *[r[c] for c in features]] for r in summary.collect()], dtype=float)


def _silhouette_fn(summary: np.ndarray, features: Sequence[str]):
    cluster_of = summary[:, 0].astype(int)
    counts = summary[:, 1]
    centres = summary[:, 2:]
    labels = np.unique(cluster_of)
    sizes = {int(c): counts[cluster_of == c].sum() for c in labels}

    def run(batches):
        import pandas as pd

        for pdf in batches:
            x = pdf[list(features)].to_numpy(dtype=float)
            own = pdf["cluster"].to_numpy(dtype=int)
            sums = np.zeros((len(x), len(labels)))
            for lo in range(0, len(x), 1024):
                part = x[lo:lo + 1024]
                d = np.sqrt(((part[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)) * counts[None, :]
                sums[lo:lo + 1024] = np.stack([d[:, cluster_of == c].sum(axis=1) for c in labels], axis=1)
            size = np.array([sizes[int(c)] for c in labels])
            col = {int(c): i for i, c in enumerate(labels)}
            idx = np.array([col[int(c)] for c in own])
            own_size = size[idx]
            a = np.where(own_size > 1, sums[np.arange(len(x)), idx] / np.maximum(own_size - 1, 1), 0.0)
            others = sums / size[None, :]
            others[np.arange(len(x)), idx] = np.inf
            b = others.min(axis=1)
            denom = np.maximum(a, b)
            s = np.where((own_size > 1) & (denom > 0) & np.isfinite(b), (b - a) / np.where(denom > 0, denom, 1), 0.0)
            yield pd.DataFrame({"silhouette": s})

    return run


def mean_silhouette(points: DataFrame, clusters: DataFrame, cells: DataFrame, features: Sequence[str],
                    key: str = "customer_id") -> float:
    """Mean Euclidean silhouette, with each cluster summarised by its cells."""
    summary = _cell_summary(points, clusters, cells, features, key)
    labelled = points.join(clusters, key).select(*features, "cluster")
    per_point = labelled.mapInPandas(_silhouette_fn(summary, features),
                                     T.StructType([T.StructField("silhouette", T.DoubleType())]))
    return float(per_point.agg(F.avg("silhouette")).first()[0] or 0.0)


def silhouette_scores(points: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int, starts: int,
                      cells: int = 200, key: str = "customer_id") -> DataFrame:
    """Mean silhouette of the best k-means partition for each k."""
    fine = KMeans(k=cells, seed=seed, maxIter=50, featuresCol="features", predictionCol="cell").fit(points)
    cell_of = fine.transform(points).select(key, "cell")
    out = []
    for k in ks:
        clusters = assign_segments(points, k, seed, starts, key)
        out.append((int(k), mean_silhouette(points, clusters, cell_of, features, key)))
    return points.sparkSession.createDataFrame(out, "k int, silhouette double")


def principal_components(points: DataFrame, features: Sequence[str], k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Feature means and the top ``k`` unit eigenvectors of the covariance
    (columns), each signed so its largest-magnitude loading is positive.

    The means and the covariance matrix are one Spark aggregate; only that
    small matrix reaches the driver.
    """
    cols = list(features)
    aggs = [F.avg(c).alias(f"m_{c}") for c in cols]
    aggs += [F.covar_pop(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = points.agg(*aggs).first()
    means = np.array([row[f"m_{c}"] for c in cols], dtype=float)
    cov = np.zeros((len(cols), len(cols)))
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"]
    values, vectors = np.linalg.eigh(cov)
    top = vectors[:, np.argsort(values)[::-1][:k]]
    for j in range(top.shape[1]):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] = -top[:, j]
    return means, top


def pca_projection(points: DataFrame, features: Sequence[str], k: int = 2, key: str = "customer_id") -> DataFrame:
    """Each point's centred features projected on the top ``k`` components,
    as columns ``pc1`` .. ``pck``."""
    means, comps = principal_components(points, features, k)
    pcs = []
    for j in range(comps.shape[1]):
        terms = [(F.col(c) - F.lit(float(means[i]))) * F.lit(float(comps[i, j])) for i, c in enumerate(features)]
        pcs.append(sum(terms[1:], terms[0]).alias(f"pc{j + 1}"))
    return points.select(key, *pcs)
