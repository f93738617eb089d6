"""Segmentation against brute-force numpy on the same points."""

from __future__ import annotations

import numpy as np
import pytest

from retailcast.jobs import panels
from retailcast.jobs import segments as J
from retailcast.plans import segments as P


@pytest.fixture(scope="module")
def points(spark, sf001):
    return P.feature_points(panels.next_period_target(spark, sf001), P.SEGMENT_FEATURES)


@pytest.fixture(scope="module")
def matrix(points):
    pdf = points.select("customer_id", *P.SEGMENT_FEATURES).toPandas().sort_values("customer_id")
    return pdf["customer_id"].to_numpy(), pdf[list(P.SEGMENT_FEATURES)].to_numpy(dtype=float)


def _wss(x, labels):
    return sum(((x[labels == c] - x[labels == c].mean(axis=0)) ** 2).sum() for c in np.unique(labels))


def _lloyd_best(x, k, starts=20, seed=0):
    """Best of several k-means++ Lloyd runs in numpy: an upper bound of the optimum."""
    rng = np.random.default_rng(seed)
    best = np.inf
    for _ in range(starts):
        centres = [x[rng.integers(len(x))]]
        for _ in range(1, k):
            d2 = np.min(((x[:, None, :] - np.array(centres)[None]) ** 2).sum(axis=2), axis=1)
            centres.append(x[rng.choice(len(x), p=d2 / d2.sum())])
        c = np.array(centres)
        for _ in range(300):
            lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(axis=2), axis=1)
            new = np.array([x[lab == j].mean(axis=0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, _wss(x, lab))
    return best


def test_elbow(points, matrix):
    _, x = matrix
    got = {r.k: r.wss for r in P.kmeans_elbow(points, P.SEGMENT_FEATURES, range(1, 9), 42, 4).collect()}
    assert got[1] == pytest.approx(((x - x.mean(axis=0)) ** 2).sum(), rel=1e-9)
    for k in range(2, 9):
        assert got[k] <= _lloyd_best(x, k) * 1.05
        assert got[k] <= got[k - 1] * (1 + 1e-9)


def test_segments_are_nearest_centre_partitions(spark, sf001, matrix):
    ids, x = matrix
    assigned = J.segment_customers(spark, sf001).toPandas().set_index("customer_id").loc[ids, "cluster"].to_numpy()
    assert set(np.unique(assigned)) <= {0, 1, 2}
    centres = np.array([x[assigned == c].mean(axis=0) for c in np.unique(assigned)])
    labels = np.unique(assigned)
    nearest = labels[np.argmin(((x[:, None, :] - centres[None]) ** 2).sum(axis=2), axis=1)]
    assert (nearest == assigned).mean() > 0.999
    assert _wss(x, assigned) <= _lloyd_best(x, 3) * 1.05
    # The profile is the same assignment, member for member.
    prof = {r.cluster: r for r in J.segment_profile(spark, sf001).collect()}
    for c in labels:
        assert prof[c].n_customers == (assigned == c).sum()
        assert prof[c].mean_sum_sold == pytest.approx(x[assigned == c, 1].mean(), rel=1e-9)


def _silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = np.zeros(len(x))
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in np.unique(labels) if c != labels[i])
        out[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return out.mean()


@pytest.mark.parametrize("k", [2, 3, 4])
def test_silhouette_close_to_exact(points, matrix, k):
    ids, x = matrix
    clusters = P.assign_segments(points, k, 42, 2)
    labels = clusters.toPandas().set_index("customer_id").loc[ids, "cluster"].to_numpy()
    cells = P.KMeans(k=200, seed=42, maxIter=50, featuresCol="features", predictionCol="cell").fit(points)
    got = P.mean_silhouette(points, clusters, cells.transform(points).select("customer_id", "cell"),
                            P.SEGMENT_FEATURES)
    assert abs(got - _silhouette(x, labels)) < 0.05


def test_pca_matches_numpy(points, matrix):
    ids, x = matrix
    got = P.pca_projection(points, P.SEGMENT_FEATURES).toPandas().set_index("customer_id").loc[ids]
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(centred.T))
    top = vectors[:, np.argsort(values)[::-1][:2]]
    for j in range(2):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] *= -1
    expected = centred @ top
    np.testing.assert_allclose(got[["pc1", "pc2"]].to_numpy(), expected, rtol=1e-7, atol=1e-6)


def test_few_points_lie_in_one_task(spark):
    rows = spark.range(1000).selectExpr("id AS customer_id", "id % 7 AS a").repartition(8)
    points = P.feature_points(rows, ["a"])
    assert points.count() == 1000 and points.rdd.getNumPartitions() == 1
