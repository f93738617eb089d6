"""Segmentation jobs over the yearly Pants buyers' features.

The points are the buyers of ``next_period_target`` with their yearly line
count, sold total, mean sold per line and discount total; the next-period
count is never a feature, only a profiled outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailcast.jobs import panels
from retailcast.plans import profiling
from retailcast.plans import segments as P

#: Seed of the first k-means start; later starts use the following seeds.
SEED = 42
#: k-means starts per k; the lowest-cost fit is kept.
STARTS = 10
#: Segments of ``segment_customers``.
SEGMENTS = 3
ELBOW_KS = tuple(range(1, 9))
SILHOUETTE_KS = (2, 3, 4)
PROFILED = ("n_lines", "sum_sold", "mean_sold", "sum_discount", "next_count")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.feature_points(panels.next_period_target(spark, data_dir), P.SEGMENT_FEATURES)


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.kmeans_elbow(_points(spark, data_dir), P.SEGMENT_FEATURES, ELBOW_KS, SEED, STARTS)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.assign_segments(_points(spark, data_dir), SEGMENTS, SEED, STARTS)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.segment_profile(segment_customers(spark, data_dir), panels.next_period_target(spark, data_dir), PROFILED)


def segment_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each segment spreads over every feature and pair of features."""
    buyers = segment_customers(spark, data_dir).join(panels.next_period_target(spark, data_dir), "customer_id")
    return profiling.density_by_group(buyers, "cluster", PROFILED)


def silhouette_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.silhouette_scores(_points(spark, data_dir), P.SEGMENT_FEATURES, SILHOUETTE_KS, SEED, STARTS)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pca_projection(_points(spark, data_dir), P.SEGMENT_FEATURES, 2)
