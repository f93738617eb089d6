"""Later-date evaluation, drift, test read-out and segment density, on small
rows worked by hand and on the test tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailcast.jobs import models, panels, profiling, segments
from retailcast.jobs.common import lines
from retailcast.plans import propensity
from retailcast.plans.profiling import feature_drift
from retailcast.sources.samples import SAMPLE_FEATURES

DAY = dt.date(2018, 3, 18)


def test_eval_samples_keep_recent_buyers_only(spark, sf0001):
    got = models.eval_samples(spark, sf0001)
    assert got.columns == ["customer_id", "department_name", "ref_date", "outcome", *SAMPLE_FEATURES]
    ls = lines(spark, sf0001)
    last = ls.filter(F.col("order_date").between("2018-03-17", "2018-04-17")).agg(F.max("order_date")).first()[0]
    ref = last - dt.timedelta(days=30)
    recent = ls.filter(F.col("is_emailable") & F.col("department_name").isin(*propensity.TARGET_DEPARTMENTS)
                       & F.col("order_date").between(ref - dt.timedelta(days=60), ref)).select("customer_id").distinct()
    assert got.select("ref_date").distinct().first()[0] == ref
    assert got.count() == 4 * recent.count() == 4 * got.join(recent, "customer_id").select("customer_id").distinct().count()
    bought = ls.filter((F.datediff("order_date", F.lit(ref)) >= 0) & (F.datediff("order_date", F.lit(ref)) < 30))
    buys = bought.select("customer_id", "department_name").distinct().join(got, ["customer_id", "department_name"])
    assert buys.count() == got.agg(F.sum("outcome")).first()[0] == buys.filter("outcome = 1").count()
    assert models.PP.model_samples(ls.limit(0), models.EVAL_RUN, SAMPLE_FEATURES).schema == got.schema
    assert models.PP.model_samples(ls.limit(0), models.EVAL_RUN, SAMPLE_FEATURES).count() == 0


def test_drift_against_numpy(spark):
    a, b = np.array([0.0, 1, 1, 2, 5]), np.array([1.0, 1, 3])
    frame = lambda x: spark.createDataFrame([(float(v), 7.0) for v in x], "x double, fixed double")
    got = {r.feature: r for r in feature_drift(frame(a), frame(b), ["x", "fixed"]).collect()}
    gap = max(abs((a <= v).mean() - (b <= v).mean()) for v in [*a, *b])
    assert got["x"].max_gap == pytest.approx(gap) and got["x"].sd_train == pytest.approx(a.std())
    assert got["x"].mean_shift == pytest.approx((b.mean() - a.mean()) / a.std())
    assert got["fixed"].max_gap == 0 and got["fixed"].mean_shift is None
    none = {r.feature: r for r in feature_drift(frame(a), frame([]), ["x", "fixed"]).collect()}
    assert (none["x"].n_production, none["x"].max_gap, none["x"].mean_shift) == (0, None, None)


def test_segment_density_adds_up(spark, sf0001):
    got = segments.segment_density(spark, sf0001).cache()
    n = panels.next_period_target(spark, sf0001).count()
    totals = got.groupBy("column_a", "column_b").agg(F.sum("n").alias("n")).collect()
    assert len(totals) == 15 and {r.n for r in totals} == {n}
    cells = got.filter("column_a = 'sum_sold' and column_b = 'next_count'").groupBy(F.col("bin_a").alias("bin_x"), F.col("bin_b").alias("bin_y")).agg(F.sum("n").alias("n"))
    assert cells.exceptAll(profiling.pair_density(spark, sf0001)).count() == 0
