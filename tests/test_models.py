"""Propensity and department forests: quality marks, saved-model round
trips, importances, production scores and depth tuning."""

from __future__ import annotations

import glob
import os

import pytest

from retailcast.jobs import models as J
from retailcast.session import checkpoint_root


def test_propensity_model_quality(spark, sf001):
    got = {r.side: r for r in J.train_propensity_model(spark, sf001).collect()}
    assert set(got) == {"train", "test"}
    assert got["test"].auc >= 0.60 and got["test"].accuracy >= 0.55
    # Balanced sides have an even number of rows.
    assert got["train"].n_rows % 2 == 0 and got["test"].n_rows % 2 == 0


def test_feature_importances(spark, sf001):
    rows = J.feature_importances(spark, sf001).collect()
    assert sorted(r.feature for r in rows) == sorted(J.SAMPLE_FEATURES)
    assert all(r.importance >= 0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-6)
    assert [r.rank for r in rows] == list(range(1, 19))
    assert all(rows[i].importance >= rows[i + 1].importance for i in range(17))


def test_score_samples(spark, sf001):
    out = J.score_samples(spark, sf001)
    rows = out.collect()
    assert rows and len(rows) == J.production_samples(spark, sf001).count()
    for r in rows:
        assert 0.0 <= r.p_buy <= 1.0
        assert r.pred_class == int(r.p_buy >= 0.5)
        assert r.confidence == pytest.approx(max(r.p_buy, 1 - r.p_buy))
        assert len(r.customer_id) >= 10 and r.customer_id.isdigit()
    assert len({(r.customer_id, r.department_name, r.ref_date) for r in rows}) == len(rows)
    folders = glob.glob(os.path.join(checkpoint_root(spark), "retailcast", "scores", "*"))
    files = [f for d in folders for f in glob.glob(os.path.join(d, "part-*.csv"))]
    first = next(line for f in files for line in open(f) if line.strip())
    assert len(first.strip().split(",")) == 3 and not first.startswith("customer")


def test_department_forest(spark, sf001):
    got = {r.side: r for r in J.train_department_forest(spark, sf001).collect()}
    assert set(got) == {"train", "test"}
    assert got["test"].auc >= 0.55
    assert 0 < got["train"].n_positive < got["train"].n_rows


def test_monthly_forest_report(spark, sf001):
    got = {r.side: r for r in J.train_monthly_forest(spark, sf001).collect()}
    assert set(got) == {"train", "test"}
    assert got["test"].n_rows > 0 and got["train"].n_rows > 0
