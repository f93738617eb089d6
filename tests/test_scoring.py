"""Score evaluation and campaign jobs against DuckDB SQL, plus A/B laws."""

from __future__ import annotations

import datetime as dt

import pytest

from retailcast.jobs import scoring as J
from retailcast.sources.scores import latest_scores, load_scores
from tests.oracle import assert_same, duckdb_frame

CASES = [
    ("load_score_export", J.LOAD_SCORE_EXPORT_SQL),
    ("accuracy_vs_chance", J.ACCURACY_VS_CHANCE_SQL),
    ("confusion_matrix", J.CONFUSION_MATRIX_SQL),
    ("binary_rates", J.BINARY_RATES_SQL),
    ("classification_report", J.CLASSIFICATION_REPORT_SQL),
    ("roc_curve", J.ROC_CURVE_SQL),
    ("roc_auc", J.ROC_AUC_SQL),
    ("running_hits", J.RUNNING_HITS_SQL),
    ("precision_at_k", J.PRECISION_AT_K_SQL),
    ("score_percentiles", J.SCORE_PERCENTILES_SQL),
    ("best_department_per_customer", J.BEST_DEPARTMENT_PER_CUSTOMER_SQL),
    ("campaign_list", J.CAMPAIGN_LIST_SQL),
    ("lift_at_k", J.LIFT_AT_K_SQL),
    ("top_department_buyers", J.TOP_DEPARTMENT_BUYERS_SQL),
    ("ab_eligible", J.AB_ELIGIBLE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(J, name)(spark, sf001), duckdb_frame(sf001, sql), rel=1e-9, abs_=1e-9)


def _export(spark, rows):
    return spark.createDataFrame(
        rows, "ilink string, department_name string, reference_date date, p_buy double, true_class int, model_run string"
    )


def test_load_scores_resolves_repeats(spark):
    d = dt.date(2018, 4, 1)
    raw = _export(
        spark,
        [
            ("42", "Pants", d, 0.3, 0, "run_a"),
            ("0000000042", "Pants", d, 0.9, 1, "run_b"),  # padded id, later run wins
            ("42", "Pants", d, 0.7, 0, "run_b"),
            ("42", "Dresses", d, None, 1, "run_b"),  # no score: dropped
            ("7", "Dresses", d, 0.5, 1, "run_a"),
            ("7", "Dresses", d, 0.5, 1, "run_a"),  # exact repeat
        ],
    )
    got = {(r.customer_id, r.department_name): (r.p_buy, r.true_class, r.model_run) for r in load_scores(raw).collect()}
    assert got == {(42, "Pants"): (0.9, 1, "run_b"), (7, "Dresses"): (0.5, 1, "run_a")}


def test_latest_scores_keeps_latest_date_only(spark):
    raw = _export(
        spark,
        [
            ("1", "Pants", dt.date(2018, 4, 1), 0.2, 1, "r"),
            ("1", "Dresses", dt.date(2018, 5, 1), 0.8, 0, "r"),
            ("2", "Pants", dt.date(2018, 4, 1), 0.6, 1, "r"),
        ],
    )
    got = {(r.customer_id, r.department_name) for r in latest_scores(load_scores(raw)).collect()}
    assert got == {(1, "Dresses"), (2, "Pants")}
