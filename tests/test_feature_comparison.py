"""Window features at given customers and dates, and the comparison of two feature sets."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from retailcast.jobs.common import lines
from retailcast.jobs.propensity import TRAIN_RUN
from retailcast.plans import propensity as P


def test_features_at_given_rows_equal_those_of_the_sample_run(spark, sf0001):
    ls = lines(spark, sf0001, P.LINE_COLUMNS)
    samples = P.feature_rows(ls, TRAIN_RUN, P.feature_columns(TRAIN_RUN)).filter("department_name = 'Pants'").cache()
    run = replace(TRAIN_RUN, departments=("Pants",), missing_days=TRAIN_RUN.default_days)
    asked = samples.select("customer_id", "ref_date")
    got = P.features_at(ls, asked.union(asked.limit(5)), run)
    assert got.columns == samples.columns and got.count() == samples.count() > 0
    assert got.exceptAll(samples).count() == 0


def test_features_at_reach_back_before_the_range(spark, sf0001):
    ls = lines(spark, sf0001, P.LINE_COLUMNS)
    day = dt.date(2018, 1, 10)
    run = P.SampleConfig(start=day, end=day, departments=("Pants",), missing_days=99)
    one = ls.filter(F.col("order_date").between("2017-12-01", "2018-01-09")).select("customer_id").first()[0]
    rows = spark.createDataFrame([(one, day), (-1, day)], "customer_id bigint, ref_date date")
    got = {r.customer_id: r for r in P.features_at(ls, rows, run).collect()}
    n = ls.filter((F.col("customer_id") == one) & F.col("order_date").between("2017-11-12", "2018-01-09")).count()
    assert got[one].num_past_orders == n > 0
    assert (got[-1].num_past_orders, got[-1].most_recent_past_order_days_ago, got[-1].user_age) == (0, 99, 0)
