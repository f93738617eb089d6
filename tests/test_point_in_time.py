"""Point-in-time properties of the training samples: no feature sees a line
on or after its reference date, results do not depend on partitioning, and
window edges fall where they should (hand-worked)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailcast.jobs import propensity as J
from retailcast.jobs.common import lines
from retailcast.plans import propensity as P

MONEY = ("shipped_sold_amt", "shipped_cost_amt", "original_retail_price_amt")


def _features(df):
    return df.drop("outcome")


def test_later_lines_change_no_feature(spark, sf0001):
    ls = lines(spark, sf0001)
    lo, hi = P.reference_bounds(ls, J.TRAIN_RUN)
    cut = lo + dt.timedelta(days=(hi - lo).days // 2)
    later = F.col("order_date") >= F.lit(cut)
    changed = ls
    for m in MONEY:
        changed = changed.withColumn(m, F.when(later, (F.col(m) * 3 + 1).cast("decimal(18,2)")).otherwise(F.col(m)))
    base = _features(P.training_samples(ls, J.TRAIN_RUN))
    other = _features(P.training_samples(changed, J.TRAIN_RUN))
    upto = F.col("ref_date") <= F.lit(cut)
    assert base.filter(upto).exceptAll(other.filter(upto)).count() == 0
    assert other.filter(upto).exceptAll(base.filter(upto)).count() == 0
    # The change is visible once the window reaches it.
    assert base.filter(~upto).exceptAll(other.filter(~upto)).count() > 0


def test_partitioning_does_not_matter(spark, sf0001):
    ls = lines(spark, sf0001)
    a = P.training_samples(ls, J.TRAIN_RUN)
    b = P.training_samples(ls.repartition(13, "order_key"), J.TRAIN_RUN)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_window_edges_by_hand(spark, sf0001):
    schema = lines(spark, sf0001).schema
    r = dt.date(2018, 4, 15)

    def line(customer, day, department, sold="10.00"):
        row = {f.name: None for f in schema.fields}
        row.update(customer_id=customer, order_key=customer * 1000 + day.toordinal() % 1000, order_date=day,
                   loaded_at=dt.datetime.combine(day, dt.time()), department_name=department, is_emailable=True,
                   shipped_sold_amt=Decimal(sold))
        return row

    # Order lines made up for the test: one customer fixes the data extent,
    # the other buys Dresses on days around r.
    days = {k: r + dt.timedelta(days=k) for k in (-60, -59, -1, 0, 29, 30)}
    rows = [line(1, dt.date(2018, 1, 1), "Pants"), line(1, dt.date(2018, 6, 30), "Pants")]
    rows += [line(2, d, "Dresses") for d in days.values()]
    df = spark.createDataFrame(rows, schema)
    cfg = P.SampleConfig(start=dt.date(2018, 1, 1), end=dt.date(2018, 6, 30), lookback=60, lookahead=30)
    got = {(x.customer_id, x.department_name, x.ref_date): x for x in P.training_samples(df, cfg).collect()}
    at_r = got[(2, "Dresses", r)]
    # Lines 59 days and 1 day before count; 60 days before and the day itself do not.
    assert at_r.num_past_orders == 2 and at_r.num_past_orders_in_department == 2
    assert at_r.sum_past_shipped_sold_amt == 20.0
    assert at_r.most_recent_past_order_days_ago == 1.0
    assert at_r.avg_days_between_orders == 58.0
    # The label window is [r, r + 30): the day itself counts.
    assert at_r.outcome == 1
    assert got[(2, "Pants", r)].outcome == 0 and got[(2, "Pants", r)].num_past_orders_in_department == 0
    nxt = got[(2, "Dresses", r + dt.timedelta(days=1))]
    assert nxt.num_past_orders == 2 and nxt.most_recent_past_order_days_ago == 1.0
    # At r + 30 that day's line is ahead (the label) and the one at r + 29 is the latest behind.
    late = got[(2, "Dresses", days[30])]
    assert late.outcome == 1 and late.most_recent_past_order_days_ago == 1.0
