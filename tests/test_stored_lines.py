"""Order lines that are cleaned and stored once, and the jobs that read them."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from retailcast.jobs import common, panels
from retailcast.plans import panels as P
from retailcast.sources.order_lines import BUCKETED_BY


def plan_of(df) -> str:
    df.collect()  # the final plan is known once it has run
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def folder(sf0001, tmp_path):
    """A data folder of its own, so that storing its lines doesn't change other tests."""
    shutil.copy(f"{sf0001}/order_lines.parquet", tmp_path / "order_lines.parquet")
    return str(tmp_path)


def test_storing_again_takes_up_changed_lines(spark, folder):
    before = common.store_lines(spark, folder).count()
    raw = common.raw_lines(spark, folder)
    one = raw.filter("ilink rlike '^[0-9]+$'").limit(1).withColumn("order_key", F.lit(-5).cast("long"))
    raw.unionByName(one).write.parquet(f"{folder}/new")
    os.replace(f"{folder}/order_lines.parquet", f"{folder}/old")
    os.replace(f"{folder}/new", f"{folder}/order_lines.parquet")
    assert common.lines(spark, folder).count() == before
    assert common.store_lines(spark, folder).count() == before + 1 == common.lines(spark, folder).count()


def test_a_large_customer_is_spread_over_all_buckets(spark, folder):
    stored = common.bucketed_lines(spark, folder, ["customer_id", "order_date", "shipped_qty"])
    house = stored.groupBy("customer_id").count().orderBy(F.desc("count")).first()
    assert house["count"] > 0.05 * stored.count()
    per_bucket = stored.groupBy(F.input_file_name().alias("file")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("customer_id") == house.customer_id).alias("house")
    )
    found = per_bucket.collect()
    assert len(found) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert all(0 < r.house < min(0.4 * house["count"], r.n) for r in found)


def test_daily_sums_of_stored_lines_need_no_shuffle(spark, folder):
    stored = common.bucketed_lines(spark, folder, [*BUCKETED_BY, "shipped_qty"])
    daily = stored.groupBy(*BUCKETED_BY).agg(F.sum("shipped_qty"))
    assert "Exchange" not in plan_of(daily)


def test_baseline_dataset_reads_lines_once(spark, sf0001):
    refs = common.order_dates(spark, sf0001, panels.ROLLING.start, panels.ROLLING.end)
    plan = plan_of(P.baseline_dataset(common.lines(spark, sf0001, P.LINE_COLUMNS), refs, panels.ROLLING)).split("Initial Plan")[0]
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2 and all("GreaterThanOrEqual(order_date" in s for s in scans)
