"""Extract parsing, JSON samples, daily loads and cohort export."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retailcast.jobs import customers, ingest as J
from retailcast.sources import extracts as X
from retailcast.sources import samples as S
from retailcast.sources.scores import read_scores, write_scores
from retailcast.streaming import load_days as L
from tests.oracle import assert_same, duckdb_frame

CASES = [
    ("parse_order_extracts", J.PARSE_ORDER_EXTRACTS_SQL),
    ("quarantine_malformed_lines", J.QUARANTINE_MALFORMED_LINES_SQL),
    ("read_sample_records", J.READ_SAMPLE_RECORDS_SQL),
    ("export_department_cohorts", J.EXPORT_DEPARTMENT_COHORTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(J, name)(spark, sf001), duckdb_frame(sf001, sql), rel=1e-9, abs_=1e-9)


HEADER = "Ilink,ORDER_KEY,order_date,department_name,is_emailable_ind,shipped_sold_amt,shipped_cost_amt," \
         "shipped_qty,pay_type_cd,master_channel,class_name,comment_txt"


def test_comma_extract_with_quotes(spark):
    # Made-up extract lines for the test, covering quoting and malformed rows.
    rows = [
        ("a.csv", 0, HEADER),
        ("a.csv", 1, '42,7,2017-3-9,Pants,Y,10.50,,2,HOUSE,R,"Pants, slim","said ""hi"""'),
        ("a.csv", 2, ',8,2017-03-09,Pants,Y,1,1,1,HOUSE,R,x,'),
        ("a.csv", 3, '43,9,2017-03-09,Pants,Y,1,1'),
        ("a.csv", 4, '44,10,bad-date,Dresses,N,,2.25,,CASH,D,,'),
        ("a.csv", 4, '44,10,bad-date,Dresses,N,,2.25,,CASH,D,,'),
        ("b.txt", 0, HEADER.replace(",", "|")),
        ("b.txt", 1, "0000000045|11|2018-01-02|Knit Tops|Y|5|2|1|DEBIT|D|it's|tab\there"),
        ("b.txt", 2, "46|12|2018-01-02|Knit Tops|Y|5|2|1|DEBIT|D|a|b|extra"),
    ]
    feed = spark.createDataFrame(rows, "file_name string, line_no bigint, raw_line string")
    c = X.classify_lines(feed)
    kept = {(r.file_name, r.line_no): r for r in X.kept_lines(c).collect()}
    assert set(kept) == {("a.csv", 1), ("a.csv", 4), ("b.txt", 1)}
    r = kept[("a.csv", 1)]
    assert (r.ilink, r.order_key, r.order_date) == ("42", 7, dt.date(2017, 3, 9))
    assert r.class_name == "Pants, slim" and r.comment_txt == 'said "hi"'
    assert float(r.shipped_sold_amt) == 10.5 and float(r.shipped_cost_amt) == 0.0 and r.shipped_qty == 2
    r = kept[("a.csv", 4)]
    assert r.order_date is None and r.shipped_qty == 0 and r.class_name == "" and r.comment_txt == ""
    r = kept[("b.txt", 1)]
    assert r.ilink == "0000000045" and r.class_name == "it's" and r.comment_txt == "tab\there"
    bad = {(r.file_name, r.line_no): (r.reason, r.n_fields, r.expected) for r in X.rejected_lines(c).collect()}
    assert bad == {
        ("a.csv", 2): ("blank_customer", 12, 12),
        ("a.csv", 3): ("field_count", 7, 12),
        ("b.txt", 2): ("field_count", 13, 12),
    }


def test_extract_report_adds_up(spark, sf001):
    rep = {(r.status, r.reason): r.n_lines for r in J.order_extract_report(spark, sf001).collect()}
    kept = J.parse_order_extracts(spark, sf001).count()
    rejected = J.quarantine_malformed_lines(spark, sf001).count()
    assert rep[("kept", None)] == kept
    assert sum(v for (s, _), v in rep.items() if s == "rejected") == rejected > 0


def test_sample_records_odd_rows(spark):
    # Made-up sample records for the test: strict JSON, blanks, cut-off and single-quoted text.
    good = '{"ilink":"7","department_name":"Pants","ref_date":"2018-1-5","outcome":1,"user_age":"","num_past_orders":null}'
    rows = [
        ("s", 0, good),
        ("s", 0, good),
        ("s", 1, '{"ilink":"8","department_name":"Pants","ref_date":"2018-01-05","outcome":0,"user_age":30.5'),
        ("s", 2, "{'ilink':\"9\",\"department_name\":\"Pants\",\"ref_date\":\"2018-01-05\",\"outcome\":0}"),
        ("s", 3, '{"ilink":"10","department_name":"Pants","outcome":0}'),
        ("s", 4, '{"ilink":11,"department_name":"Dresses","ref_date":"2018-01-05","outcome":0,"user_age":"41.5"}'),
    ]
    records = spark.createDataFrame(rows, "shard string, line_no bigint, record string")
    got = {r.line_no: r for r in S.read_samples(records).collect()}
    assert set(got) == {0, 4}
    assert got[0].ilink == 7 and got[0].ref_date == dt.date(2018, 1, 5) and got[0].outcome == 1
    assert got[0].user_age == 0.0 and got[0].num_past_orders == 0.0 and got[0].dept_is_pants == 0.0
    assert got[4].ilink == 11 and got[4].user_age == 41.5
    problems = {r.line_no: r.problem for r in S.sample_problems(records).collect()}
    assert problems == {1: "unparseable", 2: "unparseable", 3: "missing_key"}


def test_append_order_lines_matches_clean_table(spark, sf001):
    got = J.append_order_lines(spark, sf001)
    assert_same(got, duckdb_frame(sf001, J.APPEND_ORDER_LINES_SQL))


def test_load_days_restart_and_repeat(spark, sf0001):
    raw = customers.raw_lines(spark, sf0001)
    root = tempfile.mkdtemp(prefix="loads-", dir=os.environ.get("TMPDIR", "/tmp"))
    log = L.LoadLog(spark, root)
    days = L.pending_days(raw, log)
    half = days[: len(days) // 2]
    L.append_days(raw, log, half[:5])
    L.append_days(raw, log, half[3:])  # overlaps days already loaded
    assert L.pending_days(raw, log) == days[len(half):]
    # A day that was written but whose log entry was lost adds no rows again.
    assert L.new_rows(raw, log, half[-3:]).count() == 0
    L.run_load_days(raw, log)
    L.run_load_days(raw, log)
    table = log.table().select(*customers.clean_lines(raw).columns)
    expected = customers.clean_lines(raw)
    assert table.count() == expected.count()
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0


def test_load_day_that_arrives_in_parts(spark, sf0001):
    raw = customers.raw_lines(spark, sf0001)
    log = L.LoadLog(spark, tempfile.mkdtemp(prefix="loads-", dir=os.environ.get("TMPDIR", "/tmp")))
    L.run_load_days(raw.filter(F.col("order_key") % 3 == 0), log)
    part = log.table().count()
    added = L.run_load_days(raw, log)
    expected = customers.clean_lines(raw)
    table = log.table().select(*expected.columns)
    assert 0 < part < table.count() == part + added == expected.count()
    assert table.exceptAll(expected).count() == 0
    assert L.pending_days(raw, log) == []


def test_load_day_whose_lines_are_replaced_by_as_many(spark, sf0001):
    lines = customers.clean_lines(customers.raw_lines(spark, sf0001))
    day = lines.groupBy(F.to_date("loaded_at").alias("d")).count().orderBy(F.desc("count"), "d").first().d
    raw = customers.raw_lines(spark, sf0001).filter((F.to_date("loaded_at") == day) & F.col("ilink").rlike("^[0-9]+$")).distinct()
    half = raw.count() // 2
    rows = raw.orderBy(*L.RAW_COLUMNS)
    first, second = rows.limit(half).checkpoint(), rows.offset(half).limit(half).checkpoint()
    log = L.LoadLog(spark, tempfile.mkdtemp(prefix="loads-", dir=os.environ.get("TMPDIR", "/tmp")))
    assert L.run_load_days(first, log) == half and L.pending_days(first, log) == []
    assert L.run_load_days(second, log) == half and log.table().count() == 2 * half
    assert L.run_load_days(second, log) == 0


def test_streamed_files_arrive_once(spark, sf0001):
    raw = customers.raw_lines(spark, sf0001)
    root = tempfile.mkdtemp(prefix="loads-", dir=os.environ.get("TMPDIR", "/tmp"))
    early = F.col("loaded_at") < F.lit("2017-06-01").cast("timestamp_ntz")
    start = lambda: L.stream_load_days(spark, f"{root}/landing", raw.schema, f"{root}/table", f"{root}/progress").awaitTermination()
    raw.filter(early).coalesce(1).write.parquet(f"{root}/landing")
    start()
    raw.filter(~early).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    start()
    start()
    expected = customers.clean_lines(raw)
    table = L.LoadLog(spark, f"{root}/table").table().select(*expected.columns)
    assert table.count() == expected.count() and table.exceptAll(expected).isEmpty()


def test_samples_survive_a_round_trip(spark, sf0001, tmp_path):
    samples = J.read_sample_records(spark, sf0001)
    S.write_samples(samples, str(tmp_path / "samples"))
    back = S.read_samples(S.read_sample_files(spark, str(tmp_path / "samples")))
    keep = [c for c in samples.columns if c not in ("shard", "line_no")]
    assert back.count() == samples.count() > 0
    assert back.select(keep).exceptAll(samples.select(keep)).isEmpty()


def test_scores_survive_a_round_trip(spark, tmp_path):
    # scores made up for the test
    rows = [("0000000042", "Knit Tops", 0.125), ("7", 'With "quotes", and commas', 1 / 3), ("8", None, None)]
    scores = spark.createDataFrame(rows, "customer_id string, department_name string, p_buy double")
    write_scores(scores, str(tmp_path / "scores"))
    assert sorted(read_scores(spark, str(tmp_path / "scores")).collect()) == sorted(scores.collect())


def test_quoted_fields_of_extracts(spark):
    # made-up extract lines
    long = "x" * 100_000
    lines = [
        ("c", 0, "ilink,comment_txt"), ("c", 1, f'7,"{long}"'), ("c", 2, '8,size 5" heel'), ("c", 3, '9,"a ""b"", c"'), ("c", 4, "10,"),
        ("c", 5, '11,"' + '""' * 20_000 + '"'), ("p", 0, "ilink|comment_txt"), ("p", 1, '7|"kept"'),
    ]
    feed = spark.createDataFrame(lines, "file_name string, line_no bigint, raw_line string")
    got = {(r.file_name, r.line_no): r.comment_txt for r in X.kept_lines(X.classify_lines(feed)).collect()}
    want = {1: long, 2: 'size 5" heel', 3: 'a "b", c', 4: "", 5: '"' * 20_000}
    assert got == {("c", k): v for k, v in want.items()} | {("p", 1): '"kept"'}


def test_records_hold_exactly_one_object(spark):
    # made-up sample records: one good one, then trailing text, a second object, an array and a cut-off one
    good = '{"ilink": "7", "department_name": "Pants", "ref_date": "2018-01-05", "outcome": 1}'
    bad = [good + " x", good + good, good + "," + good, f"[{good}]", good[:-1], "", " "]
    records = spark.createDataFrame([("s", i, r) for i, r in enumerate([good, *bad])], "shard string, line_no bigint, record string")
    assert [r.line_no for r in S.read_samples(records).collect()] == [0]


def test_cohort_folders_per_department(spark, sf0001):
    out = J.export_department_cohorts(spark, sf0001)
    depts = {r.department_name for r in out.select("department_name").distinct().collect()}
    direct = {r.department_name for r in customers.lines(spark, sf0001).select("department_name").distinct().collect()}
    assert depts == {d for d in direct if d is not None}
    assert out.filter(F.col("n_lines") <= 0).count() == 0
