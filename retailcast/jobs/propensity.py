"""Propensity sample jobs: spine, point-in-time features, labels and reports.

The configured run covers order dates 2017-10-01 to 2018-02-10 with a
60-day lookback and a 30-day label window over the four target departments.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from retailcast.jobs.common import lines
from retailcast.plans import features
from retailcast.plans import propensity as P
from retailcast.schema import CATEGORY_MIX
from retailcast.sources.samples import SAMPLE_FEATURES

#: The configured training run.
TRAIN_RUN = P.SampleConfig(start=dt.date(2017, 10, 1), end=dt.date(2018, 2, 10), lookback=60, lookahead=30)

#: Amounts whose sums and means are declared for every scope.
DECLARED_AMOUNTS = (
    "original_retail_price_amt", "shipped_cost_amt", "shipped_sold_amt", "margin", "discount", "markdown",
)
#: Category values whose share of a department's lines is declared; the catch-all of the payment codes is not.
DECLARED_VALUES = {
    f"{prefix}_{suffix}": (column, values)
    for prefix, column, groups in CATEGORY_MIX
    for suffix, values in groups
    if suffix != "other"
}
DECLARED = (
    *features.declare(DECLARED_AMOUNTS, ("sum", "avg"), features.SCOPES),
    *[features.Feature(name, "share", "department", of=of) for name, of in DECLARED_VALUES.items()],
)


def reference_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference dates of the train, eval and production modes."""
    return P.reference_dates(lines(spark, data_dir, P.LINE_COLUMNS), TRAIN_RUN)


def date_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order date, lines and customers within the run's range."""
    return P.date_extent(lines(spark, data_dir, P.LINE_COLUMNS), TRAIN_RUN.start, TRAIN_RUN.end)


def eligible_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer x target department x reference date rows of the run."""
    return P.eligible_spine(lines(spark, data_dir, P.LINE_COLUMNS), TRAIN_RUN)


def lookback_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums and means of ten measures over each row's lookback window."""
    return P.feature_rows(lines(spark, data_dir, P.LINE_COLUMNS), TRAIN_RUN, P.lookback_amount_columns(TRAIN_RUN))


def declared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of ``DECLARED`` for every sample: amounts and category shares over the lookback
    window of the customer, of the customer in the department, and of the whole department."""
    columns = features.line_columns(DECLARED)
    return features.feature_table(lines(spark, data_dir, columns), TRAIN_RUN, DECLARED)


#: Recency and cadence of stored sample records where a window has none.
RECORD_DAYS = 122
#: The features of stored sample records that depend on the window's lines.
WINDOW_FEATURES = tuple(f for f in SAMPLE_FEATURES if not f.startswith("dept_is_"))


def late_line_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far late-loaded lines make the features seen on the day differ from those that training computes."""
    ls = lines(spark, data_dir, [*P.LINE_COLUMNS, "loaded_at"])
    return P.late_line_effect(ls, replace(TRAIN_RUN, missing_days=RECORD_DAYS), WINDOW_FEATURES)


def recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the latest window purchase, overall and in the department."""
    return P.feature_rows(lines(spark, data_dir, P.LINE_COLUMNS), TRAIN_RUN, P.recency_columns(TRAIN_RUN))


def frequency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window line counts, overall and in the department."""
    return P.feature_rows(lines(spark, data_dir, P.LINE_COLUMNS), TRAIN_RUN, P.frequency_columns())


def age_at_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer age in years at the reference date."""
    return P.feature_rows(lines(spark, data_dir, P.LINE_COLUMNS), TRAIN_RUN, P.age_columns())


def history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether window lines carry first-order, channel-first and prior dates."""
    return P.feature_rows(lines(spark, data_dir, P.LINE_COLUMNS), TRAIN_RUN, P.history_flag_columns(TRAIN_RUN))


def purchase_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days between distinct purchase days in the window."""
    return P.feature_rows(lines(spark, data_dir, P.LINE_COLUMNS), TRAIN_RUN, P.cadence_columns(TRAIN_RUN))


def purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the customer buys in the department in the next 30 days."""
    return P.feature_rows(lines(spark, data_dir, P.LINE_COLUMNS), TRAIN_RUN, P.label_columns(TRAIN_RUN))


def order_date_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct window order dates, overall and in the department."""
    return P.feature_rows(lines(spark, data_dir, P.LINE_COLUMNS), TRAIN_RUN, P.date_list_columns(), with_dates=True)


def department_daily_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department one-hot features by the latest earlier sale day."""
    return P.department_daily_mix(lines(spark, data_dir, P.LINE_COLUMNS), TRAIN_RUN)


def training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, label and the 61 features of the configured training run."""
    return P.training_samples(lines(spark, data_dir, P.LINE_COLUMNS), TRAIN_RUN)


def sample_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, customer and label counts of the training run per reference date."""
    return P.sample_run_report(training_samples(spark, data_dir))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), written in the naive range-join form so that it
# is independent of the plan above. Tables are views named after the data
# folder's Parquet files.
# --------------------------------------------------------------------------

CLEAN_LINES_SQL = """
lines AS (
  SELECT CAST(d.ilink AS BIGINT) AS customer_id, d.* EXCLUDE (ilink),
         coalesce(d.is_emailable_ind = 'Y', false) AS is_emailable
  FROM (SELECT DISTINCT * FROM order_lines) d
  WHERE regexp_full_match(d.ilink, '[0-9]+')
)"""

SPINE_SQL = "WITH " + CLEAN_LINES_SQL + """,
rng AS (SELECT * FROM lines WHERE order_date BETWEEN DATE '2017-10-01' AND DATE '2018-02-10'),
ext AS (SELECT min(order_date) AS m, max(order_date) AS mx FROM rng),
refs AS (
  SELECT CAST(unnest(generate_series(CAST(m + 60 AS TIMESTAMP), CAST(mx - 30 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
         AS ref_date
  FROM ext
),
custs AS (
  SELECT DISTINCT customer_id FROM rng, ext
  WHERE is_emailable AND department_name IN ('Knit Tops', 'Woven Shirts', 'Dresses', 'Pants')
    AND order_date <= ext.mx - 30
),
depts AS (SELECT * FROM (VALUES ('Knit Tops'), ('Woven Shirts'), ('Dresses'), ('Pants')) v(department_name)),
spine AS (SELECT c.customer_id, d.department_name, r.ref_date FROM custs c, depts d, refs r),
win AS (
  SELECT s.customer_id, s.department_name, s.ref_date, l.department_name AS line_department,
         l.order_date AS line_date, l.* EXCLUDE (customer_id, department_name, order_date)
  FROM spine s LEFT JOIN rng l
    ON l.customer_id = s.customer_id AND l.order_date > s.ref_date - 60 AND l.order_date < s.ref_date
)
"""

ELIGIBLE_SPINE_SQL = SPINE_SQL + "SELECT customer_id, department_name, ref_date FROM spine"

def _declared_sql() -> str:
    """One row per sample, with the two customer scopes taken from its window lines and the department's from its own."""
    suffix = {"": "", "_in_department": " FILTER (WHERE line_department = department_name)"}
    own = []
    for m in DECLARED_AMOUNTS:
        for end, where in suffix.items():
            total = f"coalesce(CAST(sum(coalesce({m}, 0)){where} AS DOUBLE), 0)"
            own.append(f"{total} AS sum_past_{m}{end}")
            own.append(f"coalesce({total} / nullif(count(line_date){where}, 0), 0) AS avg_past_{m}{end}")
    whole = []
    for m in DECLARED_AMOUNTS:
        whole.append(f"CAST(sum(coalesce({m}, 0)) AS DOUBLE) AS sum_past_{m}_of_department")
        whole.append(f"CAST(sum(coalesce({m}, 0)) AS DOUBLE) / count(*) AS avg_past_{m}_of_department")
    for name, (column, values) in DECLARED_VALUES.items():
        listed = ", ".join(f"'{v}'" for v in values)
        whole.append(f"CAST(count(*) FILTER (WHERE {column} IN ({listed})) AS DOUBLE) / count(*) AS department_pct_{name}")
    names = ", ".join(f"coalesce({f.name}, 0) AS {f.name}" for f in DECLARED)
    return SPINE_SQL + f""",
own AS (SELECT customer_id, department_name, ref_date, {", ".join(own)} FROM win GROUP BY ALL),
whole AS (
  SELECT l.department_name, r.ref_date, {", ".join(whole)}
  FROM refs r JOIN rng l ON l.order_date > r.ref_date - 60 AND l.order_date < r.ref_date
  GROUP BY ALL
)
SELECT customer_id, department_name, ref_date, {names}
FROM own LEFT JOIN whole USING (department_name, ref_date)"""


DECLARED_FEATURES_SQL = _declared_sql()

_MEASURES = (
    "original_retail_price_amt", "shipped_cost_amt", "shipped_sold_amt", "shipped_qty", "returned_cost_amt",
    "returned_sold_amt", "returned_qty", "ordered_cost_amt", "ordered_sold_amt", "ordered_qty",
)

LOOKBACK_AMOUNTS_SQL = (
    SPINE_SQL
    + "SELECT customer_id, department_name, ref_date, "
    + ", ".join(
        f"CAST(coalesce(sum(coalesce({m}, 0)), 0) AS DOUBLE) AS sum_past_{m}, "
        f"CAST(coalesce(sum(CASE WHEN line_department = department_name THEN coalesce({m}, 0) END), 0) AS DOUBLE)"
        f" AS sum_past_{m}_in_department, "
        f"CASE WHEN count(order_key) > 0 THEN CAST(sum(coalesce({m}, 0)) AS DOUBLE) / count(order_key) ELSE 0.0 END"
        f" AS avg_past_{m}, "
        f"CASE WHEN count(order_key) > 0 THEN CAST(coalesce(sum(CASE WHEN line_department = department_name"
        f" THEN coalesce({m}, 0) END), 0) AS DOUBLE) / count(order_key) ELSE 0.0 END AS avg_past_{m}_in_department"
        for m in _MEASURES
    )
    + " FROM win GROUP BY customer_id, department_name, ref_date"
)

RECENCY_FEATURES_SQL = SPINE_SQL + """
SELECT customer_id, department_name, ref_date,
  CAST(coalesce(min(ref_date - line_date), 132) AS DOUBLE) AS most_recent_past_order_days_ago,
  CAST(coalesce(min(CASE WHEN line_department = department_name THEN ref_date - line_date END), 132) AS DOUBLE)
    AS most_recent_past_order_days_ago_in_department
FROM win GROUP BY customer_id, department_name, ref_date"""

FREQUENCY_FEATURES_SQL = SPINE_SQL + """
SELECT customer_id, department_name, ref_date,
  CAST(count(order_key) AS DOUBLE) AS num_past_orders,
  CAST(count(CASE WHEN line_department = department_name THEN 1 END) AS DOUBLE) AS num_past_orders_in_department
FROM win GROUP BY customer_id, department_name, ref_date"""

AGE_AT_REFERENCE_SQL = SPINE_SQL + """
SELECT customer_id, department_name, ref_date,
  coalesce(max(ref_date - birth_date) / 365.0, 0.0) AS user_age
FROM win GROUP BY customer_id, department_name, ref_date"""

_HISTORY = ("first_order_date", "first_catalog_order_date", "first_retail_order_date", "first_web_order_date",
            "prior_order_date")

HISTORY_FLAGS_SQL = (
    SPINE_SQL
    + "SELECT customer_id, department_name, ref_date, "
    + ", ".join(
        f"CAST(coalesce(max(CASE WHEN {c} IS NOT NULL THEN 1 ELSE 0 END), 0) AS INTEGER) AS has_{c}, "
        f"CAST(coalesce(max(CASE WHEN line_department = department_name AND {c} IS NOT NULL THEN 1 ELSE 0 END), 0)"
        f" AS INTEGER) AS has_{c}_in_department"
        for c in _HISTORY
    )
    + " FROM win GROUP BY customer_id, department_name, ref_date"
)

PURCHASE_CADENCE_SQL = SPINE_SQL + """
, dates AS (
  SELECT customer_id, department_name, ref_date, line_date, max(line_department = department_name) AS in_dep
  FROM win WHERE line_date IS NOT NULL GROUP BY ALL
), gaps AS (
  SELECT customer_id, department_name, ref_date, in_dep,
         line_date - lag(line_date) OVER (PARTITION BY customer_id, department_name, ref_date ORDER BY line_date) AS g,
         line_date - lag(CASE WHEN in_dep THEN line_date END IGNORE NULLS)
           OVER (PARTITION BY customer_id, department_name, ref_date ORDER BY line_date) AS g_dep
  FROM dates
)
SELECT s.customer_id, s.department_name, s.ref_date,
  coalesce((SELECT avg(g) FROM gaps x WHERE x.customer_id = s.customer_id AND x.department_name = s.department_name
            AND x.ref_date = s.ref_date), 132.0) AS avg_days_between_orders,
  coalesce((SELECT avg(g_dep) FROM gaps x WHERE x.customer_id = s.customer_id AND x.department_name = s.department_name
            AND x.ref_date = s.ref_date AND x.in_dep), 132.0) AS avg_days_between_orders_in_department
FROM spine s"""

PURCHASE_LABELS_SQL = SPINE_SQL + """
SELECT s.customer_id, s.department_name, s.ref_date,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM rng l WHERE l.customer_id = s.customer_id
       AND l.department_name = s.department_name AND l.order_date >= s.ref_date
       AND l.order_date < s.ref_date + 30) THEN 1 ELSE 0 END AS INTEGER) AS outcome
FROM spine s"""

ORDER_DATE_LISTS_SQL = SPINE_SQL + """
SELECT customer_id, department_name, ref_date,
  coalesce(list_sort(list_distinct(list(line_date) FILTER (WHERE line_date IS NOT NULL))), []::DATE[]) AS past_dates,
  coalesce(list_sort(list_distinct(list(line_date) FILTER (WHERE line_department = department_name))), []::DATE[])
    AS past_dates_in_department
FROM win GROUP BY customer_id, department_name, ref_date"""

REFERENCE_DATES_SQL = "WITH " + CLEAN_LINES_SQL + """,
rng AS (SELECT * FROM lines WHERE order_date BETWEEN DATE '2017-10-01' AND DATE '2018-02-10'),
ext AS (SELECT min(order_date) AS m, max(order_date) AS mx FROM rng)
SELECT 'train' AS mode, CAST(unnest(generate_series(CAST(m + 60 AS TIMESTAMP), CAST(mx - 30 AS TIMESTAMP),
       INTERVAL 1 DAY)) AS DATE) AS ref_date FROM ext
UNION ALL SELECT 'eval', CAST(mx - 30 AS DATE) FROM ext
UNION ALL SELECT 'production', mx FROM ext"""

DATE_EXTENT_SQL = "WITH " + CLEAN_LINES_SQL + """
SELECT min(order_date) AS min_date, max(order_date) AS max_date, count(*) AS n_lines,
       count(DISTINCT customer_id) AS n_customers
FROM lines WHERE order_date BETWEEN DATE '2017-10-01' AND DATE '2018-02-10'"""

DEPARTMENT_DAILY_MIX_SQL = SPINE_SQL + """
, sale_days AS (
  SELECT department_name, order_date,
    count(*) FILTER (WHERE department_name = 'Knit Tops') / count(*) AS dept_share_knit_tops,
    count(*) FILTER (WHERE department_name = 'Woven Shirts') / count(*) AS dept_share_woven_shirts,
    count(*) FILTER (WHERE department_name = 'Dresses') / count(*) AS dept_share_dresses,
    count(*) FILTER (WHERE department_name = 'Pants') / count(*) AS dept_share_pants
  FROM rng WHERE department_name IN ('Knit Tops', 'Woven Shirts', 'Dresses', 'Pants') GROUP BY ALL
), dr AS (SELECT d.department_name, r.ref_date FROM depts d, refs r),
latest AS (
  SELECT dr.department_name, dr.ref_date, max(s.order_date) AS asof_date
  FROM dr JOIN sale_days s ON s.department_name = dr.department_name AND s.order_date < dr.ref_date
  GROUP BY ALL
)
SELECT l.department_name, l.ref_date, l.asof_date, CAST(s.dept_share_knit_tops AS DOUBLE) AS dept_share_knit_tops,
  CAST(s.dept_share_woven_shirts AS DOUBLE) AS dept_share_woven_shirts,
  CAST(s.dept_share_dresses AS DOUBLE) AS dept_share_dresses, CAST(s.dept_share_pants AS DOUBLE) AS dept_share_pants
FROM latest l JOIN sale_days s ON s.department_name = l.department_name AND s.order_date = l.asof_date"""


def _late_sql() -> str:
    """Every window feature twice: of all lines, and of those loaded by the end of the reference date."""

    def features(seen: str) -> dict[str, str]:
        mine = f"FILTER (WHERE line_date IS NOT NULL AND {seen})"
        here = f"FILTER (WHERE line_department = department_name AND {seen})"
        total = lambda x, lines: f"coalesce(CAST(sum(coalesce({x}, 0)) {lines} AS DOUBLE), 0)"
        per_line = lambda x, lines: f"coalesce({total(x, lines)} / nullif(count(line_date) {mine}, 0), 0)"
        last = lambda lines: f"coalesce(any_value(ref_date) - max(line_date) {lines}, {RECORD_DAYS})"
        days = f"count(DISTINCT line_date) {mine}"
        gap = f"(max(line_date) {mine} - min(line_date) {mine}) / ({days} - 1)"
        has = lambda x: f"coalesce(max(CAST({x} IS NOT NULL AS INTEGER)) {mine}, 0)"
        return {
            "sum_past_shipped_sold_amt": total("shipped_sold_amt", mine),
            "avg_past_shipped_sold_amt": per_line("shipped_sold_amt", mine),
            "sum_past_shipped_qty": total("shipped_qty", mine),
            "sum_past_returned_sold_amt": total("returned_sold_amt", mine),
            "sum_past_shipped_sold_amt_in_department": total("shipped_sold_amt", here),
            "avg_past_shipped_sold_amt_in_department": per_line("shipped_sold_amt", here),
            "most_recent_past_order_days_ago": last(mine),
            "most_recent_past_order_days_ago_in_department": last(here),
            "num_past_orders": f"count(line_date) {mine}",
            "num_past_orders_in_department": f"count(line_date) {here}",
            "user_age": f"coalesce((any_value(ref_date) - min(birth_date) {mine}) / 365.0, 0)",
            "avg_days_between_orders": f"CASE WHEN {days} >= 2 THEN {gap} ELSE {RECORD_DAYS} END",
            "has_first_order_date": has("first_order_date"),
            "has_prior_order_date": has("prior_order_date"),
        }

    columns = [f"CAST({v} AS DOUBLE) AS final_{k}" for k, v in features("true").items()]
    columns += [f"CAST({v} AS DOUBLE) AS seen_{k}" for k, v in features("loaded_at < ref_date + 1").items()]
    rows = [
        f"""SELECT '{f}' AS feature, count(*) AS n_samples, count(*) FILTER (WHERE abs(seen_{f} - final_{f}) > 1e-6) AS n_changed,
  count(*) FILTER (WHERE abs(seen_{f} - final_{f}) > 1e-6) / nullif(count(*), 0) AS share_changed,
  avg(seen_{f}) AS mean_seen, avg(final_{f}) AS mean_final, avg(abs(seen_{f} - final_{f})) AS mean_abs_change FROM twice"""
        for f in WINDOW_FEATURES
    ]
    return SPINE_SQL + f", twice AS (SELECT {', '.join(columns)} FROM win GROUP BY customer_id, department_name, ref_date)\n" + "\nUNION ALL ".join(rows)


LATE_LINE_EFFECT_SQL = _late_sql()
