"""Jobs over a score export: evaluation, ranked precision, campaign lists and
A/B groups.

Each job reads ``scored_samples`` from the data folder and resolves it with
``load_scores`` into one score per (customer, department, reference date).
Campaign jobs use each customer's latest reference date. Jobs that hand
files to other teams (the campaign list, the A/B groups) write them into a
new run folder and return the rows read back from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailcast.jobs.common import lines
from retailcast.plans import campaign as C
from retailcast.plans import evaluation as E
from retailcast.session import run_dir, table_path
from retailcast.sources.scores import latest_scores, load_scores, read_score_export

#: Length of the promotion list.
CAMPAIGN_SIZE = 50_000

#: List sizes at which lift is reported.
LIFT_SIZES = (10, 100, 1_000, 10_000, 50_000)

#: Customers kept per department for department campaigns.
DEPARTMENT_TOP = 1_000

#: Seed of the A/B order and offer.
AB_SEED = 7


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_scores(read_score_export(spark, table_path(data_dir, "scored_samples")))


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_scores(scores(spark, data_dir))


def load_score_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score per customer, department and reference date."""
    return scores(spark, data_dir)


def accuracy_vs_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.accuracy_vs_chance(scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_matrix(scores(spark, data_dir))


def binary_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.binary_rates(scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.classification_report(scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_curve(scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc(scores(spark, data_dir))


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.precision_at_k(scores(spark, data_dir))


def running_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.running_hits(scores(spark, data_dir))


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.score_percentiles(latest(spark, data_dir))


def best_department_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.best_department_per_customer(scores(spark, data_dir))


CAMPAIGN_FILE_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("p_buy", T.DoubleType()),
        T.StructField("true_class", T.IntegerType()),
    ]
)


def campaign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the promotion list as one headerless CSV file, in rank order,
    and returns the rows read back from it."""
    rows = C.campaign_list(latest(spark, data_dir), CAMPAIGN_SIZE)
    path = run_dir(spark, "campaign_list")
    # The list is capped at CAMPAIGN_SIZE rows, so one file is bounded.
    rows.coalesce(1).sortWithinPartitions("rank").write.csv(path, header=False)
    return spark.read.schema(CAMPAIGN_FILE_SCHEMA).csv(path, header=False)


def lift_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.lift_at_k(latest(spark, data_dir), LIFT_SIZES)


def top_department_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_per_department(latest(spark, data_dir), DEPARTMENT_TOP)


def ab_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.ab_eligible(C.score_percentiles(latest(spark, data_dir)))


#: Days from the reference date in which a test customer can respond.
AB_RESPONSE_DAYS = 30

AB_FILE_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("offered_department", T.StringType())]
)


def ab_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the control and test groups as two headerless CSV folders
    (``control/`` and ``test/``: customer, offered department) and returns
    the assignment read back from them."""
    path = run_dir(spark, "ab_assign")
    groups = C.ab_assign(ab_eligible(spark, data_dir), AB_SEED).checkpoint(eager=True)
    for name in ("control", "test"):
        (
            groups.filter(F.col("group") == name)
            .select("customer_id", "offered_department")
            .write.csv(f"{path}/{name}", header=False)
        )
    parts = [
        spark.read.schema(AB_FILE_SCHEMA).csv(f"{path}/{name}", header=False).select(
            "customer_id", F.lit(name).alias("group"), "offered_department"
        )
        for name in ("control", "test")
    ]
    return parts[0].unionByName(parts[1])


def ab_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, purchase rate and spend of the control and test groups after
    each customer's latest reference date."""
    dates = latest(spark, data_dir).groupBy("customer_id").agg(F.max("reference_date").alias("reference_date"))
    assigned = ab_assign(spark, data_dir).join(dates, "customer_id")
    columns = ["customer_id", "order_date", "department_name", "shipped_sold_amt"]
    return C.ab_outcome(assigned, lines(spark, data_dir, columns), AB_RESPONSE_DAYS)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# --------------------------------------------------------------------------

SCORES_CTE = """WITH d AS (SELECT DISTINCT * FROM scored_samples WHERE p_buy IS NOT NULL),
r AS (
  SELECT TRY_CAST(ilink AS BIGINT) AS customer_id, department_name, reference_date, p_buy,
         CAST(true_class AS INTEGER) AS true_class, model_run,
         row_number() OVER (PARTITION BY TRY_CAST(ilink AS BIGINT), department_name, reference_date
                            ORDER BY model_run DESC, p_buy DESC, true_class DESC) AS rn
  FROM d
),
scores AS (SELECT customer_id, department_name, reference_date, p_buy, true_class, model_run FROM r WHERE rn = 1),
latest AS (
  SELECT * FROM scores s
  WHERE reference_date = (SELECT max(reference_date) FROM scores x WHERE x.customer_id = s.customer_id)
)"""

LOAD_SCORE_EXPORT_SQL = SCORES_CTE + "\nSELECT * FROM scores"

ACCURACY_VS_CHANCE_SQL = SCORES_CTE + """
SELECT count(*) AS n_rows,
  avg(CASE WHEN (p_buy >= 0.5)::INT = true_class THEN 1.0 ELSE 0.0 END) AS accuracy,
  least(avg(true_class::DOUBLE), 1 - avg(true_class::DOUBLE)) AS chance
FROM scores"""

_CELLS = """count(*) FILTER (WHERE p_buy >= 0.5 AND true_class = 1) AS tp,
  count(*) FILTER (WHERE p_buy < 0.5 AND true_class = 1) AS fn,
  count(*) FILTER (WHERE p_buy >= 0.5 AND true_class = 0) AS fp,
  count(*) FILTER (WHERE p_buy < 0.5 AND true_class = 0) AS tn"""

CONFUSION_MATRIX_SQL = SCORES_CTE + f"""
SELECT department_name, {_CELLS} FROM scores GROUP BY department_name
UNION ALL SELECT NULL, {_CELLS} FROM scores"""

BINARY_RATES_SQL = SCORES_CTE + f"""
, c AS (SELECT {_CELLS} FROM scores)
SELECT (tp + tn)::DOUBLE / nullif(tp + tn + fp + fn, 0) AS accuracy,
  1 - (tp + tn)::DOUBLE / nullif(tp + tn + fp + fn, 0) AS error,
  tp::DOUBLE / nullif(tp + fn, 0) AS recall, tn::DOUBLE / nullif(tn + fp, 0) AS specificity,
  tp::DOUBLE / nullif(tp + fp, 0) AS precision, tn::DOUBLE / nullif(tn + fn, 0) AS npv
FROM c"""

CLASSIFICATION_REPORT_SQL = SCORES_CTE + f"""
, c AS (SELECT {_CELLS} FROM scores),
k AS (
  SELECT '0' AS class, coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS precision,
         tn::DOUBLE / nullif(tn + fp, 0) AS recall, tn + fp AS support FROM c
  UNION ALL
  SELECT '1', coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0), tp::DOUBLE / nullif(tp + fn, 0), tp + fn FROM c
),
f AS (
  SELECT class, precision, recall,
    CASE WHEN precision = 0 AND coalesce(recall, 0) = 0 THEN 0.0
         ELSE 2 * precision * recall / nullif(precision + recall, 0) END AS f1, support
  FROM k
)
SELECT class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'weighted', sum(precision * support) / nullif(sum(support), 0),
  sum(coalesce(recall, 0) * support) / nullif(sum(support), 0),
  sum(coalesce(f1, 0) * support) / nullif(sum(support), 0), CAST(sum(support) AS BIGINT)
FROM f"""

ROC_CURVE_SQL = SCORES_CTE + """
, t AS (SELECT DISTINCT p_buy AS threshold FROM scores),
tot AS (SELECT count(*) FILTER (WHERE true_class = 1) AS p, count(*) FILTER (WHERE true_class = 0) AS n FROM scores)
SELECT NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT t.threshold,
  (SELECT count(*) FROM scores s WHERE s.true_class = 0 AND s.p_buy >= t.threshold)::DOUBLE / nullif(tot.n, 0),
  (SELECT count(*) FROM scores s WHERE s.true_class = 1 AND s.p_buy >= t.threshold)::DOUBLE / nullif(tot.p, 0)
FROM t, tot"""

ROC_AUC_SQL = SCORES_CTE + """
, scoped AS (SELECT department_name AS scope, * EXCLUDE (department_name) FROM scores
             UNION ALL SELECT NULL, * EXCLUDE (department_name) FROM scores),
pairs AS (
  SELECT p.scope, sum(CASE WHEN p.p_buy > n.p_buy THEN 1.0 WHEN p.p_buy = n.p_buy THEN 0.5 ELSE 0.0 END) AS wins
  FROM scoped p JOIN scoped n ON p.scope IS NOT DISTINCT FROM n.scope AND p.true_class = 1 AND n.true_class = 0
  GROUP BY p.scope
),
cnt AS (SELECT scope, count(*) FILTER (WHERE true_class = 1) AS np, count(*) FILTER (WHERE true_class = 0) AS nn
        FROM scoped GROUP BY scope)
SELECT cnt.scope AS department_name,
  CASE WHEN np > 0 AND nn > 0 THEN coalesce(pairs.wins, 0) / (np::DOUBLE * nn) END AS auc
FROM cnt LEFT JOIN pairs ON pairs.scope IS NOT DISTINCT FROM cnt.scope"""

_POS_ORDER = "p_buy DESC, customer_id ASC NULLS FIRST, department_name ASC, reference_date ASC"

RUNNING_HITS_SQL = SCORES_CTE + f"""
SELECT row_number() OVER (ORDER BY {_POS_ORDER}) AS k, customer_id, department_name, reference_date,
  CAST(sum(true_class) OVER (ORDER BY {_POS_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS hits
FROM scores WHERE p_buy >= 0.5"""

PRECISION_AT_K_SQL = SCORES_CTE + f"""
, scoped AS (SELECT 'all' AS scope, * FROM scores UNION ALL SELECT department_name, * FROM scores),
tot AS (SELECT scope, count(*) AS rows_in, avg(true_class::DOUBLE) AS base_rate FROM scoped GROUP BY scope),
ranked AS (
  SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY {_POS_ORDER}) AS k,
    sum(true_class) OVER (PARTITION BY scope ORDER BY {_POS_ORDER} ROWS UNBOUNDED PRECEDING) AS hits,
    count(*) OVER (PARTITION BY scope) AS p
  FROM scoped WHERE p_buy >= 0.5
)
SELECT r.scope, r.k, r.hits::DOUBLE / r.k AS precision, r.k::DOUBLE / t.rows_in AS share_scored, t.base_rate
FROM ranked r JOIN tot t USING (scope)
WHERE r.k % greatest(1, floor(r.p / 50)) = 0 AND r.k / greatest(1, floor(r.p / 50)) <= 50"""

SCORE_PERCENTILES_SQL = SCORES_CTE + """
SELECT customer_id, department_name, p_buy,
  row_number() OVER w - 1 AS rank,
  (count(*) OVER (PARTITION BY department_name) - (row_number() OVER w - 1))::DOUBLE
    / count(*) OVER (PARTITION BY department_name) AS percentile
FROM latest
WINDOW w AS (PARTITION BY department_name ORDER BY p_buy DESC, customer_id ASC NULLS FIRST)"""

BEST_DEPARTMENT_PER_CUSTOMER_SQL = SCORES_CTE + """
SELECT customer_id, reference_date, department_name, p_buy FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, reference_date ORDER BY p_buy DESC, department_name) AS rn
  FROM scores WHERE p_buy >= 0.5
) WHERE rn = 1"""

_CAMPAIGN_CTE = """
, best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY p_buy DESC, department_name) AS rn
    FROM latest WHERE p_buy >= 0.5
  ) WHERE rn = 1
),
ranked AS (SELECT row_number() OVER (ORDER BY p_buy DESC, customer_id ASC NULLS FIRST) AS rank, * FROM best)"""

CAMPAIGN_LIST_SQL = SCORES_CTE + _CAMPAIGN_CTE + """
SELECT rank, lpad(customer_id::VARCHAR, greatest(length(customer_id::VARCHAR), 10)::INTEGER, '0') AS customer_id,
  department_name, p_buy, true_class
FROM ranked WHERE rank <= 50000"""

LIFT_AT_K_SQL = SCORES_CTE + _CAMPAIGN_CTE + """
, base AS (SELECT avg(true_class::DOUBLE) AS base_rate FROM latest),
ks AS (SELECT * FROM (VALUES (10), (100), (1000), (10000), (50000)) v(k))
SELECT ks.k::BIGINT AS k, avg(r.true_class::DOUBLE) AS precision, any_value(base.base_rate) AS base_rate,
  avg(r.true_class::DOUBLE) / nullif(any_value(base.base_rate), 0) AS lift
FROM ks JOIN ranked r ON r.rank <= ks.k, base
WHERE ks.k <= (SELECT count(*) FROM ranked)
GROUP BY ks.k"""

TOP_DEPARTMENT_BUYERS_SQL = SCORES_CTE + """
SELECT department_name, rank, customer_id, p_buy FROM (
  SELECT department_name, row_number() OVER (PARTITION BY department_name ORDER BY p_buy DESC,
         customer_id ASC NULLS FIRST) AS rank, customer_id, p_buy
  FROM latest
) WHERE rank <= 1000"""

AB_ELIGIBLE_SQL = SCORES_CTE + """
, pct AS (
  SELECT customer_id, department_name,
    (count(*) OVER (PARTITION BY department_name) - (row_number() OVER w - 1))::DOUBLE
      / count(*) OVER (PARTITION BY department_name) AS percentile
  FROM latest
  WINDOW w AS (PARTITION BY department_name ORDER BY p_buy DESC, customer_id ASC NULLS FIRST)
)
SELECT customer_id, list_sort(list(department_name) FILTER (WHERE percentile >= 0.5)) AS high_departments,
  min(department_name) FILTER (WHERE percentile <= 0.25) AS low_department
FROM pct GROUP BY customer_id
HAVING count(*) FILTER (WHERE percentile >= 0.5) = 3 AND count(*) FILTER (WHERE percentile <= 0.25) = 1
   AND count(*) = 4"""
