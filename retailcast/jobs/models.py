"""Model jobs: the propensity forest, the rolling and monthly department
forests, depth tuning, feature importances and production scoring.

Fitted models are saved under the session's ``spark.checkpoint.dir`` in a
new run folder per fit. Within one application, the propensity model and
the tuning trials of a data folder are fitted once and reused by the jobs
that report on them.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.functions.columns import pad_id
from retailcast.jobs import ingest, panels
from retailcast.jobs.common import bucketed_lines, lines
from retailcast.jobs.propensity import RECORD_DAYS, TRAIN_RUN
from retailcast.plans import campaign as C
from retailcast.plans import models as M
from retailcast.plans import panels as P
from retailcast.plans import propensity as PP
from retailcast.plans import sampling as S
from retailcast.plans.profiling import feature_drift as feature_shift
from retailcast.session import checkpoint_root, run_dir
from retailcast.sources.samples import SAMPLE_FEATURES
from retailcast.sources.scores import write_scores

log = logging.getLogger(__name__)

#: Seed of the propensity forest and of sample balancing.
PROPENSITY_SEED = 123
#: The propensity forest: 50 trees grown to the deepest MLlib allows, no bootstrap.
PROPENSITY_FOREST = M.ForestConfig(trees=50, max_depth=30, bootstrap=False, seed=PROPENSITY_SEED)
#: Department forests on the rolling and monthly panels.
DEPARTMENT_FOREST = M.ForestConfig(trees=100, max_depth=10, bootstrap=True, seed=PROPENSITY_SEED)
#: Share of sample rows (by customer order) on the training side.
TRAIN_SHARE = 0.7
#: The production run: the latest reference date. Where a window has no lines, samples for the saved
#: model must have the same recency and cadence as the records that trained it.
PRODUCTION_RUN = PP.SampleConfig(start=dt.date(2018, 2, 18), end=dt.date(2018, 6, 30), lookback=60, lookahead=30,
                                 mode="production", missing_days=RECORD_DAYS)
#: The evaluation run: one labelled reference date after the training range.
EVAL_RUN = PP.SampleConfig(start=dt.date(2018, 3, 17), end=dt.date(2018, 4, 17), lookback=60, lookahead=30,
                           mode="eval", active_days=60, missing_days=RECORD_DAYS)
#: Dates from which past campaigns are replayed, and days of history before each.
BACKTEST_DATES = (dt.date(2018, 4, 1), dt.date(2018, 5, 1), dt.date(2018, 6, 1))
BACKTEST_DAYS = 133
#: Depth grid (30 is MLlib's deepest, standing for unlimited), holdouts per
#: depth, validation share and trees per tuning forest.
TUNE_DEPTHS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 30)
TUNE_SPLITS = 50
TUNE_SHARE = 0.25
TUNE_TREES = 100
#: Concurrent tuning fits submitted to the cluster.
TUNE_PARALLELISM = 8
#: Default value of every sample feature when it is missing.
FEATURE_DEFAULTS = {f: 0.0 for f in SAMPLE_FEATURES}

RECORD_KEYS = ("shard", "line_no")

_fitted: dict[tuple[str, str, str], object] = {}


def _memo(spark: SparkSession, data_dir: str, what: str, build):
    key = (spark.sparkContext.applicationId, data_dir, what)
    if key not in _fitted:
        _fitted[key] = build()
    return _fitted[key]


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sample records, checkpointed so repeated fits read them once."""
    checkpoint_root(spark)
    return ingest.read_sample_records(spark, data_dir).checkpoint(eager=True)


def _propensity(spark: SparkSession, data_dir: str) -> tuple[str, list[tuple]]:
    """Fits, saves and evaluates the propensity model once per application."""
    def build():
        samples = _samples(spark, data_dir)
        split = S.split_by_customer_rows(samples, "ilink", TRAIN_SHARE)
        sides = {
            side: S.balance_classes(split.filter(F.col("side") == side).drop("side"), RECORD_KEYS,
                                    PROPENSITY_SEED).checkpoint(eager=True)
            for side in ("train", "test")
        }
        path = run_dir(spark, "propensity_model")
        forest = M.fit_saved(sides["train"], SAMPLE_FEATURES, "outcome", PROPENSITY_FOREST, path, FEATURE_DEFAULTS)
        return path, M.side_report(forest, sides, "outcome")

    return _memo(spark, data_dir, "propensity", build)


def train_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout quality of the propensity model: rows, accuracy and AUC of the
    balanced train and test sides."""
    _, report = _propensity(spark, data_dir)
    return spark.createDataFrame([(s, n, acc, a) for s, n, _, acc, a in report],
                                 "side string, n_rows bigint, accuracy double, auc double")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The propensity model's features by importance, highest first."""
    path, _ = _propensity(spark, data_dir)
    model, _ = M.load_model(spark, path)
    return M.importance_table(spark, M.feature_importances(model))


def production_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of the latest reference date, in the stored-record layout."""
    return PP.model_samples(lines(spark, data_dir, PP.LINE_COLUMNS), PRODUCTION_RUN, SAMPLE_FEATURES)


def eval_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled samples of one reference date after the training range, in
    the stored-record layout."""
    return PP.model_samples(lines(spark, data_dir, PP.LINE_COLUMNS), EVAL_RUN, SAMPLE_FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each feature's distribution differs between the training records
    and the production samples."""
    return feature_shift(_samples(spark, data_dir), production_samples(spark, data_dir).checkpoint(eager=True), SAMPLE_FEATURES)


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and lift of the saved propensity model on the evaluation
    samples, down the ranked list. Writes the list with one row per customer
    as headerless ``customer,department,score`` CSV files to a new run folder."""
    scored = scored_samples(spark, data_dir, eval_samples(spark, data_dir)).select(
        "customer_id", "department_name", F.col("ref_date").alias("reference_date"), "p_buy",
        F.col("outcome").alias("true_class"),
    ).checkpoint(eager=True)
    target = run_dir(spark, "evaluation_list")
    write_scores(C.best_rows(scored).withColumn("customer_id", pad_id("customer_id")), target)
    log.info("evaluation list written to %s", target)
    return C.ranked_quality(scored)


def backtest_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrains the propensity model on the history before each backtest date
    and reports how well it picks departments from that date on.

    No label window of the training samples reaches the date. AUC and best-row
    figures are NULL where the history holds only one class.
    """
    checkpoint_root(spark)
    order_lines = bucketed_lines(spark, data_dir, PP.LINE_COLUMNS)

    def replay(date: dt.date) -> tuple:
        history = PP.SampleConfig(start=date - dt.timedelta(days=BACKTEST_DAYS), end=date - dt.timedelta(days=1))
        after = PP.SampleConfig(start=history.start, end=date + dt.timedelta(days=history.lookahead), mode="eval", ref_date=date,
                                active_days=history.lookback, missing_days=history.default_days)
        train = PP.model_samples(order_lines, history).checkpoint(eager=True)
        test = PP.model_samples(order_lines, after).checkpoint(eager=True)
        features = [c for c in train.columns if c not in (*PP.KEYS, "outcome")]
        balanced = S.balance_classes(train, PP.KEYS, PROPENSITY_SEED).checkpoint(eager=True)
        area = precision = None
        if not balanced.isEmpty():
            forest = M.fit_saved(balanced, features, "outcome", PROPENSITY_FOREST, run_dir(spark, "backtest_model"), {f: 0.0 for f in features})
            scored = M.scored(forest, test).select("customer_id", "department_name", "outcome", "p_buy").checkpoint(eager=True)
            area = M.auc(scored, "outcome")
            best = F.min(F.struct(-F.col("p_buy"), "department_name", "outcome"))
            precision = scored.groupBy("customer_id").agg(best.alias("best")).agg(F.avg("best.outcome")).first()[0]
        n, rate = test.agg(F.count(F.lit(1)), F.avg("outcome")).first()
        return date, train.count(), n, rate, area, precision, precision / rate if precision is not None and rate else None

    # A fit is many small jobs, so the dates run side by side.
    with ThreadPoolExecutor(max_workers=len(BACKTEST_DATES)) as pool:
        report = list(pool.map(replay, BACKTEST_DATES))
    return spark.createDataFrame(report, "eval_date date, n_train bigint, n_scored bigint, base_rate double, auc double, "
                                         "best_precision double, best_lift double")


def scored_samples(spark: SparkSession, data_dir: str, samples: DataFrame) -> DataFrame:
    """``samples`` with ``p_buy`` of the saved propensity model."""
    path, _ = _propensity(spark, data_dir)
    forest, defaults = M.load_forest(spark, path)
    return M.scored(forest, samples.na.fill(defaults))


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the production samples with the saved propensity model, writes
    headerless ``customer,department,score`` CSV files to a new run folder,
    and returns every sample's score, class and confidence."""
    out = scored_samples(spark, data_dir, production_samples(spark, data_dir)).select(
        pad_id("customer_id").alias("customer_id"),
        "department_name",
        "ref_date",
        F.col("p_buy"),
        (F.col("p_buy") >= 0.5).cast("int").alias("pred_class"),
        F.greatest(F.col("p_buy"), 1 - F.col("p_buy")).alias("confidence"),
    ).checkpoint(eager=True)
    target = run_dir(spark, "scores")
    write_scores(out, target)
    log.info("score files written to %s", target)
    return out


def _forest_report(spark: SparkSession, train: DataFrame, test: DataFrame, label: str, features: list[str],
                   job: str) -> DataFrame:
    train = M.with_class_weights(train, label)
    forest = M.fit_saved(train, features, label, DEPARTMENT_FOREST, run_dir(spark, job), {f: 0.0 for f in features}, weight="class_weight")
    rows = M.side_report(forest, {"train": train, "test": test}, label)
    return spark.createDataFrame([(s, n, p, a) for s, n, p, _, a in rows],
                                 "side string, n_rows bigint, n_positive bigint, auc double")


BASELINE_KEYS = ("customer_id", "ref_date", "last_order_date", "side")


def train_department_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pants-versus-rest forest on the rolling baseline dataset, with
    training-side mean imputation and a split by customer."""
    rows = panels.impute_training_means(spark, data_dir)
    label = "outcome_pants"
    features = [c for c in rows.columns if c not in BASELINE_KEYS and c != label]
    data = rows.na.fill(0.0, subset=features).checkpoint(eager=True)
    train, test = data.filter(F.col("side") == "train"), data.filter(F.col("side") != "train")
    return _forest_report(spark, train, test, label, features, "department_forest")


def baseline_vs_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the 60-day propensity features predict Pants buyers better than the 30-day baseline features.

    Both forests are trained and judged on the same customers, dates and labels: those of the
    baseline dataset, of which a fifth of the customers is held out. Returns, per ``model``, the rows of
    both sides and, on the holdout, the purchase rate, the AUC, and precision and lift in the
    best-scored tenth. What can't be computed is NULL: all figures of a model whose training side lacks a class.
    """
    checkpoint_root(spark)
    ls = bucketed_lines(spark, data_dir, sorted({*P.LINE_COLUMNS, *PP.LINE_COLUMNS}))
    label, keys = "outcome_pants", ["customer_id", "ref_date"]
    rows = panels.impute_training_means(spark, data_dir, ls).checkpoint(eager=True)
    run = PP.SampleConfig(start=panels.ROLLING.start, end=panels.ROLLING.end, lookback=TRAIN_RUN.lookback,
                          departments=(panels.ROLLING.label_department,), missing_days=TRAIN_RUN.default_days)
    window = PP.features_at(ls, rows, run).drop("department_name")
    features = {
        "baseline": [c for c in rows.columns if c not in BASELINE_KEYS and c != label],
        "challenger": [c for c in window.columns if c not in keys],
    }
    # in a struct each, the two sets may have names in common
    both = rows.na.fill(0.0, subset=features["baseline"]).select(
        *keys, "side", label, F.struct(*features["baseline"]).alias("baseline")
    ).join(window.select(*keys, F.struct(*features["challenger"]).alias("challenger")), keys).checkpoint(eager=True)

    report = []
    for model, names in features.items():
        data = both.select(*keys, "side", label, *[F.col(f"{model}.{c}").alias(c) for c in names])
        train, holdout = data.filter("side = 'train'"), data.filter("side = 'holdout'")
        report.append((model, train.count(), *M.holdout_quality(train, holdout, label, names, keys, DEPARTMENT_FOREST)))
    return spark.createDataFrame(report, "model string, n_train bigint, n_holdout bigint, base_rate double, auc double, "
                                         "top_precision double, top_lift double")


MONTHLY_KEYS = ("customer_id", "department_name", "year", "month")


def train_monthly_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pants-versus-rest forest on the monthly panel; April 2018 is the
    test side. No label column is a feature."""
    rows = panels.monthly_dataset(spark, data_dir)
    label = "is_pants"
    features = [c for c in rows.columns if c not in MONTHLY_KEYS and not c.startswith("is_")]
    data = S.split_by_period(rows, *panels.HOLDOUT_MONTH).checkpoint(eager=True)
    train, test = data.filter(F.col("side") == "train"), data.filter(F.col("side") == "test")
    return _forest_report(spark, train, test, label, features, "monthly_forest")


def _tuning(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, str]:
    """Runs every depth trial once per application, saves the trials and the
    refitted best model, and returns (trials, summary, model folder)."""
    def build():
        samples = _samples(spark, data_dir)
        path = run_dir(spark, "depth_tuning")
        trials = M.depth_trials(samples, SAMPLE_FEATURES, "outcome", RECORD_KEYS, TUNE_DEPTHS, TUNE_SPLITS,
                                TUNE_SHARE, TUNE_TREES, PROPENSITY_SEED, path, TUNE_PARALLELISM)
        trials.write.parquet(f"{path}/trials")
        saved = spark.read.parquet(f"{path}/trials")
        summary = M.summarise_trials(saved)
        best = summary.filter(F.col("best") == 1).first()
        depth = int(best["max_depth"]) if best else TUNE_DEPTHS[0]
        M.fit_saved(samples, SAMPLE_FEATURES, "outcome", M.ForestConfig(trees=TUNE_TREES, max_depth=depth, seed=PROPENSITY_SEED), path, FEATURE_DEFAULTS)
        return saved, summary, path

    return _memo(spark, data_dir, "tuning", build)


def tune_forest_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of train and validation AUC per depth
    over repeated random holdouts, with the chosen depth marked."""
    _, summary, _ = _tuning(spark, data_dir)
    return summary.select("max_depth", "mean_train_auc", "sd_train_auc", "mean_val_auc", "sd_val_auc", "best")


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """At the chosen depth: trials, mean and deviation of train and
    validation AUC, and the mean gap between them (overfitting)."""
    trials, summary, _ = _tuning(spark, data_dir)
    best = summary.filter(F.col("best") == 1).select("max_depth")
    at_best = trials.join(best, "max_depth")
    return at_best.groupBy("max_depth").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.avg("train_auc").alias("mean_train_auc"), F.stddev_pop("train_auc").alias("sd_train_auc"),
        F.avg("val_auc").alias("mean_val_auc"), F.stddev_pop("val_auc").alias("sd_val_auc"),
        F.avg(F.col("train_auc") - F.col("val_auc")).alias("mean_gap"),
    )
