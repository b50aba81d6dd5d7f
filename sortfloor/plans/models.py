"""Evaluation of the rule classifier and the anomaly score, and the metrics table.

The learned classifier and the isolation forest live in ``plans.learning``;
the functions here take any prediction and score columns, and their
default (exact) form uses the rule class as prediction and the rounded
chi-square dispersion ratio as anomaly score.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortfloor.operators import evaluation as ev
from sortfloor.plans.patterns import gold

LABEL = "reviewed_pattern"
SEED = 42
FOLDS = 5


def positive_label() -> F.Column:
    """A reviewed wafer counts as patterned unless the engineer saw 'None'."""
    return F.col(LABEL) != "None"


def rule_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, macro F1 and per-class recall of the rule class against labels."""
    return ev.class_metrics(ev.labelled(gold(spark, data_dir).spatial), LABEL, "rule_pattern_class")


def pattern_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label x predicted class counts (rule class), empty labels included."""
    rows = gold(spark, data_dir).spatial.filter(F.col(LABEL).isNotNull())
    return ev.confusion(rows, LABEL, "rule_pattern_class")


def anomaly_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the chi-square ratio against 'patterned' labels."""
    return ev.roc_auc(ev.labelled(gold(spark, data_dir).spatial), "spatial_chi2_ratio", positive_label())


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold of the chi-square ratio with the best F1 for flagging patterned wafers."""
    return ev.best_f1_threshold(ev.labelled(gold(spark, data_dir).spatial), "spatial_chi2_ratio",
                                positive_label())


def stratified_folds(spark: SparkSession, data_dir: str, k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Seeded stratified k-fold assignment of labelled feature-matrix rows."""
    fm = gold(spark, data_dir).feature_matrix_rows()
    return ev.stratified_folds(ev.labelled(fm), LABEL, k, seed).select("wafer_id", LABEL, "fold")


def metrics_long(metrics: DataFrame, model: str, version: str, evaluated_at: dt.datetime) -> DataFrame:
    return metrics.select(F.lit(model).alias("model"), "metric", "value", F.lit(version).alias("version"), "n",
                          F.lit(evaluated_at).cast("timestamp").alias("evaluated_at"))


def rule_metrics_table(spatial: DataFrame, evaluated_at: dt.datetime | None = None) -> DataFrame:
    """Long-form metrics of the rules and of the chi-square anomaly score."""
    at = evaluated_at or dt.datetime(2025, 10, 6)
    lab = ev.labelled(spatial)
    rules = metrics_long(ev.class_metrics(lab, LABEL, "rule_pattern_class"), "rules", "rules", at)
    auc = ev.roc_auc(lab, "spatial_chi2_ratio", positive_label()).select(
        F.lit("roc_auc").alias("metric"), F.col("auc").alias("value"), (F.col("n_pos") + F.col("n_neg")).alias("n"))
    best = ev.best_f1_threshold(lab, "spatial_chi2_ratio", positive_label())
    n_lab = lab.filter(F.col("spatial_chi2_ratio").isNotNull()).agg(F.count(F.lit(1)).alias("n"))
    parts = [rules, metrics_long(auc, "anomaly_rule_score", "rules", at)]
    for name in ("threshold", "precision", "recall", "f1"):
        parts.append(metrics_long(
            best.select(F.lit(name).alias("metric"), F.col(name).alias("value"),
                        n_lab.select("n").scalar().cast("bigint").alias("n")),
            "anomaly_rule_score", "rules", at))
    return reduce(DataFrame.unionByName, parts)
