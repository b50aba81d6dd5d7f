"""Evaluation of predictions against labels, as Spark aggregates.

Classification metrics are computed from the (label, prediction) pair
counts, a frame bounded by the number of classes squared.  ROC AUC and the
best-F1 threshold sweep the distinct score values in order: sums run within
ranges of the scores and range totals carry them on, so scores of any
precision stay spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLD_SALT_BITS = 6

#: Ranges in which running sums over scores are taken.
SCORE_RANGES = 200


def labelled(df: DataFrame, label: str = "reviewed_pattern") -> DataFrame:
    """Rows whose label is present: not NULL and not the empty text."""
    return df.filter(F.col(label).isNotNull() & (F.col(label) != ""))


def confusion(df: DataFrame, label: str, pred: str, label_out: str = "reviewed_pattern",
              pred_out: str = "predicted_pattern") -> DataFrame:
    return (df.groupBy(F.col(label).alias(label_out), F.col(pred).alias(pred_out))
            .agg(F.count(F.lit(1)).cast("bigint").alias("wafer_count"))
            .withColumn("is_match", F.coalesce(F.col(label_out) == F.col(pred_out), F.lit(False))))


def class_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Rows (metric, value, n): accuracy, macro_f1 and recall_<class> per label class.

    Macro F1 averages over every class seen as label or prediction; a zero
    denominator in precision, recall or F1 gives 0.
    """
    pairs = df.groupBy(F.col(label).alias("l"), F.col(pred).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    n, none = F.col("n"), F.lit(0).cast("bigint")
    hit = F.when(F.col("l") == F.col("p"), n).otherwise(none)
    sides = F.array(F.struct(F.col("l").alias("cls"), n.alias("n_label"), none.alias("n_pred"), hit.alias("tp")),
                    F.struct(F.col("p").alias("cls"), none.alias("n_label"), n.alias("n_pred"), none.alias("tp")))
    cls = (pairs.select(F.explode(sides).alias("s")).groupBy("s.cls")
           .agg(*[F.sum(f"s.{c}").alias(c) for c in ("n_label", "n_pred", "tp")]))
    precision = F.when(F.col("n_pred") > 0, F.col("tp") / F.col("n_pred")).otherwise(0.0)
    recall = F.when(F.col("n_label") > 0, F.col("tp") / F.col("n_label")).otherwise(0.0)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)

    def row(metric: Column, value: Column, count: Column) -> Column:
        return F.struct(metric.alias("metric"), value.cast("double").alias("value"), count.cast("bigint").alias("n"))

    one = F.when(F.col("n_label") > 0, row(F.concat(F.lit("recall_"), F.col("cls")), recall, F.col("n_label")))
    totals = cls.agg(F.sum("tp").alias("tp"), F.sum("n_label").alias("n"), F.avg(f1).alias("macro_f1"),
                     F.collect_list(one).alias("recalls"))
    overall = F.array(row(F.lit("accuracy"), F.try_divide("tp", "n"), F.col("n")),
                      row(F.lit("macro_f1"), F.col("macro_f1"), F.col("n")))
    return totals.select(F.explode(F.concat(overall, "recalls")).alias("m")).select("m.*")


def score_curve(df: DataFrame, score: str, positive: Column) -> DataFrame:
    """For each distinct score ``s`` its ``pos`` and ``neg`` rows, those below it, and all there are."""
    counts = (df.filter(F.col(score).isNotNull())
              .groupBy(F.col(score).alias("s"))
              .agg(F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg")))
    ends = F.lit(sorted(set(counts.approxQuantile("s", [i / SCORE_RANGES for i in range(1, SCORE_RANGES)], 1e-3)))).cast("array<double>")
    ranged = counts.withColumn("range", F.size(F.filter(ends, lambda end: end < F.col("s"))))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    sums = ranged.groupBy("range").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    carried = sums.select("range", F.sum("p").over(before).alias("p"), F.sum("n").over(before).alias("n"),
                          F.sum("p").over(everywhere).alias("pos_all"), F.sum("n").over(everywhere).alias("neg_all"))
    inside = Window.partitionBy("range").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    below = ranged.withColumn("pos_in", F.sum("pos").over(inside)).withColumn("neg_in", F.sum("neg").over(inside)).join(carried, "range")

    def total(a: str, b: str) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    return below.select("s", "pos", "neg", total("p", "pos_in").alias("pos_below"), total("n", "neg_in").alias("neg_below"), "pos_all", "neg_all")


def roc_auc(df: DataFrame, score: str, positive: Column) -> DataFrame:
    """One row (auc, n_pos, n_neg): P(positive scores above negative), ties count one half."""
    wins = F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))
    agg = score_curve(df, score, positive).agg(F.sum(wins).alias("wins"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint")
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint")
    return agg.select(F.when((n_pos > 0) & (n_neg > 0), F.col("wins") / (n_pos * n_neg)).alias("auc"),
                      n_pos.alias("n_pos"), n_neg.alias("n_neg"))


def best_f1_threshold(df: DataFrame, score: str, positive: Column) -> DataFrame:
    """The distinct score whose ``score >= t`` flag has the best F1 (smallest t on ties)."""
    hits, flagged = F.col("pos_all") - F.col("pos_below"), F.col("pos_all") + F.col("neg_all") - F.col("pos_below") - F.col("neg_below")
    scored = score_curve(df, score, positive).filter("pos_all > 0").select(
        F.col("s").alias("threshold"), (hits / flagged).alias("precision"), (hits / F.col("pos_all")).alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    scored = scored.withColumn("f1", f1)
    best = scored.agg(F.max_by(F.struct("threshold", "precision", "recall", "f1"),
                               F.struct(F.col("f1"), -F.col("threshold"))).alias("b"))
    return best.filter(F.col("b").isNotNull()).select("b.threshold", "b.precision", "b.recall", "b.f1")


def stratified_folds(df: DataFrame, label: str, k: int = 5, seed: int = 42,
                     id_cols: tuple[str, ...] = ("wafer_id",)) -> DataFrame:
    """Seeded fold in 0..k-1 per row; within each label fold sizes differ by at most 1.

    Rows are ordered by a seeded hash inside their label and dealt round
    robin.  The rank inside a label is computed without one window over
    the whole label: each label is salted into hash-range buckets, rows are
    ranked inside their bucket, and bucket offsets come from the (labels x
    buckets) count table.  A label holding a third of all rows is thus
    spread over many tasks.
    """
    h = F.xxhash64(*[F.col(c) for c in id_cols], F.col(label), F.lit(seed))
    # The top bits of the hash pick the bucket, so (bucket, hash) orders rows
    # exactly as the hash alone does.
    keyed = df.withColumn("_h", h).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h"), 64 - FOLD_SALT_BITS).cast("int"))
    in_bucket = keyed.withColumn(
        "_r", F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", *id_cols)) - 1)
    sizes = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.partitionBy(label).orderBy("_b")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    ranked = in_bucket.join(offsets, [label, "_b"])
    return ranked.withColumn("fold", ((F.col("_off") + F.col("_r")) % k).cast("int")).drop("_h", "_b", "_r", "_off")
