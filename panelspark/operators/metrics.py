"""Evaluation of binary scores: log loss, confusion counts, ROC and precision-recall curves.

Every metric takes an optional ``by`` list and returns one result per group. Those with
``pooled`` also return the result over all values of that column, from the same pass.
Curves need running totals over scores in descending order. Instead of one
window over all rows (which would run in a single task), ``cumulative_counts``
first reduces rows to one per distinct score, range-partitions those by score,
adds up each partition, and broadcasts the partition offsets: every partition
then computes its own running totals in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from panelspark.session import materialize

EPS = 2.220446049250313e-16
F1_GUARD = 1e-12


def _by(by) -> list[str]:
    return list(by or [])


def _grouped(df: DataFrame, by, pooled: str | None) -> GroupedData:
    """Rows grouped ``by`` columns; with ``pooled``, by that column as well and over all its values (null) at once."""
    by = _by(by)
    return df.groupingSets([[*by, pooled], by], *by, pooled) if pooled else df.groupBy(*by)


def neg_log_loss(df: DataFrame, label: str = "actual", score: str = "prob_1", by=None, pooled: str | None = None) -> DataFrame:
    """Mean of ``y ln p + (1 - y) ln(1 - p)`` with ``p`` clipped to ``[eps, 1 - eps]``.

    Rows with a null score or label are skipped; ``n`` counts the rows used.
    """
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(EPS)), F.lit(1 - EPS))
    y = F.col(label).cast("double")
    ll = y * F.log(p) + (1 - y) * F.log(1 - p)
    return _grouped(rows, by, pooled).agg(
        F.count(F.lit(1)).alias("n"), F.avg(ll).alias("neg_log_loss")
    )


def apply_threshold(df: DataFrame, score: str = "prob_1", threshold: float | str = 0.5,
                    out: str = "prediction") -> DataFrame:
    """1 when the score is at or above the threshold (a number or a column), else 0."""
    t = F.col(threshold) if isinstance(threshold, str) else F.lit(threshold)
    s = F.col(score)
    return df.withColumn(out, F.when(s.isNull() | t.isNull(), None).when(s >= t, 1).otherwise(0).cast("int"))


def confusion_matrix(df: DataFrame, label: str = "actual", prediction: str = "prediction",
                     by=None) -> DataFrame:
    """Counts per (actual, prediction) in {0,1} x {0,1}; all four cells, empty ones 0."""
    y, p = F.col(label), F.col(prediction)
    cells = [(a, b) for a in (0, 1) for b in (0, 1)]
    counts = df.groupBy(*_by(by)).agg(
        *[F.count_if((y == a) & (p == b)).alias(f"_c{a}{b}") for a, b in cells]
    )
    items = F.array(
        *[
            F.struct(
                F.lit(a).alias("actual"), F.lit(b).alias("prediction"), F.col(f"_c{a}{b}").alias("n")
            )
            for a, b in cells
        ]
    )
    return counts.select(*_by(by), F.explode(items).alias("_r")).select(*_by(by), "_r.*")


def _zero_div(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def precision_recall_f1(df: DataFrame, label: str = "actual", prediction: str = "prediction",
                        by=None, pooled: str | None = None) -> DataFrame:
    """Positive-class precision, recall and F1; any 0/0 counts as 0."""
    y, p = F.col(label), F.col(prediction)
    counts = _grouped(df, by, pooled).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    prec = _zero_div(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    rec = _zero_div(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    with_pr = counts.withColumn("precision", prec).withColumn("recall", rec)
    f1 = _zero_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return with_pr.withColumn("f1", f1)


def cumulative_counts(df: DataFrame, label: str = "actual", score: str = "prob_1", by=None,
                      buckets: int | None = None) -> DataFrame:
    """Running true and false positive counts at each distinct score, highest first.

    Returns one row per group and distinct score with ``pos``/``neg`` (rows at
    that score), ``tp``/``fp`` (rows scoring at or above it), ``k`` (1-based
    rank of the score), the group totals ``n_pos``/``n_neg``, and the counts
    of the next lower score (``next_pos``/``next_neg``, null for the last).
    """
    by = _by(by)
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    y = F.col(label)
    counts = (
        df.where(F.col(score).isNotNull() & y.isNotNull())
        .groupBy(*by, F.col(score).cast("double").alias("_s"))
        .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    )
    ranged = materialize(
        counts.repartitionByRange(n, *[F.col(b) for b in by], F.col("_s").desc()).withColumn(
            "_part", F.spark_partition_id()
        )
    )
    part = ranged.groupBy("_part", *by).agg(
        F.sum("pos").alias("_ppos"),
        F.sum("neg").alias("_pneg"),
        F.count(F.lit(1)).alias("_pcnt"),
        F.max_by(F.struct("pos", "neg"), "_s").alias("_first"),
    )
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    nxt = Window.partitionBy(*by).orderBy("_part")
    offsets = part.select(
        "_part",
        *by,
        F.coalesce(F.sum("_ppos").over(before), F.lit(0)).alias("_opos"),
        F.coalesce(F.sum("_pneg").over(before), F.lit(0)).alias("_oneg"),
        F.coalesce(F.sum("_pcnt").over(before), F.lit(0)).alias("_ocnt"),
        F.sum("_ppos").over(whole).alias("n_pos"),
        F.sum("_pneg").over(whole).alias("n_neg"),
        F.lead("_first").over(nxt).alias("_next_first"),
    )
    joined = ranged.join(offsets, ["_part", *by])
    run = Window.partitionBy("_part", *by).orderBy(F.col("_s").desc())
    upto = run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        *by,
        F.col("_s").alias("score"),
        "pos",
        "neg",
        (F.col("_opos") + F.sum("pos").over(upto)).alias("tp"),
        (F.col("_oneg") + F.sum("neg").over(upto)).alias("fp"),
        (F.col("_ocnt") + F.row_number().over(run)).alias("k"),
        "n_pos",
        "n_neg",
        F.coalesce(F.lead("pos").over(run), F.col("_next_first.pos")).alias("next_pos"),
        F.coalesce(F.lead("neg").over(run), F.col("_next_first.neg")).alias("next_neg"),
    )


def _rate(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def roc_curve(df: DataFrame, label: str = "actual", score: str = "prob_1", by=None,
              drop_intermediate: bool = True) -> DataFrame:
    """ROC points per distinct score, after a start point at threshold +infinity.

    With ``drop_intermediate``, a point is dropped when the steps before and
    after it are equal in both false and true positives (it lies inside a
    straight run); the first and last score points are always kept.
    """
    by = _by(by)
    cum = cumulative_counts(df, label, score, by)
    if drop_intermediate:
        interior = (F.col("k") > 1) & F.col("next_pos").isNotNull()
        straight = (F.col("next_pos") == F.col("pos")) & (F.col("next_neg") == F.col("neg"))
        cum = cum.where(~(interior & straight))
    kept = cum.select(
        *by,
        F.col("k"),
        F.col("score").alias("threshold"),
        _rate("fp", "n_neg").alias("fpr"),
        _rate("tp", "n_pos").alias("tpr"),
    )
    groups = cum.select(*by, "n_pos", "n_neg").distinct()
    start = groups.select(
        *by,
        F.lit(0).cast("bigint").alias("k"),
        F.lit(float("inf")).alias("threshold"),
        F.when(F.col("n_neg") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("n_pos") > 0, F.lit(0.0)).alias("tpr"),
    )
    points = start.unionByName(kept)
    w = Window.partitionBy(*by).orderBy("k")
    return points.withColumn("point", (F.row_number().over(w) - 1).cast("int")).select(
        *by, "point", "threshold", "fpr", "tpr"
    )


def roc_auc(df: DataFrame, label: str = "actual", score: str = "prob_1", by=None) -> DataFrame:
    """Trapezoid area under the ROC curve (tied scores count one half); null without both classes."""
    by = _by(by)
    cum = cumulative_counts(df, label, score, by)
    prev_tp = F.col("tp") - F.col("pos")
    area = F.col("neg") * (F.col("tp") + prev_tp) / 2.0
    return cum.groupBy(*by).agg(
        F.when(
            (F.first("n_pos") > 0) & (F.first("n_neg") > 0),
            F.sum(area) / (F.first("n_pos") * F.first("n_neg")),
        ).alias("roc_auc")
    )


def pr_curve(df: DataFrame, label: str = "actual", score: str = "prob_1", by=None) -> DataFrame:
    """Precision and recall of ``score >= t`` per distinct score, plus the (recall 0, precision 1) end."""
    by = _by(by)
    cum = cumulative_counts(df, label, score, by)
    points = cum.select(
        *by,
        F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        _rate("tp", "n_pos").alias("recall"),
    )
    end = cum.select(*by).distinct().select(
        *by,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(end)


def average_precision(df: DataFrame, label: str = "actual", score: str = "prob_1", by=None) -> DataFrame:
    """Step-wise average precision: the sum of recall gains times precision."""
    by = _by(by)
    cum = cumulative_counts(df, label, score, by)
    gain = F.when(F.col("n_pos") > 0, F.col("pos") / F.col("n_pos"))
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    return cum.groupBy(*by).agg(F.sum(gain * precision).alias("average_precision"))


def pr_auc_interpolated(df: DataFrame, label: str = "actual", score: str = "prob_1", by=None) -> DataFrame:
    """Area under the precision-recall curve, interpolated continuously between score points.

    Between two consecutive points the false positives grow linearly with the
    true positives, which gives a closed form per segment; segments without
    new true positives add nothing.
    """
    by = _by(by)
    cum = cumulative_counts(df, label, score, by)
    tp0 = F.col("tp") - F.col("pos")
    fp0 = F.col("fp") - F.col("neg")
    big_p = F.col("n_pos")
    h = F.col("neg") / F.col("pos")
    a = 1 + h
    b = (fp0 - h * tp0) / big_p
    r0 = tp0 / big_p
    r1 = F.col("tp") / big_p
    log_term = F.when(b == 0, F.lit(0.0)).otherwise((b / a) * F.log((a * r1 + b) / (a * r0 + b)))
    seg = F.when((F.col("pos") > 0) & (big_p > 0), (r1 - r0 - log_term) / a)
    return cum.groupBy(*by).agg(F.sum(seg).alias("pr_auc"))


def best_f1_threshold(df: DataFrame, label: str = "actual", score: str = "prob_1", by=None) -> DataFrame:
    """The score threshold with the highest ``2PR/(P+R+1e-12)``; the lowest threshold wins ties."""
    by = _by(by)
    cum = cumulative_counts(df, label, score, by)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.when(F.col("n_pos") > 0, F.col("tp") / F.col("n_pos")).otherwise(F.lit(0.0))
    f1 = 2 * precision * recall / (precision + recall + F1_GUARD)
    scored = cum.select(*by, "score", f1.alias("f1"))
    order = F.struct(F.col("f1"), (-F.col("score")).alias("_neg_score"))
    best = scored.groupBy(*by).agg(F.max_by(F.struct("score", "f1"), order).alias("_b"))
    return best.select(*by, F.col("_b.score").alias("threshold"), F.col("_b.f1").alias("f1"))
