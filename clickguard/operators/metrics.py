"""Distributed classification metrics over (label, score) rows.

Inputs are DataFrames with an integer target ``y`` (0/1) and a score
``p``; ``by`` names grouping columns (split, model version, class) so one
pass evaluates many groups.

Plan shapes, chosen so nothing unaggregated lands in one task:

* Threshold-grid metrics (confusion counts, ROC and PR areas, loss) first
  aggregate rows into at most 201 grid buckets per group with map-side
  partial aggregation; the curve arithmetic then runs over those buckets.
* Exact average precision groups rows by distinct score, cuts the score
  axis into order-preserving ranges, one per partition, sums each range,
  and finishes with a window partitioned by range, so the running sum is
  split across tasks however many distinct scores there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.config import BCE_EPSILON, GRID_EPSILON, GRID_SIZE, SWEEP_THRESHOLDS
from clickguard.session import reusable


def _div0(num: Column, den: Column) -> Column:
    """num / den, or 0.0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def _divnull(num: Column, den: Column) -> Column:
    """num / den, or null when den is 0."""
    return F.when(den != 0, num / den)


def grid_bucket(p: Column, size: int = GRID_SIZE, eps: float = GRID_EPSILON) -> Column:
    """How many grid thresholds lie strictly below ``p`` (0..size).

    Thresholds are -eps, i/(size-1) for i = 1..size-2, and 1+eps.  A row in
    bucket b counts as positive at exactly the thresholds i < b.
    """
    inner = F.least(F.greatest(F.ceil(p * (size - 1)) - 1, F.lit(0)), F.lit(size - 2))
    return ((p > -eps).cast("int") + inner.cast("int") + (p > 1 + eps).cast("int"))


def bce_term(y: Column, p: Column, eps: float = BCE_EPSILON) -> Column:
    """Per-row binary cross-entropy with the probability clipped to [eps, 1-eps]."""
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def metric_panel(df: DataFrame, by: tuple[str, ...] = (), threshold: float = 0.5,
                 y: str = "y", p: str = "p", size: int = GRID_SIZE) -> DataFrame:
    """One row per group: rows, tp, fp, tn, fn, accuracy, precision, recall,
    roc_auc, pr_auc and loss.

    Counts use ``p > threshold``; the areas use the fixed threshold grid;
    ``loss`` is the mean binary cross-entropy (null for no rows).
    """
    yc, pc = F.col(y), F.col(p)
    buckets = (df.select(*by, yc.alias("_y"), pc.alias("_p"))
                 .groupBy(*by, grid_bucket(F.col("_p"), size).alias("b"))
                 .agg(F.count(F.lit(1)).alias("cnt"),
                      F.sum((F.col("_y") == 1).cast("long")).alias("pos"),
                      F.count_if((F.col("_p") > threshold) & (F.col("_y") == 1)).alias("tp_t"),
                      F.count_if((F.col("_p") > threshold) & (F.col("_y") != 1)).alias("fp_t"),
                      F.sum(bce_term(F.col("_y"), F.col("_p"))).alias("loss_sum")))
    w = (Window.partitionBy(*by) if by else Window.partitionBy()) \
        .orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    neg = F.col("cnt") - F.col("pos")
    with_above = buckets.select(
        "*",
        F.coalesce(F.sum("pos").over(w), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("cnt").over(w), F.lit(0)).alias("cnt_above"))
    inside = (F.col("b") >= 1) & (F.col("b") <= size - 1)
    # ROC: trapezoid between thresholds b-1 and b for every occupied bucket.
    roc_num = F.when(inside, neg.cast("double") * (2.0 * F.col("pos_above") + F.col("pos"))).otherwise(F.lit(0.0))
    # PR: Davis-Goadrich interpolation over the same segments.
    slope = F.col("pos") / F.col("cnt")
    intercept = F.col("pos_above") - slope * F.col("cnt_above")
    log_ratio = F.when(F.col("cnt_above") > 0,
                       F.log((F.col("cnt_above") + F.col("cnt")) / F.col("cnt_above"))).otherwise(F.lit(0.0))
    pr_num = F.when(inside & (F.col("cnt") > 0),
                    slope * (F.col("pos") + intercept * log_ratio)).otherwise(F.lit(0.0))
    totals = with_above.groupBy(*by).agg(
        F.sum("cnt").alias("rows"),
        F.sum("pos").alias("P"),
        F.sum("tp_t").alias("tp"),
        F.sum("fp_t").alias("fp"),
        F.sum("loss_sum").alias("loss_sum"),
        F.sum(roc_num.cast("double")).alias("roc_num"),
        F.sum(pr_num).alias("pr_num"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    P = F.coalesce(F.col("P"), F.lit(0))
    N = rows - P
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("bigint")
    fp = F.coalesce(F.col("fp"), F.lit(0)).cast("bigint")
    fn = (P - tp).cast("bigint")
    tn = (N - fp).cast("bigint")
    return totals.select(
        *by,
        rows.alias("rows"), tp.alias("tp"), fp.alias("fp"), tn.alias("tn"), fn.alias("fn"),
        _div0((tp + tn).cast("double"), rows.cast("double")).alias("accuracy"),
        _div0(tp.cast("double"), (tp + fp).cast("double")).alias("precision"),
        _div0(tp.cast("double"), (tp + fn).cast("double")).alias("recall"),
        F.when((P == 0) | (N == 0), F.lit(0.0))
         .otherwise(F.col("roc_num") / (2.0 * P * N)).alias("roc_auc"),
        F.when(P == 0, F.lit(0.0)).otherwise(F.col("pr_num") / P).alias("pr_auc"),
        _divnull(F.col("loss_sum"), rows.cast("double")).alias("loss"))


def confusion_counts(df: DataFrame, threshold: float = 0.5, by: tuple[str, ...] = (),
                     y: str = "y", p: str = "p") -> DataFrame:
    """tp, fp, tn, fn for ``p > threshold`` in one aggregate."""
    yc, pc = F.col(y), F.col(p)
    pred = pc > threshold
    return df.groupBy(*by).agg(
        F.count_if(pred & (yc == 1)).alias("tp"),
        F.count_if(pred & (yc != 1)).alias("fp"),
        F.count_if(~pred & (yc != 1)).alias("tn"),
        F.count_if(~pred & (yc == 1)).alias("fn"))


def binary_metrics(df: DataFrame, threshold: float = 0.5, by: tuple[str, ...] = (),
                   y: str = "y", p: str = "p") -> DataFrame:
    """Accuracy, precision and recall; 0 when a denominator is 0."""
    c = confusion_counts(df, threshold, by, y, p)
    tp, fp, tn, fn = (F.col(n).cast("double") for n in ("tp", "fp", "tn", "fn"))
    return c.select(*by,
                    _div0(tp + tn, tp + fp + tn + fn).alias("accuracy"),
                    _div0(tp, tp + fp).alias("precision"),
                    _div0(tp, tp + fn).alias("recall"))


def roc_auc(df: DataFrame, by: tuple[str, ...] = (), y: str = "y", p: str = "p") -> DataFrame:
    return metric_panel(df, by, y=y, p=p).select(*by, "roc_auc")


def pr_auc(df: DataFrame, by: tuple[str, ...] = (), y: str = "y", p: str = "p") -> DataFrame:
    return metric_panel(df, by, y=y, p=p).select(*by, "pr_auc")


def binary_cross_entropy(df: DataFrame, by: tuple[str, ...] = (), y: str = "y", p: str = "p") -> DataFrame:
    """rows and mean clipped binary cross-entropy (null for no rows)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                               F.avg(bce_term(F.col(y), F.col(p))).alias("loss"))


def softmax_cross_entropy(df: DataFrame, logits: str = "logits", y: str = "y",
                          by: tuple[str, ...] = ()) -> DataFrame:
    """rows and mean ``logsumexp(z) - z_y`` for two-way logits, overflow-free."""
    z0, z1 = F.col(logits)[0], F.col(logits)[1]
    m = F.greatest(z0, z1)
    lse = m + F.log(F.exp(z0 - m) + F.exp(z1 - m))
    zy = F.when(F.col(y) == 1, z1).otherwise(z0)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(lse - zy).alias("loss"))


def threshold_sweep(df: DataFrame, thresholds: tuple[float, ...] = SWEEP_THRESHOLDS,
                    by: tuple[str, ...] = (), y: str = "y", p: str = "p") -> DataFrame:
    """Precision and recall of ``p > t`` for each t, from one aggregate.

    Precision is null when nothing is predicted positive and recall is
    null when there are no positives.
    """
    yc, pc = F.col(y), F.col(p)
    aggs = [F.count_if(yc == 1).alias("P")]
    for k, t in enumerate(thresholds):
        aggs.append(F.count_if(pc > float(t)).alias(f"pp{k}"))
        aggs.append(F.count_if((pc > float(t)) & (yc == 1)).alias(f"tp{k}"))
    one = df.groupBy(*by).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"),
                 _divnull(F.col(f"tp{k}").cast("double"), F.col(f"pp{k}").cast("double")).alias("precision"),
                 _divnull(F.col(f"tp{k}").cast("double"), F.col("P").cast("double")).alias("recall"))
        for k, t in enumerate(thresholds)])
    return one.select(*by, F.inline(rows))


def class_balance(df: DataFrame, y: str = "y", classes: tuple[int, ...] = (0, 1),
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Per class: total rows, rows of that class, the rest, and their ratio."""
    yc = F.col(y)
    aggs = [F.count(F.lit(1)).alias("total")] + [F.count_if(yc == c).alias(f"c{c}") for c in classes]
    one = df.groupBy(*by).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("class"), F.col("total").alias("total"), F.col(f"c{c}").alias("pos"),
                 (F.col("total") - F.col(f"c{c}")).alias("neg"),
                 _divnull(F.col(f"c{c}").cast("double"),
                          (F.col("total") - F.col(f"c{c}")).cast("double")).alias("ratio"))
        for c in classes])
    return one.select(*by, F.inline(rows))


def _running_counts(df: DataFrame, by: tuple[str, ...], y: str, p: str, ranges: int | None = None) -> DataFrame:
    """Per distinct score ``_s``: ``pos`` and ``cnt`` of its rows, ``cum_pos`` and ``cum_cnt`` of those and all above."""
    yc = F.col(y)
    scores = (df.select(*by, F.col(p).alias("_s"), (yc == 1).cast("long").alias("_pos"))
                .groupBy(*by, "_s").agg(F.sum("_pos").alias("pos"), F.count(F.lit(1)).alias("cnt")))
    # Partitions by score range, numbered in the order of the scores; saved, so that the numbers stay.
    dealt = scores.repartitionByRange(ranges, "_s") if ranges else scores.repartitionByRange("_s")
    scores = reusable(dealt.withColumn("_r", F.spark_partition_id()))
    sums = scores.groupBy(*by, "_r").agg(F.sum("pos").alias("rpos"), F.sum("cnt").alias("rcnt"))
    w_ranges = (Window.partitionBy(*by) if by else Window.partitionBy()) \
        .orderBy(F.col("_r").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*by, "_r",
                          F.coalesce(F.sum("rpos").over(w_ranges), F.lit(0)).alias("pos_off"),
                          F.coalesce(F.sum("rcnt").over(w_ranges), F.lit(0)).alias("cnt_off"))
    w = Window.partitionBy(*by, "_r").orderBy(F.col("_s").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = scores.join(offsets, [*by, "_r"])
    return joined.select(
        *by, "_s", "pos", "cnt",
        (F.col("pos_off") + F.sum("pos").over(w)).alias("cum_pos"),
        (F.col("cnt_off") + F.sum("cnt").over(w)).alias("cum_cnt"))


def average_precision(df: DataFrame, by: tuple[str, ...] = (), y: str = "y", p: str = "p",
                      ranges: int | None = None) -> DataFrame:
    """Exact step-wise average precision per group; tied scores form one step.

    AP = (1/P) * sum over distinct scores s (descending) of
    pos(s) * pos(>= s) / rows(>= s); null when P = 0.
    """
    total = _running_counts(df, by, y, p, ranges).groupBy(*by).agg(
        F.sum("pos").alias("P"),
        F.sum(F.col("pos").cast("double") * F.col("cum_pos") / F.col("cum_cnt")).alias("num"))
    return total.select(*by, _divnull(F.col("num"), F.col("P").cast("double")).alias("average_precision"))


def lowest_threshold(df: DataFrame, min_precision: float, y: str = "y", p: str = "p",
                     ranges: int | None = None) -> float | None:
    """Smallest t, out of 0 and all scores, for which ``p > t`` has at least ``min_precision``; None without one."""
    steps = _running_counts(df, (), y, p, ranges)
    above, hits = F.col("cum_cnt") - F.col("cnt"), F.col("cum_pos") - F.col("pos")
    found = steps.agg(F.min(F.when((above > 0) & (hits / above >= min_precision), F.col("_s"))).alias("t"),
                      F.sum(F.when(F.col("_s") > 0, F.col("pos"))).alias("hits"),
                      F.sum(F.when(F.col("_s") > 0, F.col("cnt"))).alias("above")).first()
    return 0.0 if found.above and found.hits / found.above >= min_precision else found.t


def one_vs_rest(df: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Two rows per input row: class 1 scored by p, class 0 by 1 - p."""
    yc, pc = F.col(y), F.col(p)
    pairs = F.array(
        F.struct(F.lit(0).alias("class"), (1 - pc).alias("score"), (yc == 0).cast("int").alias("target")),
        F.struct(F.lit(1).alias("class"), pc.alias("score"), (yc == 1).cast("int").alias("target")))
    return df.select(F.inline(pairs))


def class_report(df: DataFrame, y: str = "y", p: str = "p",
                 thresholds: tuple[float, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """Per class and threshold: counts, ratio, average precision, precision, recall.

    Counts and the sweep come from one aggregate grouped by class; the
    average precision is the range-split computation above.
    """
    ovr = reusable(one_vs_rest(df, y, p))
    target, score = F.col("target"), F.col("score")
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(target == 1).alias("pos")]
    for k, t in enumerate(thresholds):
        aggs.append(F.count_if(score > float(t)).alias(f"pp{k}"))
        aggs.append(F.count_if((score > float(t)) & (target == 1)).alias(f"tp{k}"))
    one = ovr.groupBy("class").agg(*aggs)
    neg = F.col("total") - F.col("pos")
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"),
                 _divnull(F.col(f"tp{k}").cast("double"), F.col(f"pp{k}").cast("double")).alias("precision"),
                 _divnull(F.col(f"tp{k}").cast("double"), F.col("pos").cast("double")).alias("recall"))
        for k, t in enumerate(thresholds)])
    report = one.select("class", "total", "pos", neg.alias("neg"),
                        _divnull(F.col("pos").cast("double"), neg.cast("double")).alias("ratio"),
                        F.inline(rows))
    ap = average_precision(ovr, ("class",), "target", "score").withColumnRenamed("average_precision", "ap")
    return (report.join(ap, "class")
                  .select("class", "threshold", "total", "pos", "neg", "ratio", "ap", "precision", "recall"))
