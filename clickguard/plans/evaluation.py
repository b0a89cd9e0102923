"""Evaluation jobs: metrics of registered models on the visit splits.

The scored set S is every usable visit (label 0 or 1, good features) with
its split, ``y = label`` and ``p`` = the model's spam probability.  Metric
operators aggregate S in one or two passes; see
:mod:`clickguard.operators.metrics` for the plan shapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import SWEEP_THRESHOLDS
from clickguard.functions.features import valid_label
from clickguard.operators import metrics as M
from clickguard.operators.prepare import usable_examples
from clickguard.operators.registry import ModelRegistry
from clickguard.operators.scoring import score, score_versions
from clickguard.plans.preparation import USABLE_ROWS_SQL_CTE
from clickguard.plans.scoring import FORWARD_PASS_SQL_CTE, LATEST_READY_SQL
from clickguard.sources.tables import labelled_visits

# --------------------------------------------------------------------------
# DuckDB statements of the same results, brute force over the 200 thresholds
# --------------------------------------------------------------------------


def _scored_sql(version_sql: str = LATEST_READY_SQL, where: str = "split = 'test'") -> str:
    return f"""
{USABLE_ROWS_SQL_CTE},
src AS (SELECT row_number() OVER () AS rid, uuid, split, label, {version_sql} AS model_version, vals AS x
        FROM usable WHERE {where}),
{FORWARD_PASS_SQL_CTE},
s AS (SELECT src.split, src.model_version, src.label AS y, scored.p, scored.z FROM scored JOIN src USING (rid))"""


_GRID_SQL_CTE = """
grid AS (SELECT i, CASE WHEN i = 0 THEN -1e-7 WHEN i = 199 THEN 1 + 1e-7 ELSE i / 199.0 END AS t FROM range(200) r(i)),
curve AS (
  SELECT g.i, count(*) FILTER (WHERE s.p > g.t AND s.y = 1) AS tp, count(*) FILTER (WHERE s.p > g.t AND s.y = 0) AS fp
  FROM grid g, s GROUP BY g.i
),
tot AS (SELECT count(*) FILTER (WHERE y = 1) AS pp, count(*) FILTER (WHERE y = 0) AS nn FROM s),
seg AS (SELECT i, tp, fp, tp + fp AS k, lead(tp) OVER (ORDER BY i) AS tp1, lead(fp) OVER (ORDER BY i) AS fp1,
               lead(tp + fp) OVER (ORDER BY i) AS k1 FROM curve)"""

CONFUSION_COUNTS_SQL = f"""
WITH {_scored_sql()}
SELECT count(*) FILTER (WHERE p > 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p > 0.5 AND y = 0) AS fp,
       count(*) FILTER (WHERE p <= 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE p <= 0.5 AND y = 1) AS fn
FROM s
"""

BINARY_METRICS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM c
"""

ROC_AUC_GRID_SQL = f"""
WITH {_scored_sql()}, {_GRID_SQL_CTE}
SELECT CASE WHEN max(pp) = 0 OR max(nn) = 0 THEN 0.0
            ELSE sum((fp - fp1) / nn * (tp + tp1) / (2.0 * pp)) END AS roc_auc
FROM seg, tot WHERE i < 199
"""

PR_AUC_GRID_SQL = f"""
WITH {_scored_sql()}, {_GRID_SQL_CTE}
SELECT CASE WHEN max(pp) = 0 THEN 0.0 ELSE coalesce(sum(
         ((tp - tp1) / (k - k1)) * ((tp - tp1) + (tp1 - ((tp - tp1) / (k - k1)) * k1)
           * CASE WHEN k1 = 0 THEN 0.0 ELSE ln(k / k1) END) / pp) FILTER (WHERE k <> k1), 0.0) END AS pr_auc
FROM seg, tot WHERE i < 199
"""

AVERAGE_PRECISION_SQL = f"""
WITH {_scored_sql()},
d AS (SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) AS cnt FROM s GROUP BY p),
c AS (SELECT pos, sum(pos) OVER (ORDER BY p DESC) AS cp, sum(cnt) OVER (ORDER BY p DESC) AS cc FROM d)
SELECT CASE WHEN sum(pos) = 0 THEN NULL ELSE sum(pos * cp / cc) / sum(pos) END AS average_precision FROM c
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {_scored_sql()},
t AS (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold)
SELECT threshold,
  CASE WHEN count(*) FILTER (WHERE p > threshold) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE p > threshold AND y = 1)) / (count(*) FILTER (WHERE p > threshold)) END AS precision,
  CASE WHEN count(*) FILTER (WHERE y = 1) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE p > threshold AND y = 1)) / (count(*) FILTER (WHERE y = 1)) END AS recall
FROM t, s GROUP BY threshold
"""

CLASS_BALANCE_SQL = f"""
WITH {_scored_sql()},
c AS (SELECT unnest([0, 1]) AS class)
SELECT class, count(*) AS total, count(*) FILTER (WHERE y = class) AS pos,
       count(*) - count(*) FILTER (WHERE y = class) AS neg,
       CASE WHEN count(*) - count(*) FILTER (WHERE y = class) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE y = class) / (count(*) - count(*) FILTER (WHERE y = class)) END AS ratio
FROM c, s GROUP BY class
"""

CLASS_REPORT_SQL = f"""
WITH {_scored_sql()},
o AS (SELECT 1 AS class, p AS score, CASE WHEN y = 1 THEN 1 ELSE 0 END AS target FROM s
      UNION ALL SELECT 0 AS class, 1 - p AS score, CASE WHEN y = 0 THEN 1 ELSE 0 END AS target FROM s),
d AS (SELECT class, score, sum(target) AS pos, count(*) AS cnt FROM o GROUP BY class, score),
c AS (SELECT class, pos, sum(pos) OVER (PARTITION BY class ORDER BY score DESC) AS cp,
             sum(cnt) OVER (PARTITION BY class ORDER BY score DESC) AS cc FROM d),
ap AS (SELECT class, CASE WHEN sum(pos) = 0 THEN NULL ELSE sum(pos * cp / cc) / sum(pos) END AS ap FROM c GROUP BY class),
bal AS (SELECT class, count(*) AS total, sum(target) AS pos, count(*) - sum(target) AS neg FROM o GROUP BY class),
t AS (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold),
sw AS (SELECT class, threshold,
         CASE WHEN count(*) FILTER (WHERE score > threshold) = 0 THEN NULL
              ELSE (count(*) FILTER (WHERE score > threshold AND target = 1)) / (count(*) FILTER (WHERE score > threshold)) END AS precision,
         CASE WHEN sum(target) = 0 THEN NULL
              ELSE (count(*) FILTER (WHERE score > threshold AND target = 1)) / sum(target) END AS recall
       FROM t, o GROUP BY class, threshold)
SELECT sw.class, sw.threshold, bal.total, bal.pos::BIGINT AS pos, bal.neg::BIGINT AS neg,
       CASE WHEN bal.neg = 0 THEN NULL ELSE bal.pos / bal.neg END AS ratio, ap.ap, sw.precision, sw.recall
FROM sw JOIN bal USING (class) JOIN ap USING (class)
"""

BINARY_CROSS_ENTROPY_SQL = f"""
WITH {_scored_sql()}
SELECT count(*) AS rows,
       avg(-(y * ln(least(greatest(p, 1e-7), 1 - 1e-7)) + (1 - y) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7)))) AS loss
FROM s
"""

SOFTMAX_CROSS_ENTROPY_SQL = f"""
WITH {_scored_sql(version_sql="2")}
SELECT count(*) AS rows,
       avg(greatest(z[1], z[2]) + ln(exp(z[1] - greatest(z[1], z[2])) + exp(z[2] - greatest(z[1], z[2])))
           - CASE WHEN y = 1 THEN z[2] ELSE z[1] END) AS loss
FROM s
"""


def _panel_sql(where: str, split_expr: str) -> str:
    return f"""
WITH {_scored_sql(where=where)}, {_GRID_SQL_CTE},
roc AS (SELECT CASE WHEN max(pp) = 0 OR max(nn) = 0 THEN 0.0
                    ELSE sum((fp - fp1) / nn * (tp + tp1) / (2.0 * pp)) END AS auc,
               CASE WHEN max(pp) = 0 THEN 0.0 ELSE coalesce(sum(
                 ((tp - tp1) / (k - k1)) * ((tp - tp1) + (tp1 - ((tp - tp1) / (k - k1)) * k1)
                   * CASE WHEN k1 = 0 THEN 0.0 ELSE ln(k / k1) END) / pp) FILTER (WHERE k <> k1), 0.0) END AS prc
        FROM seg, tot WHERE i < 199),
c AS (SELECT count(*) FILTER (WHERE p > 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p > 0.5 AND y = 0) AS fp,
             count(*) FILTER (WHERE p <= 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE p <= 0.5 AND y = 1) AS fn,
             avg(-(y * ln(least(greatest(p, 1e-7), 1 - 1e-7)) + (1 - y) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7)))) AS loss
      FROM s)
SELECT {split_expr} AS split, tp, fp, tn, fn,
       CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       auc, prc, loss
FROM c, roc
"""


EPOCH_METRIC_PANEL_SQL = _panel_sql("split = 'validation'", "'validation'")

# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def scored_usable(spark: SparkSession, data_dir: str, version: int | None = None,
                  split: str | tuple[str, ...] | None = "test", outputs: tuple[str, ...] = ("spam_probability",),
                  registry: ModelRegistry | None = None) -> DataFrame:
    """Usable visits with split, y and p from a registered model, by default of the registry in ``data_dir``.

    The split filter is applied before scoring, so only the rows that are
    evaluated pass through the forward pass.
    """
    model = (registry or ModelRegistry(spark, base_dir=data_dir)).load(version)
    ann = usable_examples(labelled_visits(spark, data_dir))
    # Filter on cheap columns only; rows whose features do not parse have
    # null values and are left out by the scorer.
    rows = ann.where(valid_label(F.col("label")))
    if split is not None:
        rows = rows.where(F.col("split").isin(*([split] if isinstance(split, str) else split)))
    rows = rows.select("uuid", "split", F.col("label").alias("y"), "values")
    scored = score(rows, model, "values", outputs).drop("values")
    if "spam_probability" in outputs:
        scored = scored.withColumnRenamed("spam_probability", "p")
    return scored.withColumn("model_version", F.lit(model.version).cast("int"))


def confusion_counts(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """tp, fp, tn, fn of the latest ready model on the test split."""
    s = scored_usable(spark, data_dir)
    return M.confusion_counts(s, threshold)


def binary_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision and recall on the test split."""
    return M.binary_metrics(scored_usable(spark, data_dir), threshold)


def roc_auc_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoidal ROC area on the 200-threshold grid, test split."""
    return M.roc_auc(scored_usable(spark, data_dir))


def pr_auc_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated precision-recall area on the same grid, test split."""
    return M.pr_auc(scored_usable(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact step-wise average precision on the test split."""
    return M.average_precision(scored_usable(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str,
                    thresholds: tuple[float, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """Precision and recall at each sweep threshold, test split."""
    return M.threshold_sweep(scored_usable(spark, data_dir), thresholds)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-versus-rest class counts and ratio on the test split."""
    return M.class_balance(scored_usable(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and sweep threshold: counts, ratio, AP, precision, recall."""
    return M.class_report(scored_usable(spark, data_dir))


def binary_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean binary cross-entropy on the test split."""
    return M.binary_cross_entropy(scored_usable(spark, data_dir))


def softmax_cross_entropy(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """Rows and mean softmax cross-entropy of a two-output version's logits."""
    s = scored_usable(spark, data_dir, version=version, outputs=("logits",))
    return M.softmax_cross_entropy(s, "logits", "y")


PANEL_COLUMNS = ("tp", "fp", "tn", "fn", "accuracy", "precision", "recall")


def epoch_metric_panel(spark: SparkSession, data_dir: str, split: str = "validation") -> DataFrame:
    """The nine training metrics and the loss for one split in one row."""
    panel = M.metric_panel(scored_usable(spark, data_dir, split=split))
    return panel.select(F.lit(split).alias("split"), *PANEL_COLUMNS,
                        F.col("roc_auc").alias("auc"), F.col("pr_auc").alias("prc"), "loss")


def evaluate_latest_model_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the latest ready model on each split, in one pass per metric family."""
    s = M.reusable(scored_usable(spark, data_dir, split=None))
    panel = M.metric_panel(s, ("split",))
    ap = M.average_precision(s, ("split",))
    return panel.join(ap, "split").select(
        "split", "rows", *PANEL_COLUMNS, "roc_auc", "pr_auc", "average_precision", "loss")


def score_test_rows(spark: SparkSession, data_dir: str, registry: ModelRegistry, versions: list[int]) -> DataFrame:
    """(y, model_version, p, pred_label) of the usable test rows under each version, in one pass over them."""
    ann = usable_examples(labelled_visits(spark, data_dir))
    test = (ann.where(valid_label(F.col("label")) & (F.col("split") == "test"))
               .select(F.col("label").alias("y"), "values"))
    return M.reusable(score_versions(test, [registry.load(v) for v in versions], "values", keep=("y",))
                      .withColumnRenamed("spam_probability", "p"))


def evaluate_all_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ready version on the test split: accuracy at its threshold, areas, AP.

    The test rows are parsed once and scored by all ready versions in a
    single pass; the metrics are then grouped by version.
    """
    registry = ModelRegistry(spark, base_dir=data_dir)
    ready = registry.versions().where(F.col("status") == "ready").select("model_version", "preset")
    versions = sorted(r["model_version"] for r in ready.collect())
    if not versions:
        return spark.createDataFrame([], "model_version int, preset string, rows bigint, accuracy double, "
                                         "roc_auc double, pr_auc double, average_precision double")
    scored = score_test_rows(spark, data_dir, registry, versions)
    acc = scored.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("pred_label") == F.col("y")).cast("double")).alias("accuracy"))
    panel = M.metric_panel(scored, ("model_version",)).select("model_version", "roc_auc", "pr_auc")
    ap = M.average_precision(scored, ("model_version",))
    return (acc.join(panel, "model_version").join(ap, "model_version").join(ready, "model_version")
               .select("model_version", "preset", "rows", "accuracy", "roc_auc", "pr_auc", "average_precision"))


# --------------------------------------------------------------------------
# DuckDB statements for grouped evaluation, brute force per group
# --------------------------------------------------------------------------

def _grouped_metrics_sql(key: str) -> str:
    """CTEs over ``s(key, y, p)``: areas, average precision and counts per group."""
    return f"""
grid AS (SELECT i, CASE WHEN i = 0 THEN -1e-7 WHEN i = 199 THEN 1 + 1e-7 ELSE i / 199.0 END AS t FROM range(200) r(i)),
curve AS (
  SELECT s.{key} AS g, grid.i, count(*) FILTER (WHERE s.p > grid.t AND s.y = 1) AS tp,
         count(*) FILTER (WHERE s.p > grid.t AND s.y = 0) AS fp
  FROM grid, s GROUP BY s.{key}, grid.i
),
tot AS (SELECT {key} AS g, count(*) FILTER (WHERE y = 1) AS pp, count(*) FILTER (WHERE y = 0) AS nn FROM s GROUP BY {key}),
seg AS (SELECT g, i, tp, fp, tp + fp AS k, lead(tp) OVER (PARTITION BY g ORDER BY i) AS tp1,
               lead(fp) OVER (PARTITION BY g ORDER BY i) AS fp1, lead(tp + fp) OVER (PARTITION BY g ORDER BY i) AS k1
        FROM curve),
areas AS (
  SELECT g,
    CASE WHEN max(pp) = 0 OR max(nn) = 0 THEN 0.0 ELSE sum((fp - fp1) / nn * (tp + tp1) / (2.0 * pp)) END AS roc_auc,
    CASE WHEN max(pp) = 0 THEN 0.0 ELSE coalesce(sum(
      ((tp - tp1) / (k - k1)) * ((tp - tp1) + (tp1 - ((tp - tp1) / (k - k1)) * k1)
        * CASE WHEN k1 = 0 THEN 0.0 ELSE ln(k / k1) END) / pp) FILTER (WHERE k <> k1), 0.0) END AS pr_auc
  FROM seg JOIN tot USING (g) WHERE i < 199 GROUP BY g
),
dist AS (SELECT {key} AS g, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) AS cnt FROM s GROUP BY {key}, p),
cum AS (SELECT g, pos, sum(pos) OVER (PARTITION BY g ORDER BY p DESC) AS cp,
               sum(cnt) OVER (PARTITION BY g ORDER BY p DESC) AS cc FROM dist),
ap AS (SELECT g, CASE WHEN sum(pos) = 0 THEN NULL ELSE sum(pos * cp / cc) / sum(pos) END AS average_precision
       FROM cum GROUP BY g)"""


EVALUATE_LATEST_MODEL_BY_SPLIT_SQL = f"""
WITH {_scored_sql(where="TRUE")}, {_grouped_metrics_sql("split")},
cm AS (
  SELECT split AS g, count(*) AS rows,
         count(*) FILTER (WHERE p > 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p > 0.5 AND y = 0) AS fp,
         count(*) FILTER (WHERE p <= 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE p <= 0.5 AND y = 1) AS fn,
         avg(-(y * ln(least(greatest(p, 1e-7), 1 - 1e-7)) + (1 - y) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7))))
           AS loss
  FROM s GROUP BY split
)
SELECT g AS split, rows, tp, fp, tn, fn,
       CASE WHEN rows = 0 THEN 0.0 ELSE (tp + tn) / rows END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       roc_auc, pr_auc, average_precision, loss
FROM cm JOIN areas USING (g) JOIN ap USING (g)
"""

EVALUATE_ALL_MODEL_VERSIONS_SQL = f"""
WITH {USABLE_ROWS_SQL_CTE},
ready AS (SELECT model_version, preset, threshold FROM model_versions WHERE status = 'ready'),
src AS (SELECT row_number() OVER () AS rid, u.label, r.model_version, u.vals AS x
        FROM usable u CROSS JOIN ready r WHERE u.split = 'test'),
{FORWARD_PASS_SQL_CTE},
s AS (SELECT src.model_version, src.label AS y, scored.p FROM scored JOIN src USING (rid)),
{_grouped_metrics_sql("model_version")},
acc AS (
  SELECT s.model_version AS g, count(*) AS rows,
         avg(CASE WHEN (s.p > r.threshold) = (s.y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM s JOIN ready r USING (model_version) GROUP BY s.model_version
)
SELECT g AS model_version, r.preset, rows, accuracy, roc_auc, pr_auc, average_precision
FROM acc JOIN areas USING (g) JOIN ap USING (g) JOIN ready r ON r.model_version = g
"""
