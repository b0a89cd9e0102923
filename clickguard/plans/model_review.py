"""Jobs that examine the newest serving model on labelled visits, and adjust it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.functions.features import valid_label
from clickguard.operators import metrics as M
from clickguard.operators.prepare import usable_examples
from clickguard.operators.registry import serving_registry
from clickguard.operators.scoring import score_without_each
from clickguard.plans.evaluation import scored_usable
from clickguard.plans.preparation import USABLE_ROWS_SQL_CTE
from clickguard.plans.scoring import FORWARD_PASS_SQL_CTE, LATEST_READY_SQL
from clickguard.session import new_work_path, reusable
from clickguard.sources.tables import labelled_visits

#: The serving registry under the names that the forward pass reads.
SERVING_SQL_CTE = """
model_versions AS (SELECT * FROM served_models), model_layers AS (SELECT * FROM served_layers)"""

TUNE_MODEL_THRESHOLD_SQL = f"""
WITH {SERVING_SQL_CTE}, {USABLE_ROWS_SQL_CTE},
src AS (SELECT row_number() OVER () AS rid, split, label, {LATEST_READY_SQL} AS model_version, vals AS x
        FROM usable WHERE split <> 'train'),
{FORWARD_PASS_SQL_CTE},
s AS MATERIALIZED (SELECT split, label AS y, p FROM scored JOIN src USING (rid)),
candidate AS (SELECT 0.0::DOUBLE AS t UNION SELECT p FROM s WHERE split = 'validation'),
chosen AS (SELECT min(t) AS t FROM (
  SELECT t FROM candidate JOIN s ON p > t WHERE split = 'validation' GROUP BY t HAVING avg(y) >= 0.7))
SELECT split, (SELECT max(model_version) + 1 FROM model_versions) AS model_version, t AS threshold, count(p) AS rows,
       count(*) FILTER (WHERE p > t) AS predicted,
       sum(y) FILTER (WHERE p > t) / nullif(count(*) FILTER (WHERE p > t), 0) AS precision,
       count(*) FILTER (WHERE p > t AND y = 1) / nullif(count(*) FILTER (WHERE y = 1), 0) AS recall
FROM (SELECT unnest(['validation', 'test']) AS split) LEFT JOIN s USING (split), chosen
WHERE t IS NOT NULL GROUP BY split, t
"""

RANK_FEATURE_INFLUENCE_SQL = f"""
WITH {SERVING_SQL_CTE}, {USABLE_ROWS_SQL_CTE},
src AS (
  SELECT row_number() OVER () AS rid, k, label, model_version,
         list_transform(vals, lambda v, i: CASE WHEN i = k + 1 THEN feature_mean[i] ELSE v END) AS x
  FROM usable, range(-1, 75) r(k), (SELECT * FROM model_versions WHERE model_version = {LATEST_READY_SQL})
  WHERE split = 'test'),
{FORWARD_PASS_SQL_CTE},
d AS (SELECT k, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) AS cnt FROM scored JOIN src USING (rid) GROUP BY k, p),
c AS (SELECT k, pos, sum(pos) OVER (PARTITION BY k ORDER BY p DESC) AS cp,
             sum(cnt) OVER (PARTITION BY k ORDER BY p DESC) AS cc FROM d),
ap AS (SELECT k, CASE WHEN sum(pos) > 0 THEN sum(pos * cp / cc) / sum(pos) END AS average_precision FROM c GROUP BY k)
SELECT i::INTEGER AS feature_index, average_precision,
       (SELECT average_precision FROM ap WHERE k = -1) - average_precision AS precision_drop
FROM range(75) f(i) LEFT JOIN ap ON k = i
"""


def tune_model_threshold(spark: SparkSession, data_dir: str, min_precision: float = 0.7,
                         registry_root: str | None = None) -> DataFrame:
    """Publish the newest model with the lowest threshold that reaches ``min_precision``, and check it.

    The threshold is chosen on validation rows; test rows only show whether
    it holds.  The new version goes below ``registry_root``.  Where no
    threshold is precise enough, nothing is published and no row returned.
    """
    registry = serving_registry(spark, data_dir, registry_root or new_work_path(spark, "registry"))
    model = registry.load()
    scored = reusable(scored_usable(spark, data_dir, model.version, ("validation", "test"), registry=registry))
    threshold = M.lowest_threshold(scored.where("split = 'validation'"), min_precision)
    schema = ("split string, model_version bigint, threshold double, rows bigint, predicted bigint, "
              "precision double, recall double")
    if threshold is None:
        return spark.createDataFrame([], schema)
    version = registry.publish(replace(model, threshold=threshold), model.preset)
    hit, spam = F.col("p") > threshold, F.col("y") == 1
    counts = {r.split: r for r in scored.groupBy("split").agg(
        F.count("*").alias("rows"), F.count_if(hit).alias("predicted"), F.count_if(hit & spam).alias("found"),
        F.count_if(spam).alias("spam")).collect()}
    report = []
    for split in ("validation", "test"):
        rows, predicted, found, total = counts[split][1:] if split in counts else (0, 0, 0, 0)
        report.append((split, version, threshold, rows, predicted, found / predicted if predicted else None,
                       found / total if total else None))
    return spark.createDataFrame(report, schema)


def rank_feature_influence(spark: SparkSession, data_dir: str, registry_root: str | None = None) -> DataFrame:
    """How much average precision on test rows the newest model loses without each of its features.

    One pass parses every row once and scores it with all features and
    without each; the precisions are then computed side by side.
    """
    model = serving_registry(spark, data_dir, registry_root).load()
    test = usable_examples(labelled_visits(spark, data_dir)).where(
        valid_label(F.col("label")) & (F.col("split") == "test")).select(F.col("label").alias("y"), "values")
    scored = score_without_each(test, model, "values", ("y",))
    # One row for each feature and one for all together.
    found = dict(M.average_precision(scored, ("feature_index",), p="spam_probability").collect())
    best = found.get(-1)
    return spark.createDataFrame(
        [(i, found.get(i), None if best is None else best - found[i]) for i in range(model.input_dim)],
        "feature_index int, average_precision double, precision_drop double")
