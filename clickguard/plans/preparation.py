"""Preparation jobs over ``labelled_visits``.

Each job takes ``(spark, data_dir)`` plus parameters and returns a
DataFrame.  All of them are narrow, row-parallel transformations except
the scaler fit (one whole-table aggregate with map-side partials) and
``prepare_shallow_examples``, which writes its outputs so later stages
read materialised examples instead of recomputing the lineage.

The ``*_SQL`` constants state the same results in DuckDB SQL over tables
registered under their own names; the test suite compares both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import CLIP_LIMIT, FEATURE_DIM, SPLIT_SEED
from clickguard.functions.features import valid_label
from clickguard.functions.splits import split_hash, split_name
from clickguard.operators import prepare as P
from clickguard.session import checkpoint_root, finish_once, new_work_path
from clickguard.sources.tables import labelled_visits

# --------------------------------------------------------------------------
# DuckDB statements of the same results (fragments).  Tokens are checked one by one here,
# unlike the single whole-string pattern used on Spark.
# --------------------------------------------------------------------------

_NUMBER_SQL = r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?"

USABLE_ROWS_SQL_CTE = f"""
tok AS (
  SELECT uuid, visit_time, user_id, item_id, features, label,
         string_split(features, ' ') AS parts
  FROM labelled_visits
),
chk AS (
  SELECT *, coalesce(features IS NOT NULL AND len(parts) = 75
            AND list_bool_and(list_transform(parts, lambda t: t = '' OR regexp_full_match(t, '{_NUMBER_SQL}'))),
            false) AS syntax_ok
  FROM tok
),
num AS (
  SELECT *, CASE WHEN syntax_ok THEN list_transform(parts,
                 lambda t: CASE WHEN t = '' THEN 0.0 ELSE try_cast(t AS DOUBLE) END) END AS vals
  FROM chk
),
good AS (
  SELECT *, coalesce(vals IS NOT NULL AND NOT list_bool_or(list_transform(vals, lambda x: isinf(x) OR x IS NULL)),
                     false) AS features_ok,
         ('0x' || substr(md5('42:' || uuid), 1, 8))::BIGINT AS h
  FROM num
),
usable AS (
  SELECT uuid, label, vals,
         CASE WHEN h < 858993459 THEN 'test' WHEN h < 1546188226 THEN 'validation' ELSE 'train' END AS split
  FROM good
  WHERE features_ok AND label IN (0, 1)
),
stats AS (
  SELECT feature_index, count(*) AS n, avg(x) AS mean,
         CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
  FROM (SELECT unnest(vals) AS x, unnest(range(0, 75)) AS feature_index FROM usable WHERE split = 'train')
  GROUP BY feature_index
),
numbered AS (SELECT row_number() OVER () AS rid, * FROM usable),
standardised AS (
  SELECT rid, any_value(uuid) AS uuid, any_value(split) AS split, any_value(label) AS label,
         list((x - mean) / scale ORDER BY feature_index) AS z
  FROM (SELECT rid, uuid, split, label, unnest(vals) AS x, unnest(range(0, 75)) AS feature_index FROM numbered) r
  JOIN stats USING (feature_index)
  GROUP BY rid
)"""

SPLIT_FEATURE_TOKENS_SQL = """
WITH t AS (SELECT uuid, label, features, string_split(features, ' ') AS parts FROM labelled_visits)
SELECT uuid, label,
  CASE WHEN features IS NULL THEN list_transform(range(75), lambda i: NULL::VARCHAR)
       WHEN len(parts) <= 75 THEN parts || list_transform(range(75 - len(parts)), lambda i: NULL::VARCHAR)
       ELSE parts[1:74] || [array_to_string(parts[75:], ' ')] END AS tokens
FROM t
"""

PARSE_FEATURE_VECTORS_SQL = f"""
WITH {USABLE_ROWS_SQL_CTE}
SELECT uuid, label, vals AS features FROM good WHERE features_ok
"""

SELECT_TRAINING_EXAMPLES_SQL = f"""
WITH {USABLE_ROWS_SQL_CTE}
SELECT uuid, vals AS features, label FROM good WHERE features_ok
"""

DROP_INCOMPLETE_EXAMPLES_SQL = f"""
WITH s AS ({SPLIT_FEATURE_TOKENS_SQL})
SELECT uuid, label, tokens FROM s
WHERE label IS NOT NULL AND list_bool_and(list_transform(tokens, lambda t: t IS NOT NULL))
"""

ONE_HOT_LABELS_SQL = f"""
WITH {USABLE_ROWS_SQL_CTE}
SELECT uuid, label,
       CASE WHEN label IS NULL THEN NULL
            ELSE [CASE WHEN label = 0 THEN 1.0 ELSE 0.0 END, CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END] END
       AS label_onehot
FROM good WHERE features_ok
"""

ASSIGN_DATA_SPLITS_SQL = """
SELECT uuid, h,
       CASE WHEN h < 858993459 THEN 'test' WHEN h < 1546188226 THEN 'validation' ELSE 'train' END AS split
FROM (SELECT uuid, ('0x' || substr(md5('42:' || uuid), 1, 8))::BIGINT AS h
      FROM (SELECT DISTINCT uuid FROM labelled_visits))
"""

FIT_FEATURE_SCALER_SQL = f"""
WITH {USABLE_ROWS_SQL_CTE}
SELECT feature_index::INTEGER AS feature_index, n, mean, scale FROM stats
"""

STANDARDISE_FEATURES_SQL = f"""
WITH {USABLE_ROWS_SQL_CTE}
SELECT uuid, split, label, z AS features FROM standardised
"""

CLIP_STANDARDISED_FEATURES_SQL = f"""
WITH {USABLE_ROWS_SQL_CTE}
SELECT uuid, split, label, list_transform(z, lambda x: least(greatest(x, -5.0), 5.0)) AS features
FROM standardised
"""

PREPARE_SHALLOW_EXAMPLES_SQL = CLIP_STANDARDISED_FEATURES_SQL

ASSIGN_MINIBATCHES_SQL = f"""
WITH {USABLE_ROWS_SQL_CTE},
n AS (SELECT count(*) AS n FROM usable WHERE split = 'train')
SELECT 1 AS epoch, 0 AS shard, b::INTEGER AS batch_no, least(2048, n - b * 2048)::BIGINT AS rows
FROM n, range(0, CAST(ceil(n / 2048.0) AS BIGINT)) t(b)
"""

PREPARE_DEEP_EXAMPLES_SQL = f"""
WITH filled AS (
  SELECT uuid, coalesce(label, 0) AS label,
         coalesce(features, array_to_string(list_transform(range(75), lambda i: '0'), ' ')) AS features
  FROM labelled_visits
),
lv AS (SELECT uuid, NULL AS visit_time, NULL AS user_id, NULL AS item_id, features, label FROM filled),
{USABLE_ROWS_SQL_CTE.replace("FROM labelled_visits", "FROM lv")}
SELECT uuid, label, vals AS features,
       [CASE WHEN label = 0 THEN 1.0 ELSE 0.0 END, CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END] AS label_onehot
FROM good WHERE features_ok
"""


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def split_feature_tokens(spark: SparkSession, data_dir: str, dim: int = FEATURE_DIM) -> DataFrame:
    """Feature strings cut into ``dim`` text tokens, padded with nulls."""
    visits = labelled_visits(spark, data_dir)
    return P.with_tokens(visits.select("uuid", "label", "features"), dim).select("uuid", "label", "tokens")


def parse_feature_vectors(spark: SparkSession, data_dir: str, dim: int = FEATURE_DIM,
                          on_bad: str = "drop") -> DataFrame:
    """Feature strings parsed to ``dim`` doubles; bad rows fail or drop."""
    visits = labelled_visits(spark, data_dir).select("uuid", "label", "features")
    return P.parse_features(visits, dim, on_bad)


def select_training_examples(spark: SparkSession, data_dir: str, dim: int = FEATURE_DIM) -> DataFrame:
    """Row id, parsed features and integer label; nothing else."""
    return parse_feature_vectors(spark, data_dir, dim, "drop").select("uuid", "features", "label")


def drop_incomplete_examples(spark: SparkSession, data_dir: str, dim: int = FEATURE_DIM) -> DataFrame:
    """Rows of the token split with a label and no missing token."""
    return P.drop_incomplete(split_feature_tokens(spark, data_dir, dim))


def one_hot_labels(spark: SparkSession, data_dir: str, depth: int = 2) -> DataFrame:
    """Training examples with a width-2 indicator of their label."""
    ex = select_training_examples(spark, data_dir)
    return ex.select("uuid", "label", P.one_hot(F.col("label"), depth).alias("label_onehot"))


def assign_data_splits(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """One row per distinct uuid with its hash and split.

    The split is a function of the id alone, so it is computed after the
    distinct (a partial-aggregated shuffle on uuid).
    """
    ids = labelled_visits(spark, data_dir).select("uuid").distinct()
    h = split_hash(F.col("uuid"), seed)
    return ids.select("uuid", h.alias("h")).select("uuid", "h", split_name(F.col("h")).alias("split"))


def annotated_visits(spark: SparkSession, data_dir: str, dim: int = FEATURE_DIM) -> DataFrame:
    """Visits with parsed values, split and unusable-row reason."""
    return P.usable_examples(labelled_visits(spark, data_dir), dim)


def fit_feature_scaler(spark: SparkSession, data_dir: str, dim: int = FEATURE_DIM) -> DataFrame:
    """Training-split mean and population deviation of every feature."""
    return P.scaler_stats(_training_rows(annotated_visits(spark, data_dir, dim)), "values", dim)


def _training_rows(ann: DataFrame) -> DataFrame:
    """Training-split rows with a valid label; unparsed rows carry null values,
    which the exploding aggregate skips without a filter on the parse."""
    return ann.where(valid_label(F.col("label")) & (F.col("split") == "train"))


def _scaler_for(ann: DataFrame, dim: int) -> P.ScalerModel:
    return P.fit_scaler(_training_rows(ann), "values", dim)


def standardise_features(spark: SparkSession, data_dir: str, dim: int = FEATURE_DIM) -> DataFrame:
    """All usable rows standardised with training statistics, unclipped."""
    ann = annotated_visits(spark, data_dir, dim)
    return P.shallow_examples(ann, _scaler_for(ann, dim), clip=None)


def clip_standardised_features(spark: SparkSession, data_dir: str, lo: float = -CLIP_LIMIT,
                               hi: float = CLIP_LIMIT) -> DataFrame:
    """Standardised rows with every element clamped to [lo, hi]."""
    std = standardise_features(spark, data_dir)
    return std.select("uuid", "split", "label", P.clip_values(F.col("features"), lo, hi).alias("features"))


_SCALER_SCHEMA = "feature_mean array<double>, feature_scale array<double>, clip_limit double, n bigint"


@dataclass
class PreparedExamples:
    """Outputs of the shallow preparation, written below ``root``."""

    root: str
    examples: DataFrame
    quarantine: DataFrame
    scaler: P.ScalerModel
    clip: float

    def split(self, name: str) -> DataFrame:
        return self.examples.where(F.col("split") == name)


def prepare_shallow(spark: SparkSession, visits: DataFrame, out_dir: str,
                    on_bad: str = "drop", dim: int = FEATURE_DIM,
                    clip: float = CLIP_LIMIT) -> PreparedExamples:
    """Split, standardise and clip usable rows; write examples and quarantine.

    Writes ``examples`` (partitioned by split), ``quarantine`` (unusable
    rows with reason) and ``scaler`` (means, scales and clip limit) below
    ``out_dir``.  The written examples are read back, so training and
    evaluation never recompute the parse.  A folder that an earlier call
    finished is read as it is.
    """
    P._check_on_bad(on_bad)

    def write(folder: str) -> None:
        ann = P.usable_examples(visits, dim)
        if on_bad == "fail":
            ann = P.fail_on_unusable(ann)
        # Parse once: the scaler, the quarantine and the examples all read the
        # checkpointed annotation (shared storage under spark.checkpoint.dir).
        checkpoint_root(spark)
        ann = ann.checkpoint(eager=True)
        scaler = _scaler_for(ann, dim)
        ann.where(F.col("reason").isNotNull()).select(
            "uuid", "visit_time", "user_id", "item_id", "features", "label", "reason").write.parquet(f"{folder}/quarantine")
        P.shallow_examples(ann, scaler, clip).write.partitionBy("split").parquet(f"{folder}/examples")
        spark.createDataFrame([(list(scaler.mean), list(scaler.scale), float(clip), scaler.n)], _SCALER_SCHEMA) \
            .coalesce(1).write.parquet(f"{folder}/scaler")

    finish_once(spark, out_dir, write)
    examples = spark.read.schema(P.EXAMPLE_SCHEMA).parquet(f"{out_dir}/examples")
    saved = spark.read.schema(_SCALER_SCHEMA).parquet(f"{out_dir}/scaler").first()
    return PreparedExamples(out_dir, examples.select("uuid", "split", "label", "features"),
                            spark.read.parquet(f"{out_dir}/quarantine"),
                            P.ScalerModel(tuple(saved.feature_mean), tuple(saved.feature_scale), saved.n),
                            saved.clip_limit)


def prepare_shallow_examples(spark: SparkSession, data_dir: str, on_bad: str = "drop",
                             out_dir: str | None = None) -> DataFrame:
    """Split, standardised and clipped examples of the sigmoid preset."""
    out_dir = out_dir or new_work_path(spark, "prepared")
    return prepare_shallow(spark, labelled_visits(spark, data_dir), out_dir, on_bad).examples


def prepare_deep_examples(spark: SparkSession, data_dir: str, on_bad: str = "drop",
                          out_dir: str | None = None) -> DataFrame:
    """Unscaled examples with one-hot labels and defaults for missing fields.

    Rejected rows are written to ``<out_dir>/quarantine`` under 'drop'.
    """
    examples, quarantine = P.deep_examples(labelled_visits(spark, data_dir), FEATURE_DIM, on_bad)
    if on_bad == "drop":
        out_dir = out_dir or new_work_path(spark, "deep-examples")
        quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return examples


def assign_minibatches(spark: SparkSession, data_dir: str, batch_size: int = 2048,
                       shards: int = 1, epoch: int = 1, shuffle: bool = True,
                       seed: int = SPLIT_SEED) -> DataFrame:
    """Mini-batch sizes of one epoch over the prepared training rows."""
    train = clip_standardised_features(spark, data_dir).where(F.col("split") == "train")
    return P.minibatch_sizes(train, batch_size, shards, epoch, seed)
