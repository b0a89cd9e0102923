"""Feature preparation operators.

Everything here is a narrow transformation (no shuffle) except
:func:`fit_scaler`, a single whole-table aggregate whose partial results
are combined map-side, and the shard assignment used by training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.config import CLIP_LIMIT, FEATURE_DIM, SPLIT_SEED
from clickguard.functions.features import feature_problem, parse_checked, present, split_tokens, valid_label
from clickguard.functions.splits import assign_split

ON_BAD = ("fail", "drop")


def _check_on_bad(on_bad: str) -> None:
    if on_bad not in ON_BAD:
        raise ValueError(f"on_bad must be one of {ON_BAD}, got {on_bad!r}")


def fail_if(condition: Column, message: Column | str, value: Column) -> Column:
    """``value`` unless ``condition`` holds, in which case the task fails."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(value)


# --------------------------------------------------------------------------
# Tokens and parsed values
# --------------------------------------------------------------------------

def with_tokens(df: DataFrame, dim: int = FEATURE_DIM, features_col: str = "features",
                out_col: str = "tokens") -> DataFrame:
    """Add the first-``dim - 1``-spaces token split of the feature string."""
    return df.withColumn(out_col, split_tokens(F.col(features_col), dim))


def drop_incomplete(df: DataFrame, tokens_col: str = "tokens",
                    label_col: str = "label") -> DataFrame:
    """Keep rows with a label and no null token (empty tokens are fine)."""
    complete = F.forall(F.col(tokens_col), lambda t: t.isNotNull())
    return df.where(F.col(label_col).isNotNull() & complete)


def with_parsed_features(df: DataFrame, dim: int = FEATURE_DIM,
                         features_col: str = "features",
                         out_col: str = "values") -> DataFrame:
    """Add ``out_col`` (array<double>) and ``feature_problem`` (null when good)."""
    raw = F.col(features_col)
    parsed = df.withColumn(out_col, parse_checked(raw, dim))
    return parsed.withColumn("feature_problem", feature_problem(raw, F.col(out_col)))


def parse_features(df: DataFrame, dim: int = FEATURE_DIM, on_bad: str = "fail",
                   features_col: str = "features") -> DataFrame:
    """Replace the feature string with its 75 parsed values.

    ``on_bad='fail'`` raises on the first bad row; ``'drop'`` leaves bad
    rows out.
    """
    _check_on_bad(on_bad)
    cols = [c for c in df.columns if c != features_col]
    values = parse_checked(F.col(features_col), dim)
    if on_bad == "drop":
        return df.select(*cols, present(values).alias(features_col))
    parsed = df.select(*cols, F.col(features_col).alias("_raw"), values.alias("_values"))
    checked = fail_if(F.col("_values").isNull(),
                      F.concat(F.lit("bad feature string: "), F.coalesce(F.col("_raw"), F.lit("<null>"))),
                      F.col("_values"))
    return parsed.select(*cols, checked.alias(features_col))


def usable_examples(visits: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Annotate visits with parsed ``values``, ``split`` and a ``reason``.

    ``reason`` is null for usable rows (label 0 or 1, good features) and
    names the first failing check otherwise.
    """
    parsed = with_parsed_features(visits, dim)
    label = F.col("label")
    reason = (F.when(label.isNull(), F.lit("missing_label"))
              .when(~valid_label(label), F.lit("bad_label"))
              .otherwise(F.col("feature_problem")))
    return (parsed.withColumn("reason", reason)
                  .withColumn("split", assign_split(F.col("uuid")))
                  .drop("feature_problem"))


def one_hot(label: Column, depth: int = 2) -> Column:
    """Indicator vector of width ``depth``; out-of-range labels give zeros."""
    return F.when(label.isNotNull(),
                  F.array(*[(label == c).cast("double") for c in range(depth)]))


# --------------------------------------------------------------------------
# Scaler
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class ScalerModel:
    """Per-feature training mean and scale (population standard deviation)."""

    mean: tuple[float, ...]
    scale: tuple[float, ...]
    n: int

    @property
    def dim(self) -> int:
        return len(self.mean)


def scaler_stats(df: DataFrame, values_col: str = "values",
                 dim: int = FEATURE_DIM) -> DataFrame:
    """One row per feature: feature_index, n, mean, scale.

    Each row is exploded to (position, value) pairs and aggregated per
    position.  The explode and the partial aggregate run in one code-
    generated stage, so only ``dim`` partial rows per task cross the
    shuffle.  A constant feature gets scale 1.
    """
    pairs = df.select(F.posexplode(F.col(values_col)).alias("feature_index", "x"))
    stats = pairs.groupBy("feature_index").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))
    return stats.select(
        F.col("feature_index").cast("int").alias("feature_index"),
        F.col("n").cast("bigint").alias("n"), "mean",
        F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"))


def collect_scaler(stats: DataFrame) -> ScalerModel:
    """Bring the ``dim``-row statistics table to the driver (bounded size)."""
    rows = sorted(stats.collect(), key=lambda r: r["feature_index"])
    if not rows or rows[0]["n"] == 0:
        raise ValueError("no training rows to fit the scaler on")
    return ScalerModel(tuple(float(r["mean"]) for r in rows),
                       tuple(float(r["scale"]) for r in rows), int(rows[0]["n"]))


def fit_scaler(df: DataFrame, values_col: str = "values", dim: int = FEATURE_DIM) -> ScalerModel:
    return collect_scaler(scaler_stats(df, values_col, dim))


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; null and NaN stay as they are."""
    return F.when(x.isNull() | F.isnan(x), x).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def standardise(values: Column, scaler: ScalerModel, clip: float | None = None) -> Column:
    """``(x_i - mean_i) / scale_i``, optionally clamped to ``[-clip, clip]``.

    The statistics are literal arrays folded into one ``transform``
    lambda, so the expression stays small however wide the vector is and
    needs no lookup or join.
    """
    means = F.array(*[F.lit(float(m)) for m in scaler.mean])
    scales = F.array(*[F.lit(float(x)) for x in scaler.scale])

    def one(x: Column, i: Column) -> Column:
        z = (x - means[i]) / scales[i]
        return clamp(z, -clip, clip) if clip is not None else z

    return F.transform(values, one)


def clip_values(values: Column, lo: float = -CLIP_LIMIT, hi: float = CLIP_LIMIT) -> Column:
    """Clamp every element of an array column."""
    return F.transform(values, lambda x: clamp(x, lo, hi))


# --------------------------------------------------------------------------
# Mini-batches
# --------------------------------------------------------------------------

def row_fingerprint(*cols: str | Column, seed: int = SPLIT_SEED) -> Column:
    """Deterministic 64-bit hash of a row's content."""
    return F.xxhash64(F.lit(seed), *cols)


# Copies of one row that are written out at a time.
COPIES_AT_ONCE = 65536


def _deal(counted: DataFrame, fingerprint: Column, shards: int) -> DataFrame:
    """Deal the ``copies`` of each row round-robin over the shards: one row per shard that gets some, with ``n``.

    Copy j of a row goes to shard ``(fingerprint + j) mod shards``, so a row
    repeated many times never lands in one shard.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.least("copies", F.lit(shards)).cast("int") - 1))
    return (counted.select("*", fingerprint.alias("_fp"), ahead.alias("_ahead"))
            .withColumn("shard", F.pmod(F.pmod("_fp", F.lit(shards)) + F.col("_ahead"), F.lit(shards)).cast("int"))
            .withColumn("n", F.ceil((F.col("copies") - F.col("_ahead")) / F.lit(shards)))
            .drop("_ahead", "copies"))


def with_shards(df: DataFrame, shards: int, seed: int = SPLIT_SEED,
                content: tuple[str, ...] = ("uuid", "label", "features")) -> DataFrame:
    """Rows in one partition per ``shard`` (0..shards-1), with a ``row_key`` to order them by.

    Both follow from the rows alone, never from how the input is partitioned.
    Copies are counted with map-side partial aggregation, travel as one row
    per shard and are written out only there; each has a key of its own, so
    they don't follow one another.
    """
    counted = df.groupBy(*content).agg(F.count(F.lit(1)).alias("copies"))
    dealt = _deal(counted, row_fingerprint(*content, seed=seed), shards).repartitionById(shards, "shard")
    begins = F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(COPIES_AT_ONCE))).alias("_begin")
    some = F.sequence("_begin", F.least(F.col("_begin") + COPIES_AT_ONCE, F.col("n")) - 1)
    return (dealt.select("*", begins).select("*", F.explode(some).alias("_copy"))
                 .select(*content, "shard", F.xxhash64("_fp", "_copy").alias("row_key")))


def epoch_order_key(epoch: int, shuffle: bool, seed: int = SPLIT_SEED) -> Column:
    """Order of :func:`with_shards` rows within a shard for one epoch; fixed when not shuffling."""
    return F.xxhash64(F.lit(seed), F.lit(epoch), "row_key") if shuffle else F.col("row_key")


def minibatch_sizes(df: DataFrame, batch_size: int, shards: int, epoch: int,
                    seed: int = SPLIT_SEED) -> DataFrame:
    """Mini-batches of one epoch: epoch, shard, batch_no, rows.

    Within a shard rows are ordered by :func:`epoch_order_key` and cut into
    consecutive batches, so batch sizes depend only on each shard's row
    count: every batch is full except a smaller last one.  Counting needs
    the rows' fingerprints only, so no feature vector is shuffled.
    """
    prints = df.select(row_fingerprint("uuid", "label", "features", seed=seed).alias("fingerprint"))
    counted = prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    counts = _deal(counted, F.col("fingerprint"), shards).groupBy("shard").agg(F.sum("n").alias("n"))
    n_batches = F.ceil(F.col("n") / F.lit(batch_size)).cast("int")
    batches = counts.select("shard", "n", F.explode(F.sequence(F.lit(0), n_batches - 1)).alias("batch_no"))
    rows = F.least(F.lit(batch_size), F.col("n") - F.col("batch_no") * F.lit(batch_size))
    return batches.select(F.lit(epoch).alias("epoch"), "shard", "batch_no",
                          rows.cast("bigint").alias("rows"))


# --------------------------------------------------------------------------
# Whole preparation jobs
# --------------------------------------------------------------------------

EXAMPLE_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])


def shallow_examples(annotated: DataFrame, scaler: ScalerModel,
                     clip: float | None = CLIP_LIMIT) -> DataFrame:
    """Usable rows standardised with the training statistics and clamped.

    Rows are filtered on the label only; rows without parsed values drop
    out of the explode, so the parse is never re-evaluated by a filter.
    """
    labelled = annotated.where(valid_label(F.col("label")))
    return labelled.select("uuid", "split", "label",
                           present(standardise(F.col("values"), scaler, clip)).alias("features"))


def deep_annotated(visits: DataFrame, dim: int = FEATURE_DIM) -> DataFrame:
    """Visits with defaults for missing fields, parsed ``values`` and ``feature_problem``.

    Missing features become ``dim`` zeros and a missing label 0.
    """
    zeros = " ".join(["0"] * dim)
    filled = visits.select(
        "uuid",
        F.coalesce(F.col("label"), F.lit(0)).alias("label"),
        F.coalesce(F.col("features"), F.lit(zeros)).alias("features"))
    return with_parsed_features(filled, dim)


def deep_examples(visits: DataFrame, dim: int = FEATURE_DIM, on_bad: str = "drop",
                  annotated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Unscaled examples with defaults for missing fields, plus rejected rows.

    Returns ``(examples, quarantine)``; under ``on_bad='fail'`` any bad row
    fails the job when the examples are computed.  ``annotated`` may pass a
    materialised :func:`deep_annotated` result to avoid parsing twice.
    """
    _check_on_bad(on_bad)
    parsed = annotated if annotated is not None else deep_annotated(visits, dim)
    quarantine = parsed.where(F.col("feature_problem").isNotNull()).select(
        "uuid", "features", F.col("feature_problem").alias("reason"))
    onehot = one_hot(F.col("label")).alias("label_onehot")
    if on_bad == "drop":
        examples = parsed.select("uuid", "label", present(F.col("values")).alias("features"), onehot)
    else:
        values = fail_if(F.col("values").isNull(),
                         F.concat(F.lit("bad feature string for uuid "), F.coalesce(F.col("uuid"), F.lit("<null>"))),
                         F.col("values"))
        examples = parsed.select("uuid", "label", values.alias("features"), onehot)
    return examples, quarantine


def fail_on_unusable(annotated: DataFrame) -> DataFrame:
    """Raise when any row is unusable; otherwise pass rows through."""
    reason = F.col("reason")
    return annotated.withColumn(
        "reason", fail_if(reason.isNotNull(),
                          F.concat(F.lit("unusable row "), F.coalesce(F.col("uuid"), F.lit("<null>")),
                                   F.lit(": "), reason), reason))
