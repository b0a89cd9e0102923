"""Batch and streaming scoring with a fixed model.

The forward pass runs in ``mapInArrow``: each Arrow batch's feature
column is viewed as an (n, 75) matrix without per-row Python work, pushed
through the layers with NumPy, and the outputs are appended as new
columns.  Scoring is a narrow transformation: no shuffle, one pass, and
it works unchanged on streaming DataFrames.  The model's arrays travel to
executors as a broadcast variable.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.config import FEATURE_DIM
from clickguard.functions.features import parse_checked
from clickguard.operators.network import NetworkModel, forward, spam_probability
from clickguard.session import ship_package

SCORE_FIELDS = {
    "logits": T.ArrayType(T.DoubleType()),
    "probabilities": T.ArrayType(T.DoubleType()),
    "spam_probability": T.DoubleType(),
    "pred_label": T.IntegerType(),
}


# Largest model shipped to executors; the registered presets are well
# under 1 MB, so anything near this bound is a malformed registry entry.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def _ship(spark: SparkSession, model: NetworkModel):
    """Wrap the model for executors: a broadcast where the API offers one.

    The broadcast's size is that of the network, checked against
    ``MAX_BROADCAST_BYTES``; it never grows with the data.
    """
    if model.nbytes > MAX_BROADCAST_BYTES:
        raise ValueError(f"model of {model.nbytes} bytes exceeds the broadcast bound "
                         f"of {MAX_BROADCAST_BYTES} bytes")
    try:
        return spark.sparkContext.broadcast(model), True
    except Exception:  # sessions without a SparkContext (Spark Connect)
        return model, False


def _list_array(matrix: np.ndarray) -> pa.Array:
    n, k = matrix.shape
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), type=pa.float64()))


def score(df: DataFrame, model: NetworkModel, features_col: str = "features",
          outputs: tuple[str, ...] = ("spam_probability", "pred_label"),
          apply_scaler: bool = True, threshold: float | None = None) -> DataFrame:
    """Append model outputs to rows whose ``features_col`` holds a vector.

    ``outputs`` picks from logits, probabilities, spam_probability and
    pred_label.  ``apply_scaler=False`` feeds the features as they are
    (for examples that were standardised already).  Rows whose vector is
    null are left out; every other vector must have the model's width.
    """
    spark = df.sparkSession
    ship_package(spark)
    handle, is_broadcast = _ship(spark, model)
    cut = model.threshold if threshold is None else threshold
    dim = model.input_dim
    in_schema = df.schema
    feat_idx = in_schema.fieldNames().index(features_col)
    out_schema = T.StructType(list(in_schema.fields) + [T.StructField(o, SCORE_FIELDS[o]) for o in outputs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: NetworkModel = handle.value if is_broadcast else handle
        arrow_schema = _arrow_schema(out_schema)
        for batch in batches:
            col = batch.column(feat_idx)
            if col.null_count:
                # Rows without a valid vector are left out here, not by a
                # Spark filter that would re-run the parse.
                batch = batch.filter(pc.is_valid(col))
                col = batch.column(feat_idx)
            n = batch.num_rows
            if n == 0:
                continue
            flat = col.flatten().to_numpy(zero_copy_only=False)
            if flat.size != n * dim:
                raise ValueError(f"feature vectors must all have {dim} values")
            x = flat.reshape(n, dim).astype(np.float64, copy=False)
            if apply_scaler:
                x = m.prepare_input(x)
            logits, probs = forward(m.layers, x)
            p = spam_probability(probs)
            columns = list(batch.columns)
            for o in outputs:
                if o == "logits":
                    columns.append(_list_array(logits))
                elif o == "probabilities":
                    columns.append(_list_array(probs))
                elif o == "spam_probability":
                    columns.append(pa.array(p, type=pa.float64()))
                elif o == "pred_label":
                    label = (p > cut).astype(np.int32)
                    columns.append(pa.array(label, type=pa.int32(), mask=np.isnan(p)))
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def with_valid_features(df: DataFrame, features_col: str = "features", dim: int = FEATURE_DIM,
                        out_col: str = "x") -> DataFrame:
    """Add parsed vectors of raw feature strings, null where the string is bad."""
    return df.withColumn(out_col, parse_checked(F.col(features_col), dim))


def score_raw(df: DataFrame, model: NetworkModel, features_col: str = "features",
              outputs: tuple[str, ...] = ("spam_probability", "pred_label"),
              keep: tuple[str, ...] | None = None) -> DataFrame:
    """Score rows holding raw feature strings; rows with bad strings are left out."""
    cols = list(keep) if keep is not None else [c for c in df.columns if c != features_col]
    valid = with_valid_features(df, features_col, model.input_dim, "_x").select(*cols, "_x")
    return score(valid, model, "_x", outputs).drop("_x")


def threshold_label(p, threshold: float = 0.5):
    """1 when strictly above the threshold, 0 otherwise, null for null or NaN."""
    return F.when(p.isNull() | F.isnan(p), F.lit(None).cast("int")).otherwise((p > F.lit(threshold)).cast("int"))


def register_scorer(spark: SparkSession, model: NetworkModel, name: str = "score_click"):
    """Register ``name(uuid, features) -> '0' | '1'`` as a SQL function.

    The function parses the feature string, scores it with the fixed
    model and returns the predicted label as text; it returns null for a
    null or malformed feature string instead of failing.  It is an
    Arrow-batched pandas UDF: each call validates, splits and parses a
    whole batch with Arrow compute kernels and scores it as one matrix.
    """
    from clickguard.functions.features import good_features_pattern

    ship_package(spark)
    handle, is_broadcast = _ship(spark, model)
    dim = model.input_dim
    pattern = good_features_pattern(dim)

    @F.pandas_udf(T.StringType())
    def scorer(uuid: pd.Series, features: pd.Series) -> pd.Series:
        m: NetworkModel = handle.value if is_broadcast else handle
        out = np.full(len(features), None, dtype=object)
        # Validation, splitting and number parsing run in Arrow's C++ kernels.
        arr = pa.array(features, type=pa.string(), from_pandas=True)
        ok = pc.fill_null(pc.match_substring_regex(arr, pattern), False).to_numpy(zero_copy_only=False)
        if ok.any():
            tokens = pc.list_flatten(pc.split_pattern(arr.filter(pa.array(ok)), " "))
            tokens = pc.if_else(pc.equal(tokens, ""), "0", tokens)
            x = pc.cast(tokens, pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dim)
            finite = np.isfinite(x).all(axis=1)
            idx = np.flatnonzero(ok)[finite]
            if idx.size:
                _, probs = forward(m.layers, m.prepare_input(x[finite]))
                out[idx] = np.where(spam_probability(probs) > m.threshold, "1", "0")
        return pd.Series(out, dtype=object)

    spark.udf.register(name, scorer)
    return scorer


def score_versions(df: DataFrame, models: list[NetworkModel], features_col: str = "features",
                   keep: tuple[str, ...] = (), version_col: str | None = None) -> DataFrame:
    """Score every row with every model in one pass over the input.

    Emits one row per (input row, model): the ``keep`` columns,
    ``model_version``, ``spam_probability`` and ``pred_label`` at that
    model's own threshold.  Rows whose vector is null are left out.  With
    ``version_col``, each row is scored only by the version named there.
    """
    spark = df.sparkSession
    ship_package(spark)
    if not models:
        raise ValueError("no models to score with")
    shipped = [_ship(spark, m) for m in models]
    in_schema = df.schema
    feat_idx = in_schema.fieldNames().index(features_col)
    keep_idx = [in_schema.fieldNames().index(c) for c in keep]
    out_schema = T.StructType([in_schema[c] for c in keep] + [
        T.StructField("model_version", T.IntegerType()),
        T.StructField("spam_probability", T.DoubleType()),
        T.StructField("pred_label", T.IntegerType())])
    arrow_schema = _arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = [h.value if is_bc else h for h, is_bc in shipped]
        for batch in batches:
            col = batch.column(feat_idx)
            if col.null_count:
                batch = batch.filter(pc.is_valid(col))
                col = batch.column(feat_idx)
            for m in loaded:
                rows = batch.filter(pc.equal(batch[version_col], m.version)) if version_col else batch
                n = rows.num_rows
                if n == 0:
                    continue
                raw = rows.column(feat_idx).flatten().to_numpy(zero_copy_only=False)
                x = m.prepare_input(raw.reshape(n, m.input_dim))
                p = spam_probability(forward(m.layers, x)[1])
                cols = [rows.column(i) for i in keep_idx] + [
                    pa.array(np.full(n, m.version, dtype=np.int32)), pa.array(p, type=pa.float64()),
                    pa.array((p > m.threshold).astype(np.int32), type=pa.int32(), mask=np.isnan(p))]
                yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def score_without_each(df: DataFrame, model: NetworkModel, features_col: str = "features",
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every row with all features, and once more without each of them.

    A feature is left out by giving it the model's mean, so that its
    standardised value is 0.  Emits the ``keep`` columns, ``feature_index``
    (-1 for all features) and ``spam_probability``.  Rows whose vector is
    null are left out.
    """
    if model.feature_mean is None:
        raise ValueError("the model has no feature means to put in place of a feature")
    ship_package(df.sparkSession)
    handle, is_broadcast = _ship(df.sparkSession, model)
    out_schema = T.StructType([df.schema[c] for c in keep] + [
        T.StructField("feature_index", T.IntegerType()), T.StructField("spam_probability", T.DoubleType())])
    arrow_schema = _arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: NetworkModel = handle.value if is_broadcast else handle
        for batch in batches:
            rows = batch.filter(pc.is_valid(batch[features_col]))
            n = rows.num_rows
            if n == 0:
                continue
            x = m.prepare_input(rows[features_col].flatten().to_numpy(zero_copy_only=False).reshape(n, m.input_dim))
            for i in range(-1, m.input_dim):
                some = x.copy()
                if i >= 0:
                    some[:, i] = 0.0
                p = spam_probability(forward(m.layers, some)[1])
                yield pa.RecordBatch.from_arrays(
                    [rows[c] for c in keep] + [pa.array(np.full(n, i, np.int32)), pa.array(p, pa.float64())],
                    schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def version_at(arrival: Column, versions: list[tuple[int, int]]) -> Column:
    """Highest of the (version, creation in microseconds) pairs that existed at ``arrival``, else the one created first."""
    oldest = min(versions, key=lambda v: (v[1], -v[0]))[0]
    known = [F.when(F.unix_micros(arrival) >= created, F.lit(version)) for version, created in versions]
    return F.coalesce(F.array_max(F.array(*known)), F.lit(oldest))


class ServedModels:
    """The ready models of a registry, each loaded once, for rows that are scored by their time of arrival."""

    def __init__(self, registry):
        self.registry = registry
        self.loaded: dict[int, NetworkModel] = {}

    def score(self, df: DataFrame, keep: tuple[str, ...], features_col: str = "x") -> DataFrame:
        """(keep, model_version, spam_probability, pred_label) by the newest model that was ready at ``arrival_ts``.

        The registry is read anew at every call.  Rows from before the first
        ready version use that one; rows without a vector are left out.
        """
        ready = self.registry.ready_versions()
        if not ready:
            raise LookupError("no ready model version is registered")
        for version in ready.keys() - self.loaded.keys():
            self.loaded[version] = self.registry.load(version)
        rows = df.withColumn("_version", version_at(F.col("arrival_ts"), sorted(ready.items())))
        return score_versions(rows, [self.loaded[v] for v in sorted(ready)], features_col, keep, "_version")
