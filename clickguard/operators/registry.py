"""Append-only model registry: ``model_versions`` and ``model_layers``.

A registry is a pair of Parquet tables.  Publishing appends a version's
layer rows first and its version row second, so a reader that sees a
``ready`` version also sees all of its layers.  A registry may sit on top
of a read-only base pair (for example a shared catalogue) with new
versions appended under its own root.

Several jobs may publish at once: each claims its number with a file that
only one of them can create, and writes into folders of its own.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import EXPORT_INPUT_NAME, EXPORT_OUTPUT_NAME, FEATURE_DIM
from clickguard.operators.network import Layer, NetworkModel
from clickguard.session import create_once, finish_once, list_children
from clickguard.sources.tables import MODEL_LAYERS_SCHEMA, MODEL_VERSIONS_SCHEMA, table_path


class ModelError(RuntimeError):
    """A model version is missing, failed or malformed."""


@dataclass
class ModelRegistry:
    """Registry tables at ``base_dir`` (read-only) plus appends under ``root``.

    ``base_dir`` holds ``model_versions.parquet`` and
    ``model_layers.parquet``; ``root`` (optional) receives new versions as
    Parquet folders below ``model_versions/`` and ``model_layers/``.
    ``base_tables`` are the names of the base pair's files.
    """

    spark: SparkSession
    base_dir: str | None = None
    root: str | None = None
    base_tables: tuple[str, str] = ("model_versions", "model_layers")

    # -- reading -----------------------------------------------------------

    def _read(self, name: str, schema) -> DataFrame:
        frames = []
        if self.base_dir:
            base = self.base_tables[name == "model_layers"]
            # Cast, as the numbers of another registry may be wider.
            frames.append(self.spark.read.parquet(table_path(self.base_dir, base)).select(
                [F.col(f.name).cast(f.dataType) for f in schema]))
        if self.root and list_children(self.spark, f"{self.root}/{name}"):
            frames.append(self.spark.read.schema(schema).option("recursiveFileLookup", "true")
                          .parquet(f"{self.root}/{name}"))
        if not frames:
            return self.spark.createDataFrame([], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def versions(self) -> DataFrame:
        return self._read("model_versions", MODEL_VERSIONS_SCHEMA)

    def layers(self) -> DataFrame:
        """Layer rows; repeated copies of a (version, layer) pair collapse."""
        return self._read("model_layers", MODEL_LAYERS_SCHEMA).dropDuplicates(["model_version", "layer_no"])

    def ready_versions(self) -> dict[int, int]:
        """Ready versions, each with the time it was created in microseconds."""
        rows = self.versions().where(F.col("status") == "ready").select(
            "model_version", F.unix_micros("created_at")).distinct()
        return dict(map(tuple, rows.collect()))

    def latest_ready_version(self) -> int:
        row = self.versions().where(F.col("status") == "ready").agg(F.max("model_version")).first()
        if row is None or row[0] is None:
            raise ModelError("no ready model version is registered")
        return int(row[0])

    def next_version(self) -> int:
        """A number above all in either table, so layers of an aborted publish are never picked up."""
        taken = self.versions().select("model_version").union(self.layers().select("model_version"))
        return (taken.agg(F.max("model_version")).first()[0] or 0) + 1

    def version_row(self, version: int):
        rows = self.versions().where(F.col("model_version") == version).collect()
        if not rows:
            raise ModelError(f"model version {version} is not registered")
        return rows[0]

    def layer_rows(self, version: int) -> list:
        """Layer rows of one version (bounded by the model's size)."""
        rows = self.layers().where(F.col("model_version") == version).collect()
        return sorted(rows, key=lambda r: r["layer_no"])

    def load(self, version: int | None = None) -> NetworkModel:
        """Load and validate a ready version; the latest ready one by default."""
        if version is None:
            version = self.latest_ready_version()
        meta = self.version_row(version)
        if meta["status"] != "ready":
            raise ModelError(f"model version {version} has status {meta['status']!r}, not 'ready'")
        rows = self.layer_rows(version)
        layers = validate_layers(meta, rows)
        mean = meta["feature_mean"]
        scale = meta["feature_scale"]
        return NetworkModel(
            layers=layers,
            output_kind=meta["output_kind"],
            threshold=float(meta["threshold"]),
            clip_limit=None if meta["clip_limit"] is None else float(meta["clip_limit"]),
            feature_mean=None if mean is None else np.asarray(mean, dtype=np.float64),
            feature_scale=None if scale is None else np.asarray(scale, dtype=np.float64),
            version=int(meta["model_version"]),
            preset=meta["preset"],
            input_name=meta["input_name"],
            output_name=meta["output_name"],
        )

    # -- publishing --------------------------------------------------------

    def claim_version(self, owner: str) -> int:
        """The next free number, kept for ``owner`` from now on; an owner that asks again gets the same one."""
        claims = f"{self.root}/claims"
        if list_children(self.spark, claims):
            mine = self.spark.read.text(claims, wholetext=True).where(F.col("value") == owner)
            row = mine.select(F.col("_metadata.file_name").cast("int")).first()
            if row:
                return row[0]
        version = self.next_version()
        while not create_once(self.spark, f"{claims}/{version}", owner):
            version += 1
        return version

    def publish(self, model: NetworkModel, preset: str, owner: str | None = None) -> int:
        """Append a fitted model as the next version and return its number.

        Layer rows are written and committed before the version row, so
        no reader sees a ready version with missing layers.  ``owner`` names
        the job behind the model: called again after a stop, it completes the
        version it had begun, and adds no second one.
        """
        if not self.root:
            raise ModelError("this registry has no writable root")
        if not model.layers:
            raise ModelError("refusing to publish an empty model")
        if not all(np.isfinite(l.weights).all() and np.isfinite(l.bias).all() for l in model.layers):
            raise ModelError("refusing to publish a model with weights that are not finite")
        layers = [(k, l.in_dim, l.out_dim, l.activation, l.weights.ravel().tolist(), l.bias.ravel().tolist())
                  for k, l in enumerate(model.layers)]
        validate_layers({"model_version": "to publish", "input_dim": model.input_dim},
                        [dict(zip(MODEL_LAYERS_SCHEMA.names[1:], row, strict=True)) for row in layers])
        version = self.claim_version(owner or uuid.uuid4().hex)
        self._append("model_layers", version, [(version, *row) for row in layers], MODEL_LAYERS_SCHEMA)
        mean, scale = (None if a is None else np.asarray(a, np.float64).tolist()
                       for a in (model.feature_mean, model.feature_scale))
        self._append("model_versions", version, [(
            version, preset, "ready", _dt.datetime.now(_dt.timezone.utc), model.input_dim, model.output_kind,
            float(model.threshold), model.clip_limit, mean, scale, model.input_name or EXPORT_INPUT_NAME,
            model.output_name or EXPORT_OUTPUT_NAME)], MODEL_VERSIONS_SCHEMA)
        return version

    def _append(self, name: str, version: int, rows: list, schema) -> None:
        """Write a version's rows into a folder of its own, unless they stand there already."""
        finish_once(self.spark, f"{self.root}/{name}/{version}", lambda folder: self.spark.createDataFrame(
            rows, schema).coalesce(1).write.parquet(folder))


def serving_registry(spark: SparkSession, data_dir: str, root: str | None = None) -> ModelRegistry:
    """The registry of the models that serve the topic, with new versions below ``root``."""
    return ModelRegistry(spark, base_dir=data_dir, root=root, base_tables=("served_models", "served_layers"))


def validate_layers(meta, rows: list, input_dim: int | None = None) -> list[Layer]:
    """Check a version's layers and turn them into :class:`Layer` objects.

    Layers must run from 0 without gaps, chain their shapes from
    ``input_dim``, hold arrays of the declared sizes and end in one sigmoid
    or two softmax outputs.
    """
    version = meta["model_version"]
    if not rows:
        raise ModelError(f"model version {version} has no layers")
    expected_in = input_dim or meta["input_dim"] or FEATURE_DIM
    layers = []
    for k, r in enumerate(rows):
        if r["layer_no"] != k:
            raise ModelError(f"model version {version}: layer {k} is missing")
        if r["in_dim"] != expected_in:
            raise ModelError(f"model version {version}: layer {k} expects {r['in_dim']} inputs, "
                             f"previous layer gives {expected_in}")
        if len(r["weights"]) != r["in_dim"] * r["out_dim"] or len(r["bias"]) != r["out_dim"]:
            raise ModelError(f"model version {version}: layer {k} arrays do not match its shape")
        w = np.asarray(r["weights"], dtype=np.float64).reshape(r["in_dim"], r["out_dim"])
        layers.append(Layer(w, np.asarray(r["bias"], dtype=np.float64), r["activation"]))
        expected_in = r["out_dim"]
    last = layers[-1]
    if not ((last.activation == "sigmoid" and last.out_dim == 1)
            or (last.activation == "softmax" and last.out_dim == 2)):
        raise ModelError(f"model version {version}: last layer must give one sigmoid or two softmax outputs")
    return layers
