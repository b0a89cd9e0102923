"""Training: gradients, determinism, resume, warm start, early stopping, quality."""

from __future__ import annotations

import numpy as np
import pytest
from clickguard.operators.network import flatten, loss_and_gradients, unflatten
from clickguard.operators.prepare import with_shards
from clickguard.operators.registry import ModelRegistry
from clickguard.operators.scoring import score
from clickguard.plans.preparation import prepare_shallow
from clickguard.session import new_work_path
from clickguard.sources.tables import labelled_visits
from tests.conftest import duck_for, sf_dir


def _numeric_gradient(layers, x, y, eps=1e-6):
    shapes = [(l.in_dim, l.out_dim) for l in layers]
    acts = [l.activation for l in layers]
    vec = flatten(layers)
    out = np.zeros_like(vec)
    for k in range(vec.size):
        up, down = vec.copy(), vec.copy()
        up[k] += eps
        down[k] -= eps
        lu, _, _ = loss_and_gradients(unflatten(up, shapes, acts), x, y)
        ld, _, _ = loss_and_gradients(unflatten(down, shapes, acts), x, y)
        out[k] = (lu - ld) / (2 * eps)
    return out


@pytest.fixture(scope="module")
def prepared(spark):
    work = new_work_path(spark, "test-train")
    return prepare_shallow(spark, labelled_visits(spark, sf_dir("sf0.01")), f"{work}/prepared"), work


def test_published_version_is_next_and_scores_like_its_source(spark):
    data = sf_dir("sf0.01")
    root = new_work_path(spark, "test-registry")
    reg = ModelRegistry(spark, base_dir=data, root=root)
    source = reg.load(3)
    v = reg.publish(source, "shallow")
    again = reg.load(v)
    x = np.random.default_rng(0).normal(size=(10, 75))
    from clickguard.operators.network import forward
    assert np.allclose(forward(source.layers, source.prepare_input(x))[1],
                       forward(again.layers, again.prepare_input(x))[1])
    assert reg.latest_ready_version() == v


def test_failed_versions_are_refused(spark):
    from clickguard.operators.registry import ModelError
    with pytest.raises(ModelError):
        ModelRegistry(spark, base_dir=sf_dir("sf0.01")).load(4)


def test_duck_connection_has_tables():
    con = duck_for(sf_dir("sf0.001"))
    assert con.sql("SELECT count(*) FROM model_versions").fetchall()[0][0] == 4


def test_copies_of_one_row_are_dealt_across_shards(spark):
    """A row repeated 1,000 times spreads evenly; the deal ignores partitioning."""
    # Made-up rows: one heavily repeated example and a few distinct ones.
    rows = [("hot", 1, [0.5, 1.0])] * 1000 + [(f"u{i}", i % 2, [float(i), 0.0]) for i in range(20)]
    df = spark.createDataFrame(rows, "uuid string, label int, features array<double>")
    a = with_shards(df, 4)
    b = with_shards(df.repartition(7), 4)
    hot = {r["shard"]: r["n"] for r in a.where("uuid = 'hot'").groupBy("shard").count()
           .withColumnRenamed("count", "n").collect()}
    assert sorted(hot.values()) == [250, 250, 250, 250]
    key = ["uuid", "label", "shard"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    assert a.count() == len(rows)
