"""Whole training jobs: resuming after a stop, unique reports, publishing side by side."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from clickguard.operators.network import flatten
from clickguard.operators.registry import ModelRegistry
from clickguard.session import new_work_path
from tests.conftest import sf_dir


def _layers(df):
    return {r.layer_no: np.array([*r.weights, *r.bias]) for r in df.collect()}


def test_jobs_that_publish_at_once_get_numbers_of_their_own(spark):
    data, root = sf_dir("sf0.001"), new_work_path(spark, "test-claims")
    model = ModelRegistry(spark, base_dir=data).load(3)
    registry = ModelRegistry(spark, base_dir=data, root=root)
    with ThreadPoolExecutor(6) as pool:
        versions = list(pool.map(lambda k: registry.publish(model, "shallow", owner=f"job {k}"), range(6)))
    assert sorted(versions) == list(range(5, 11))
    assert set(registry.ready_versions()) >= set(versions)
    assert registry.publish(model, "shallow", owner="job 3") == versions[3]
    assert np.array_equal(flatten(registry.load(7).layers), flatten(model.layers))
