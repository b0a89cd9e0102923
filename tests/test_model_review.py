"""Jobs that examine the serving model and its topic, against their DuckDB statements and hand-made rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickguard.operators import metrics, monitoring
from clickguard.operators.registry import serving_registry
from clickguard.operators.scoring import score_without_each
from clickguard.plans import model_review
from clickguard.plans import monitoring as jobs
from tests.conftest import duck_for, odd_dir, sf_dir
from tests.frames import assert_same_rows, duck_rows, spark_rows

CASES = [
    (model_review.tune_model_threshold, model_review.TUNE_MODEL_THRESHOLD_SQL),
    (model_review.rank_feature_influence, model_review.RANK_FEATURE_INFLUENCE_SQL),
    (jobs.monitor_feature_drift, jobs.MONITOR_FEATURE_DRIFT_SQL),
    (jobs.track_spam_sessions, jobs.TRACK_SPAM_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(("job", "sql"), CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    data = odd_dir() if folder == "odd" else sf_dir(folder)
    got = job(spark, data)
    assert_same_rows(spark_rows(got, got.columns), duck_rows(duck_for(data), sql, got.columns))


def test_lowest_threshold_equals_trying_all(spark):
    rng = random.Random(3)
    for share in (0.2, 0.6, 0.9, 1.0):
        rows = [(int(rng.random() < p), p) for p in (round(rng.random(), 2) for _ in range(300))]

        def precision(t):
            hits = [y for y, p in rows if p > t]
            return sum(hits) / len(hits) if hits else -1

        want = min((t for t in {0.0, *(p for _, p in rows)} if precision(t) >= share), default=None)
        assert metrics.lowest_threshold(spark.createDataFrame(rows, "y int, p double"), share, ranges=5) == want
    nothing = spark.createDataFrame([], "y int, p double")
    assert metrics.lowest_threshold(nothing, 0.5) is None


def test_tuned_model_differs_in_threshold_only(spark, scratch_dir):
    folder = sf_dir("sf0.01")
    report = model_review.tune_model_threshold(spark, folder, registry_root=scratch_dir).collect()
    registry = serving_registry(spark, folder, scratch_dir)
    tuned, source = registry.load(), serving_registry(spark, folder).load()
    assert {(r.model_version, r.threshold) for r in report} == {(tuned.version, tuned.threshold)}
    assert all((a.weights == b.weights).all() and (a.bias == b.bias).all()
               for a, b in zip(tuned.layers, source.layers, strict=True))
    assert model_review.tune_model_threshold(spark, folder, 1.01, scratch_dir).count() == 0
    assert serving_registry(spark, folder, scratch_dir).load().version == tuned.version


def test_feature_at_its_mean_has_no_influence(spark):
    model = serving_registry(spark, sf_dir("sf0.001")).load()
    rng = np.random.default_rng(1)
    x = model.feature_mean + model.feature_scale * rng.normal(size=(50, 75))
    x[:, 7] = model.feature_mean[7]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + [(50, None)], "id int, x array<double>")
    scores = {(r.id, r.feature_index): r.spam_probability for r in score_without_each(rows, model, "x", ("id",)).collect()}
    assert len(scores) == 50 * 76
    assert all(scores[k, 7] == scores[k, -1] for k in range(50))


def test_sessions_equal_a_plain_scan(spark):
    rng = random.Random(5)
    visits = [(str(k), rng.choice("ab"), rng.choice(["i", "j", None]), rng.randrange(0, 200_000)) for k in range(90)]
    visits += [("x", "c", "i", 0), ("y", "c", "i", 3600), ("z", "c", None, 7201), ("z", "c", None, 7201)]
    want = []
    for user in "abc":
        own = sorted({v for v in visits if v[1] == user}, key=lambda v: v[3])
        runs = [[own[0]]]
        for visit in own[1:]:
            if visit[3] - runs[-1][-1][3] > 3600:
                runs.append([])
            runs[-1].append(visit)
        want += [(user, run[0][3], run[-1][3], len(run), len({v[2] for v in run} - {None})) for run in runs]
    found = monitoring.spam_sessions(spark.createDataFrame(
        visits + visits[:9], "digest string, user_id string, item_id string, visit_s long"))
    assert sorted(map(tuple, found.withColumns({c: F.unix_seconds(c) for c in found.columns[1:3]}).collect())) == sorted(want)
